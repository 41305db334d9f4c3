"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

A single tree over all fingerprints would prune poorly, since unrelated fingerprints are all about
32 bits apart. Fingerprints are therefore bucketed first: if the 64 bits are split into blocks, two
fingerprints within the radius differ in at most `radius` blocks (Manku et al., 2007). Buckets are
packed into shards of bounded size, and each shard builds one BK-tree per bucket. When a bucket
spans several shards, their trees are broadcast to one another, so no matches are missed.

A large cluster of near-duplicates has an edge between every pair, but only connectivity matters.
A fingerprint therefore stops searching once it is connected to the root of its bucket's tree. For
any matching pair, either both stop and are connected through the root, or one keeps searching and
finds the other.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.llm.arrays import expand_ranges, lengths_to_offsets
from labor_signals.llm.bk_trees import TREES_TYPE, BkTrees
from labor_signals.llm.components import UnionFind, connected_components
from labor_signals.llm.documents import DOC_KEY, replicate_documents, version
from labor_signals.llm.texts import Words, map_texts, build_translation_table
from labor_signals.operators.joins import join_lookup
from labor_signals.operators.matrices import to_list_array
from labor_signals.operators.partitioning import Shards
from labor_signals.storage.folders import MaterializedRows, materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42
SHARD_ROWS = 50_000
BUCKET_ROWS = 256


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    ASCII letters are lowercased. A text shorter than `shingle_words` forms a single shingle, and a
    null text or one with no words yields 0.
    """
    return map_texts(
        text, lambda: partial(_compute_fingerprints, shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return `doc_id`, `version`, `fingerprint` and `component_id` for each input row.

    Documents are linked if their fingerprints differ in at most `radius` bits, and each connected
    component is identified by its minimum id. Fingerprints are deduplicated before the search, so
    exact duplicates add no comparisons. `shard_rows` bounds per-task memory and does not affect
    the result.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Texts are
    never truncated. Duplicate rows get the same result, and a row with a null id matches nothing
    and has a null component. Other columns are ignored, and empty input yields empty output.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", version(), fingerprint_col), "fingerprints"
    ).read()
    min_doc_id = F.min("doc_id").cast("long").alias("node")
    nodes = fingerprints.groupBy("fingerprint").agg(
        min_doc_id, F.count("*").alias("rows")
    )
    nodes = materialize(nodes.filter("node IS NOT NULL"), "distinct-fingerprints")
    components = connected_components(
        link_similar_fingerprints(nodes, radius, shard_rows)
    )
    # Most documents are their own component, so only the rest need to be in the lookup table.
    lookup = (
        nodes.read()
        .join(components, "node", "left")
        .filter("rows > 1 OR component IS NOT NULL")
    )
    lookup = materialize(
        lookup.selectExpr("fingerprint", "coalesce(component, node) AS least"), "groups"
    )
    joined = join_lookup(
        fingerprints, lookup, "fingerprint", spread_by="doc_id", how="left"
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return joined.select(*DOC_KEY, "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the document with the minimum id in each group from `near_duplicate_groups`.

    All columns are preserved. Documents with a null id are kept, and duplicate rows are kept once.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).cast("int")
    groups = near_duplicate_groups(docs, shingle_words, radius).groupBy(*DOC_KEY)
    return replicate_documents(
        docs,
        groups.agg(F.count("*").alias("rows"), F.max(is_canonical).alias("copies")),
    )


def link_similar_fingerprints(
    fingerprints: MaterializedRows,
    radius: int,
    shard_rows: int = SHARD_ROWS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return (`node`, `parent`) edges between the distinct (`fingerprint`, `node`) rows.

    The edges give the same connected components as linking all pairs within the radius.
    `bucket_rows` is the approximate number of unrelated fingerprints per bucket.
    """
    masks = _bucket_masks(radius, log2(max(fingerprints.count / bucket_rows, 2)))
    num_cells = max(ceil(2 * len(masks) * fingerprints.count / shard_rows), 1)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.read().select(
        "fingerprint", "node", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    entries = entries.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))
    shards = Shards.measure(entries, "cell", shard_rows)
    by_shard = shards.deal(entries, "fingerprint", "shard").groupBy("cell", "shard")
    schema = f"cell long, shard long, trees {TREES_TYPE}, parents array<long>"
    indexes = materialize(
        by_shard.applyInArrow(lambda rows: _build_shard_index(radius, rows), schema),
        "bk-trees",
    )
    edges = indexes.read().select(F.inline(F.arrays_zip("trees.ids", "parents")))
    edges = edges.toDF("node", "parent").filter("node != parent")
    if shards.crowded.count == 0:
        return edges

    packed = indexes.read().select(
        "cell", "shard", F.struct("trees", "parents").alias("one")
    )
    earlier_shards = F.explode(F.sequence(F.lit(0), F.col("shard") - 1))
    replicated = (
        packed.filter("shard > 0")
        .select("cell", earlier_shards, "one")
        .toDF("cell", "shard", "other")
    )
    shard_pairs = packed.join(
        materialize(replicated, "sent-trees").join_side(), ["cell", "shard"]
    )
    return edges.union(
        shard_pairs.mapInArrow(partial(_search_shard_pairs, radius), edges.schema)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, build_translation_table(lower=True))
    word_counts = np.diff(words.first)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = expand_ranges(words.first[:-1], words.first[:-1] + shingle_counts)
    starts = words.starts[first_words].tolist()
    stops = (words.starts[first_words + np.repeat(widths, shingle_counts)] - 1).tolist()
    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(data[a:b], HASH_SEED) for a, b in zip(starts, stops)], np.uint64
    )

    has_words = shingle_counts > 0
    shingle_offsets = lengths_to_offsets(shingle_counts)[:-1][has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[has_words] |= (2 * bit_counts > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _bucket_masks(radius: int, key_bits: float) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `radius` match on at least one.

    Uses the fewest masks that give bucket keys of about `key_bits` bits or more.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be from 0 to 31 bits")
    blocks_per_key = 1
    while 64 * blocks_per_key / (radius + blocks_per_key) < key_bits:
        blocks_per_key += 1
    blocks = np.array_split(np.arange(64), radius + blocks_per_key)
    block_masks = [sum(1 << bit for bit in block.tolist()) for block in blocks]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, blocks_per_key)
    ]


def _build_shard_index(radius: int, shard: pa.Table) -> pa.Table:
    """Return one row with the shard's `trees` and `parents` (each node's minimum connected id)."""
    trees = BkTrees.grow(
        *(shard[name].to_numpy() for name in ("node", "fingerprint", "bucket"))
    )
    parents = _merge_components([trees], trees.ids, radius)
    row = (
        shard.select(["cell", "shard"])
        .slice(0, 1)
        .append_column("trees", trees.to_arrow())
    )
    return row.append_column("parents", to_list_array(parents[None]))


def _search_shard_pairs(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["one"], batch["other"]):
            shards = [BkTrees.from_arrow(side["trees"]) for side in pair]
            old_parents = np.concatenate([side["parents"].values for side in pair])
            edges = np.unique(
                np.stack([old_parents, _merge_components(shards, old_parents, radius)]),
                axis=1,
            )
            yield pa.record_batch(
                list(edges[:, edges[0] != edges[1]]), ["node", "parent"]
            )


def _merge_components(
    shards: list[BkTrees], parents: np.ndarray, radius: int
) -> np.ndarray:
    """Return updated `parents` after searching within one shard or across a pair of shards."""
    ids = np.concatenate([trees.ids for trees in shards])
    buckets = np.concatenate([trees.buckets() for trees in shards])
    roots = np.searchsorted(shards[0].roots, buckets)
    node_idx = np.arange(len(ids))
    union_find = UnionFind(np.concatenate([ids, parents]))
    union_find.connect(node_idx, len(ids) + node_idx)

    sides = list(zip(shards, np.split(node_idx, [len(shards[0].ids)])))
    for (query_trees, query_idx), (target_trees, target_idx) in zip(
        sides, reversed(sides)
    ):

        def is_connected_to_root(
            probes: np.ndarray, query_idx: np.ndarray = query_idx
        ) -> np.ndarray:
            return union_find.connected(query_idx[probes], roots[query_idx[probes]])

        for probes, matches in target_trees.within(
            query_trees.prints, buckets[query_idx], radius, is_connected_to_root
        ):
            union_find.connect(query_idx[probes], target_idx[matches])
    return union_find.smallest()[node_idx]
