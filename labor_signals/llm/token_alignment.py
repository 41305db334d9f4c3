"""Cross-tokenizer alignment: mapping the tokens of one vocabulary to those of another.

`align_tokens` aligns each document without a shuffle. `count_token_pairs` aggregates the alignments
into a table of id pairs, which can be used to transfer embeddings or logits to the other
vocabulary. `compute_link_agreement` measures how well each document agrees with that table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.llm.arrays import lengths_to_offsets
from labor_signals.llm.documents import unpack_doc
from labor_signals.llm.texts import flatten_to_bytes, text_slices
from labor_signals.llm.token_windows import (
    A_ENDS,
    ALIGNMENT_FIELDS,
    B_ENDS,
    WindowAligner,
    linked_ids,
)
from labor_signals.llm.vocabularies import Vocabulary
from labor_signals.storage.folders import materialize, new_scratch_path, write_folder

MAX_LOOKUP_PAIRS = 1_000_000

_ALIGNMENT_PATH_COLUMNS = ("a_ids", "b_ids", "steps")
_ID_BITS = 32
# Each distinct word is tokenized once per slice of this size.
_TOKENIZE_SLICE_BYTES = 6 * 2**20
# Packed ids compress poorly without entropy coding. Writers buffer a whole row group in memory.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 2**24}


def align_tokens(docs_df: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Tokenize each document's full text with both vocabularies and add the alignment columns.

        a_ids, b_ids    token ids as little-endian unsigned integers: 16-bit if all fit, else 32-bit
        steps           one byte per *link*, a pair of overlapping tokens; see `token_windows`
        groups          the ids between token boundaries common to both sides, e.g. `1,2|7;3|8,9`
        n_a, n_b, n_groups, n_links

    A text gets no tokens if it is null, empty, or does not round-trip exactly through both
    tokenizers: its counts are 0 and the other results are empty. Special token names are treated as
    plain text. Rows are processed independently, so ids may be null or duplicated, and empty input
    gives empty output. All rows and columns are preserved, except that result columns overwrite
    existing columns of the same name.
    """

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in ALIGNMENT_FIELDS.items())
    )
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = WindowAligner(a, b)
        for texts in batches:
            for chunk in text_slices(texts, _TOKENIZE_SLICE_BYTES):
                yield from aligner.align(texts[chunk]).chunks

    fields = {name: F.col("groups")[name] for name in ALIGNMENT_FIELDS}
    return docs_df.withColumn(
        "groups", align_batches.asNondeterministic()("text")
    ).withColumns(fields)


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return the `count` of links across all rows for each linked (`a_id`, `b_id`) pair.

    `is_best` marks the pairs with the highest count for their `b_id`, including ties. Duplicate
    rows are all counted, and empty input gives empty output. Links are pre-aggregated map-side, so
    even the most frequent pair shuffles only one row per task.
    """
    partial_df = aligned_df.select(*_ALIGNMENT_PATH_COLUMNS).mapInArrow(
        _count_pairs, "pair long, links long"
    )
    counts_df = partial_df.groupBy("pair").agg(F.sum("links").alias("count"))
    pairs_df = counts_df.select(
        F.shiftright("pair", _ID_BITS).alias("a_id"),
        (F.col("pair") % 2**_ID_BITS).alias("b_id"),
        "count",
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return pairs_df.withColumn("is_best", F.col("count") == max_count)


def compute_link_agreement(
    aligned_df: DataFrame, max_lookup_pairs: int = MAX_LOOKUP_PAIRS
) -> DataFrame:
    """Replace the ids and steps in `align_tokens` output with two aggregates over each row's links.

    `n_best` counts the links whose pair `is_best` in `count_token_pairs`, and `count_sum` sums the
    pair counts of all links; both are 0 for rows without tokens. All rows, including duplicates,
    and all other columns are preserved, except that result columns overwrite existing columns of
    the same name. The rows are materialized, so drop the texts and groups first if not needed.

    Up to `max_lookup_pairs` of the most frequent pairs are broadcast. The remaining pairs, none of
    which can be a hot key, are looked up with a shuffle join. The limit does not affect the result.
    """
    doc_struct = F.struct("*").dropFields(*_ALIGNMENT_PATH_COLUMNS).alias("doc")
    path = new_scratch_path(aligned_df.sparkSession, "alignments")
    staged_df = write_folder(
        aligned_df.select(doc_struct, *_ALIGNMENT_PATH_COLUMNS), path, _PARQUET_OPTIONS
    ).read()
    pair_key = (F.shiftleft("a_id", _ID_BITS) + F.col("b_id")).alias("pair")
    counts_df = materialize(
        count_token_pairs(staged_df).select(pair_key, "count", "is_best"), "pairs"
    ).read()

    sums_df = staged_df.select(
        "doc", _sum_frequent_pairs(counts_df, max_lookup_pairs).alias("sums")
    )
    indexed_df = sums_df.select(
        F.monotonically_increasing_id().alias("row"), "doc", "sums.*"
    )
    link_sums_df = materialize(indexed_df, "link-sums").read()
    rare_sums_df = (
        link_sums_df.select("row", F.explode("rare").alias("pair"))
        .join(counts_df.hint("shuffle_hash"), "pair")
        .groupBy("row")
        .agg(F.count_if("is_best").alias("rare_best"), F.sum("count").alias("rare_sum"))
    )
    return unpack_doc(
        link_sums_df.join(rare_sums_df.hint("shuffle_hash"), "row", "left"),
        n_best=F.col("n_best") + F.zeroifnull("rare_best"),
        count_sum=F.col("count_sum") + F.zeroifnull("rare_sum"),
    )


def _iter_link_pairs(*path_columns: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each slice, yield the packed id pair of every link and the per-row link offsets."""
    a_ids, b_ids, steps = path_columns
    for chunk in text_slices(steps):
        flat_steps, link_offsets = flatten_to_bytes(steps[chunk])
        a = linked_ids(a_ids[chunk], flat_steps, A_ENDS)
        b = linked_ids(b_ids[chunk], flat_steps, B_ENDS)
        yield pa.array(a.astype(np.int64) << _ID_BITS | b), link_offsets


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs, _ in _iter_link_pairs(*batch.columns):
            yield pa.record_batch(pc.value_counts(pairs).flatten(), ["pair", "links"])


def _most_frequent_pairs(counts_df: DataFrame, max_pairs: int) -> list[np.ndarray]:
    """Collect up to `max_pairs` of the most frequent repeated pairs as columns sorted by pair."""
    banded_df = counts_df.filter("count > 1").withColumn(
        "band", F.floor(4 * F.log2("count"))
    )
    bands, remaining = [], max_pairs
    for band, n_pairs in sorted(
        banded_df.groupBy("band").agg(F.count("*")).collect(), reverse=True
    ):
        if (remaining := remaining - n_pairs) >= 0:
            bands.append(band)
    table = (
        banded_df.filter(F.col("band").isin(bands))
        .drop("band")
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel row that matches no pair, so binary search results are always in bounds.
    return [
        np.append(column.to_numpy(), np.iinfo(np.int64).max) for column in table.columns
    ]


def _sum_frequent_pairs(counts_df: DataFrame, max_lookup_pairs: int) -> Column:
    """Compute each row's `n_best` and `count_sum` over frequent pairs and list its `rare` pairs."""
    lookup = counts_df.sparkSession.sparkContext.broadcast(
        _most_frequent_pairs(counts_df, max_lookup_pairs)
    )

    @F.arrow_udf("struct<n_best: long, count_sum: long, rare: array<long>>")
    def sum_links(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        frequent_pairs, count, is_best = lookup.value
        for path_columns in batches:
            for pairs, link_offsets in _iter_link_pairs(*path_columns):
                encoded = pairs.dictionary_encode()
                distinct, indices = (
                    encoded.dictionary.to_numpy(),
                    encoded.indices.to_numpy(),
                )
                positions = np.searchsorted(frequent_pairs, distinct)
                is_frequent = frequent_pairs[positions] == distinct
                totals = [
                    np.diff(
                        lengths_to_offsets(
                            np.where(is_frequent, metric[positions], 0)[indices]
                        )[link_offsets]
                    )
                    for metric in (is_best, count)
                ]
                rare_links = np.flatnonzero(~is_frequent[indices])
                rare_offsets = np.searchsorted(rare_links, link_offsets).astype(
                    np.int32
                )
                rare = pa.ListArray.from_arrays(rare_offsets, pairs.take(rare_links))
                yield pa.StructArray.from_arrays(
                    [*totals, rare], ["n_best", "count_sum", "rare"]
                )

    return sum_links.asNondeterministic()(*_ALIGNMENT_PATH_COLUMNS)
