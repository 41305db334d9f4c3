"""Substring deduplication: remove long passages seen in an earlier document (Lee et al., 2022).

The corpus suffix tree is never built in full. Suffixes are partitioned by variable-length prefix
into groups that fit in memory (Mansour et al., 2011), and each group's subtrees are built in one
task. Internal nodes at least one window deep are the repeats. `deep_nodes` follows their leaves
down to where they branch, which extends each repeat to its full length.

Most suffixes branch off well above that depth. A first pass filters out those that provably do,
because their window's anchor occurs in no other document, so they are never shuffled. Suffixes of
later exact duplicates of a text are also skipped, since they map to the same nodes as those of the
first occurrence.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.llm.arrays import (
    ranges_to_mask,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    splitmix64_mix,
    find_true_runs,
)
from labor_signals.llm.deep_nodes import find_maximal_repeats
from labor_signals.llm.documents import (
    DOC_KEY,
    eager_shuffle_cleanup,
    unpack_doc,
    version,
    join_doc_results,
)
from labor_signals.llm.suffix_trees import (
    Subtrees,
    label_widths,
    suffix_labels,
    window_anchors,
)
from labor_signals.llm.texts import (
    SPACE_BYTE,
    Words,
    to_binary_array,
    flatten_to_bytes,
    text_slices,
    translate,
    build_translation_table,
)
from labor_signals.operators.joins import join_lookup
from labor_signals.storage.folders import (
    BROADCAST_MAX_ROWS,
    MaterializedRows,
    materialize,
)

WINDOW_WORDS = 50
GROUP_SUFFIXES = 400_000

# Prefix counts are estimated from a sample with about this many suffixes per full group.
_SAMPLES_PER_GROUP = 2_000

_POSITION_SCHEMA = "doc_id long, version long, start int"
_SUFFIX_SCHEMA = f"{_POSITION_SCHEMA}, label binary"
_LEAF_SCHEMA = f"{_POSITION_SCHEMA}, source_id long, source_version long, shift int"
_REMOVAL_RESULT_TYPE = "struct<text: string, n_words: long, n_removed: long>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove the words covered by `maximal_repeats` and add `n_words` and `n_removed` columns.

    Each word is removed with its trailing whitespace; the remaining text keeps its formatting. All
    rows and columns are preserved, but existing `n_words` and `n_removed` columns are overwritten.
    A null text stays null and has zero words.
    """
    spans = F.collect_list(F.struct("start", "stop")).alias("spans")
    with eager_shuffle_cleanup(docs.sparkSession):
        repeats = maximal_repeats(docs, window, group_suffixes).groupBy(*DOC_KEY)
        joined = join_doc_results(docs, materialize(repeats.agg(spans), "repeats"))
    remove_spans_udf = F.arrow_udf(
        _remove_spans_in_batches, _REMOVAL_RESULT_TYPE
    ).asNondeterministic()
    joined = joined.withColumn("cut", remove_spans_udf("doc.text", "spans"))
    return unpack_doc(
        joined,
        **{name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")},
    )


def maximal_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Find passages of at least `window` words that also occur in a document with a smaller id.

    Returns `doc_id`, `version`, the word positions `start` and `stop`, and the passage's location
    in its source (`source_id` and `source_start`). Each document is scanned in order, and every
    repeated window not yet covered by a passage is extended in both directions for as long as it
    matches the text around its first occurrence. Passages may overlap, but none contains another.
    Words are compared without normalization, using fingerprints of at least 64 bits.
    `group_suffixes` bounds per-task memory and does not affect the result.

    Texts are never truncated. Null texts, texts shorter than the window and rows with a null id
    are skipped. Rows with the same id are never each other's source. Other columns are ignored,
    and empty input yields empty output.
    """
    if window < 1 or group_suffixes < 1:
        raise ValueError("window and group_suffixes must be positive")
    texts = docs.select(F.col("doc_id").cast("long"), version(), "text").dropna()
    candidates = _find_candidate_windows(texts, window)
    originals = materialize(
        candidates.filter("doc_id = original").select(*DOC_KEY, "spans"), "originals"
    )
    excerpts = materialize(
        _extract_candidate_spans(texts, originals, window), "stretches"
    ).read()
    sample_interval = ceil(group_suffixes / _SAMPLES_PER_GROUP)
    suffixes, sample = (
        excerpts.mapInArrow(partial(_iter_suffixes, window, interval), _SUFFIX_SCHEMA)
        for interval in (1, sample_interval)
    )
    sample = materialize(sample, "sampled-suffixes").read()
    partitioned, skewed = partition_by_prefix(
        suffixes, window, group_suffixes // sample_interval, sample
    )

    num_suffixes = excerpts.agg(F.sum("windows")).first()[0] or 1
    group_id = F.pmod(
        F.xxhash64("prefix"), F.lit(ceil(2 * num_suffixes / group_suffixes))
    )
    groups = partitioned.withColumn("group", group_id).drop("prefix").groupBy("group")
    leaves = groups.applyInArrow(
        lambda rows: _find_repeated_leaves(rows, window), _LEAF_SCHEMA
    )
    if skewed is not None:
        leaves = leaves.union(_find_skewed_node_repeats(skewed))
    is_first_occurrence = (
        "source_id = doc_id AND source_version = version AND shift = 0"
    )
    duplicates = candidates.filter("doc_id > original").drop("spans")
    return find_maximal_repeats(
        leaves.filter(f"NOT ({is_first_occurrence})"), duplicates, window
    )


def partition_by_prefix(
    suffixes: DataFrame, window: int, limit: int, sample: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each suffix the shortest `prefix` of its label shared by at most `limit` suffixes.

    `suffixes` must have `label` and `doc_id` columns. Skewed suffixes, where more than `limit`
    share the whole window, are returned as a second DataFrame, or None if there are none. If
    `sample` is given, only its rows count towards the limit, which avoids scanning all suffixes
    once per prefix length.
    """
    widths = label_widths(window)
    rows, sample_rows = (
        df.withColumn("prefix", F.substring("label", 1, widths[0]))
        for df in (suffixes, suffixes if sample is None else sample)
    )
    for width, next_width in pairwise([*widths, 0]):
        counts = (
            sample_rows.filter(F.length("prefix") == width).groupBy("prefix").count()
        )
        hot_prefixes = materialize(
            counts.filter(F.col("count") > limit), "crowded-prefixes"
        )
        if hot_prefixes.count == 0:
            return rows, None
        rows, sample_rows = (
            _extend_prefixes(df, hot_prefixes, width, next_width)
            for df in (rows, sample_rows)
        )
    return rows.filter(F.length("prefix") > 0), rows.filter(F.length("prefix") == 0)


def _extend_prefixes(
    rows: DataFrame, hot_prefixes: MaterializedRows, width: int, next_width: int
) -> DataFrame:
    # Short prefixes have few enough possible values to broadcast regardless of corpus size.
    if 256**width <= BROADCAST_MAX_ROWS:
        rows = rows.join(F.broadcast(hot_prefixes.read()), "prefix", "left")
    else:
        rows = join_lookup(rows, hot_prefixes, "prefix", spread_by="doc_id", how="left")
    unchanged_prefix = F.when(F.isnull("count"), F.col("prefix"))
    return rows.withColumn(
        "prefix", unchanged_prefix.otherwise(F.substring("label", 1, next_width))
    ).drop("count")


def _find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's candidate `spans`, last `stop` and minimum id with the same text."""
    runs = texts.mapInArrow(
        partial(_iter_anchor_runs, window), f"{_POSITION_SCHEMA}, stop int, anchor long"
    )
    runs = materialize(runs, "anchors").read()
    anchor_flags = runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared_anchors = materialize(
        anchor_flags.filter("shared").select("anchor"), "shared-anchors"
    )
    candidates = join_lookup(
        runs, shared_anchors, "anchor", spread_by="doc_id", how="left_semi"
    ).groupBy(*DOC_KEY)
    # Runs never overlap, so dropping shared boundaries merges adjacent runs.
    starts = F.collect_set("start")
    stops = F.collect_set("stop")
    merged_bounds = [
        F.sort_array(F.array_except(*pair))
        for pair in ((starts, stops), (stops, starts))
    ]
    candidates = candidates.agg(
        F.arrays_zip(*merged_bounds).alias("spans"), F.max("stop").alias("stop")
    )
    candidates = materialize(candidates, "candidate-windows").read()
    originals = candidates.groupBy("version").agg(F.min("doc_id").alias("original"))
    return join_lookup(
        candidates,
        materialize(originals, "first-copies"),
        "version",
        spread_by="doc_id",
    )


def _extract_candidate_spans(
    texts: DataFrame, wanted: MaterializedRows, window: int
) -> DataFrame:
    joined = texts.join(wanted.join_side(), DOC_KEY)
    return joined.mapInArrow(
        partial(_iter_excerpts, window),
        f"{_POSITION_SCHEMA}, windows long, text string",
    )


def _find_repeated_leaves(suffixes: pa.Table, window: int) -> pa.Table:
    """Return the leaves of nodes at least `window` deep, each with its node's first occurrence."""
    suffixes = suffixes.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    subtrees = Subtrees.build(suffixes["label"].combine_chunks(), window)
    starts, stops = subtrees.deep_nodes(window)
    source_idx = np.full(len(suffixes), -1)
    leaves = subtrees.leaves[expand_ranges(starts, stops)]
    source_idx[leaves] = np.repeat(subtrees.leaves[starts], stops - starts)
    position_cols = {name: suffixes[name].to_numpy() for name in (*DOC_KEY, "start")}
    ids, versions, positions = (values[source_idx] for values in position_cols.values())
    source_cols = {
        "source_id": ids,
        "source_version": versions,
        "shift": positions - position_cols["start"],
    }
    return pa.table(position_cols | source_cols).filter(source_idx >= 0)


def _find_skewed_node_repeats(suffixes: DataFrame) -> DataFrame:
    """Join each skewed suffix to the first occurrence of its label.

    A skewed full label is already a deep node, so its leaves need not be shuffled to one task.
    """
    nodes = suffixes.groupBy("label").agg(
        F.min(F.struct(*DOC_KEY, "start")).alias("first")
    )
    joined = join_lookup(
        suffixes, materialize(nodes, "crowded-nodes"), "label", spread_by="doc_id"
    )
    return joined.selectExpr(
        *DOC_KEY, "start", "first.doc_id", "first.version", "first.start - start"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield batch[chunk], Words.of(batch["text"][chunk])


def _window_starts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the text index of every full window."""
    counts = np.maximum(np.diff(words.first) - window + 1, 0)
    return expand_ranges(
        words.first[:-1], words.first[:-1] + counts
    ), offsets_to_segment_ids(lengths_to_offsets(counts))


def _build_position_batch(
    rows: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, **extra_cols
) -> pa.RecordBatch:
    keys = {name: rows[name].take(row_idx) for name in DOC_KEY}
    return pa.record_batch({**keys, "start": starts.astype(np.int32), **extra_cols})


def _span_mask(spans: pa.ListArray, word_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by their text's (start, stop) spans."""
    base_offsets = np.repeat(
        word_offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, stops = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    return ranges_to_mask(starts, stops, word_offsets[-1])


def _iter_anchor_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, words in _tokenize_batches(batches):
        starts, row_idx = _window_starts(words, window)
        anchors = window_anchors(words.hashes(), window)[starts]
        run_starts = find_run_starts(anchors, row_idx)
        positions = starts[run_starts] - words.first[row_idx[run_starts]]
        stops = (positions + np.diff(run_starts, append=len(starts))).astype(np.int32)
        yield _build_position_batch(
            rows, row_idx[run_starts], positions, stop=stops, anchor=anchors[run_starts]
        )


def _iter_excerpts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, words in _tokenize_batches(batches):
        row_idx = offsets_to_segment_ids(words.first)
        starts, stops = find_true_runs(_span_mask(rows["spans"], words.first), row_idx)
        byte_ranges = zip(words.starts[starts], words.starts[stops + window - 1])
        texts = pa.array(
            [words.data[a:b].tobytes() for a, b in byte_ranges], pa.string()
        )
        positions = starts - words.first[row_idx[starts]]
        yield _build_position_batch(
            rows, row_idx[starts], positions, windows=stops - starts, text=texts
        )


def _iter_suffixes(
    window: int, sample_interval: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, words in _tokenize_batches(batches):
        starts, row_idx = _window_starts(words, window)
        positions = rows["start"].to_numpy()[row_idx] + starts - words.first[row_idx]
        if sample_interval > 1:
            doc_hashes = splitmix64_mix(rows["doc_id"].to_numpy().view(np.uint64))[
                row_idx
            ]
            is_sampled = (
                splitmix64_mix(doc_hashes + positions.view(np.uint64)) % sample_interval
                == 0
            )
            starts = starts[is_sampled]
            row_idx = row_idx[is_sampled]
            positions = positions[is_sampled]
        yield _build_position_batch(
            rows,
            row_idx,
            positions,
            label=suffix_labels(words.hashes(), starts, window),
        )


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in text_slices(texts):
            yield _remove_spans(texts[chunk], spans[chunk])


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, offsets = flatten_to_bytes(texts)
    is_space = translate(data, build_translation_table()) == SPACE_BYTE
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
    word_offsets = np.searchsorted(starts, offsets)
    row_idx = offsets_to_segment_ids(word_offsets)
    stops = np.minimum(np.append(starts, len(data))[1:], offsets[row_idx + 1])

    is_removed = _span_mask(spans, word_offsets)
    removed_byte_idx = expand_ranges(starts[is_removed], stops[is_removed])
    new_offsets = offsets - np.searchsorted(removed_byte_idx, offsets)
    deduped_texts = to_binary_array(
        np.delete(data, removed_byte_idx), new_offsets
    ).cast(pa.string())
    counts = np.diff(word_offsets), np.bincount(
        row_idx[is_removed], minlength=len(texts)
    )
    columns = [pc.if_else(texts.is_valid(), deduped_texts, None), *counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
