"""Compute the true depths of suffix tree nodes that are deeper than the labelled depth.

Each window of words maps to one node at the labelled depth, identified by its first leaf (first
occurrence). Two suffixes share a path as long as their subsequent windows map to the same node, so
the depth at which they diverge can be derived from node ids alone, without shuffling any text.

Node ids are run-length encoded as *edges*: windows `start` to `stop` of a document whose first
leaves are consecutive in one source document, at an offset of `shift` words. A window that no edge
covers is itself a first leaf.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.llm.arrays import lengths_to_offsets
from labor_signals.llm.documents import DOC_KEY
from labor_signals.operators.joins import join_lookup
from labor_signals.storage.folders import materialize

_REPEATS_SCHEMA = "doc_id long, version long, start long, stop long, source_id long, source_start long"
_REPEAT_COLUMNS = [field.split()[0] for field in _REPEATS_SCHEMA.split(",")]


class Edge(NamedTuple):
    """A range of consecutive windows in a document and the location of their first leaves."""

    start: int
    stop: int
    source_id: int
    source_version: int
    shift: int

    @property
    def source(self) -> tuple[int, int]:
        """The key of the document that contains the first leaves."""
        return self.source_id, self.source_version


def find_maximal_repeats(
    leaves: DataFrame, duplicates: DataFrame, window: int
) -> DataFrame:
    """Return the maximal repeats between leaves and their nodes' first leaves, as word offsets.

    `leaves` contains every leaf except the first of each node: the document key, `start`, and the
    `source_id`, `source_version` and `shift` of the first leaf. `duplicates` contains the documents
    excluded from `leaves` because an `original` with a smaller id has the same text, along with the
    `stop` of their windows. A task processes one document at a time, holding its edges and the
    source edges that may extend its matches.
    """
    edges = materialize(_merge_windows_into_edges(leaves), "edges").read()
    edges = edges.unionByName(
        materialize(_build_duplicate_edges(edges, duplicates), "copied-edges").read()
    )
    doc_edges = edges.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct(*Edge._fields)).alias("edges")
    )
    paths = doc_edges.join(_collect_adjacent_edges(edges), DOC_KEY, "left")
    return paths.mapInArrow(partial(_find_repeats_in_batches, window), _REPEATS_SCHEMA)


def _merge_windows_into_edges(leaves: DataFrame) -> DataFrame:
    """Merge windows that are consecutive in both the document and its source into edges."""
    alignment_key = [*DOC_KEY, "source_id", "source_version", "shift"]
    run_id = F.col("start") - F.dense_rank().over(
        Window.partitionBy(*alignment_key).orderBy("start")
    )
    runs = (
        leaves.repartition(*DOC_KEY)
        .withColumn("run", run_id)
        .groupBy(*alignment_key, "run")
    )
    return runs.agg(
        F.min("start").alias("start"), (F.max("start") + 1).alias("stop")
    ).drop("run")


def _build_duplicate_edges(edges: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Give each duplicate its original's edges, filling the gaps with edges to the original."""
    end_markers = duplicates.selectExpr(
        "original as doc_id", "version", "stop as start", "stop"
    ).distinct()
    original_edges = edges.join(end_markers.select(DOC_KEY), DOC_KEY, "left_semi")
    gaps = (
        original_edges.select(end_markers.columns)
        .union(end_markers)
        .select(
            "version",
            F.lag("stop", 1, 0)
            .over(Window.partitionBy(*DOC_KEY).orderBy("start"))
            .alias("start"),
            F.col("start").alias("stop"),
            F.col("doc_id").alias("source_id"),
            F.col("version").alias("source_version"),
            F.lit(0).alias("shift"),
        )
    )
    paths = materialize(
        original_edges.drop("doc_id").unionByName(gaps.filter("start < stop")), "paths"
    )
    return join_lookup(duplicates.select(DOC_KEY), paths, "version", spread_by="doc_id")


def _collect_adjacent_edges(edges: DataFrame) -> DataFrame:
    """Collect, per document, the contiguous runs of source edges at junctions of its own edges.

    A run is fetched only if it starts at the node that the document continues with. Most paths
    diverge at the junction, so without this filter a document assembled from many passages would
    fetch a long run for each passage.
    """
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start")
    edge = F.struct(*Edge._fields)
    with_neighbours = edges.withColumns(
        {
            "before": F.lag(edge).over(window_spec),
            "after": F.lead(edge).over(window_spec),
            "run": F.col("stop")
            - F.sum(F.col("stop") - F.col("start")).over(window_spec),
            "most": F.count("*").over(Window.partitionBy(*DOC_KEY)).cast("int"),
        }
    )
    junctions = F.expr("stack(2, start, before.stop, before, stop, after.start, after)")
    lookups = with_neighbours.select(
        "*", junctions.alias("joint", "touched", "next")
    ).filter("joint = touched")
    source_position = F.col("joint") + F.col("shift")
    boundary = _make_boundary_struct(
        "source_id", "source_version", source_position, F.col("next"), F.col("joint")
    )
    lookups = lookups.select(*DOC_KEY, "most", boundary).distinct()

    run_edges = F.sort_array(F.collect_list(edge)).alias("edges")
    endpoints = F.expr(
        "stack(2, edges[0].start, edges, array_max(edges.stop), reverse(edges))"
    )
    runs = (
        with_neighbours.groupBy(*DOC_KEY, "run")
        .agg(run_edges)
        .select(*DOC_KEY, endpoints.alias("at", "edges"))
    )
    runs = runs.select(
        _make_boundary_struct(*DOC_KEY, F.col("at"), F.col("edges")[0], F.col("at")),
        "edges",
    )
    runs = runs.join(lookups.select("border").distinct(), "border", "left_semi")
    matched = join_lookup(
        lookups, materialize(runs, "bordering-edges"), "border", spread_by="doc_id"
    )
    # Matching paths align edge by edge, so each run can be truncated to the document's edge count.
    adjacent_run = F.struct(
        "border.doc_id", "border.version", F.slice("edges", 1, "most").alias("edges")
    )
    return matched.groupBy(*DOC_KEY).agg(
        F.collect_list(adjacent_run).alias("bordering")
    )


def _make_boundary_struct(
    id_col: str, version_col: str, position: Column, next_edge: Column, junction: Column
) -> Column:
    """Build a join key from a source position and the node of `next_edge` at its `junction`."""
    key = (
        F.col(column).alias(name)
        for column, name in zip((id_col, version_col), DOC_KEY)
    )
    source = (next_edge[name].alias(name) for name in ("source_id", "source_version"))
    node = (junction + next_edge["shift"]).alias("source_at")
    return F.struct(*key, position.alias("at"), *source, node).alias("border")


def _find_repeats_in_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *source_keys, adjacent_edges = batch["bordering"].flatten().flatten()
        runs = zip(_iter_rows(source_keys), _iter_edge_lists(adjacent_edges))
        repeats = []
        keys = _iter_rows([batch[name] for name in DOC_KEY])
        for key, doc_edges, num_runs in zip(
            keys,
            _iter_edge_lists(batch["edges"]),
            _get_list_lengths(batch["bordering"]),
        ):
            paths = _extend_edges(key[0], doc_edges, islice(runs, num_runs))
            for start, stop, source_id, _, shift in paths:
                repeats.append(
                    (*key, start, stop + window - 1, source_id, start + shift)
                )
        if repeats:
            yield pa.record_batch(list(map(list, zip(*repeats))), _REPEAT_COLUMNS)


def _iter_rows(columns: list[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_numpy().tolist() for column in columns))


def _get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _iter_edge_lists(lists: pa.ListArray) -> Iterator[list[Edge]]:
    """Yield each list of edges. Converting via NumPy is much faster than converting each struct."""
    fields = np.column_stack([field.to_numpy() for field in lists.flatten().flatten()])
    for start, stop in pairwise(lengths_to_offsets(_get_list_lengths(lists))):
        yield list(map(Edge._make, fields[start:stop].tolist()))


def _extend_edges(
    doc_id: int,
    doc_edges: list[Edge],
    adjacent_runs: Iterator[tuple[tuple, list[Edge]]],
) -> list[Edge]:
    """Extend each edge into an earlier document in both directions until the paths diverge."""
    doc_edges, edges_by_source = sorted(doc_edges), defaultdict(list)
    for source, run in adjacent_runs:
        edges_by_source[source] += run
    for edges in edges_by_source.values():
        edges.sort()
    paths = []
    for edge in doc_edges:
        if edge.source_id == doc_id or (paths and edge.stop <= paths[-1].stop):
            continue
        left, right = (
            _find_divergence(doc_edges, edges_by_source[edge.source], edge, step)
            for step in (-1, 1)
        )
        while paths and paths[-1].start > left:
            paths.pop()
        paths.append(edge._replace(start=left + 1, stop=right))
    return paths


def _find_divergence(
    doc_edges: list[Edge], source_edges: list[Edge], edge: Edge, step: int
) -> int:
    """Return the first window past `edge`, in direction `step`, where document and source differ."""
    identity_edge = Edge(-inf, inf, *edge.source, 0)
    position = edge.stop if step > 0 else edge.start - 1
    while doc_edge := _find_edge_at(doc_edges, position):
        source_edge = (
            _find_edge_at(source_edges, position + edge.shift) or identity_edge
        )
        if (doc_edge.source, doc_edge.shift) != (
            source_edge.source,
            source_edge.shift + edge.shift,
        ):
            break
        if step > 0:
            position = min(doc_edge.stop, source_edge.stop - edge.shift)
        else:
            position = max(doc_edge.start, source_edge.start - edge.shift) - 1
    return position


def _find_edge_at(edges: list[Edge], position: int) -> Edge | None:
    next_index = bisect_right(edges, (position, inf))
    return (
        edges[next_index - 1]
        if next_index and position < edges[next_index - 1].stop
        else None
    )
