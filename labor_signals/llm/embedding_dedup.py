"""Near-duplicate embedding detection using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least c are within epsilon = sqrt(2 - 2c) of each other,
as are their projections onto any orthonormal axes. Vectors are sorted by their grid cell on the
leading principal axes, so each interval of the sort order has a small bounding box. Two intervals
are joined by recursive splitting: a pair is pruned once it is provably more than epsilon apart, and
linked in bulk once all its vectors are provably within epsilon. Spark splits down to block pairs,
and each task finishes the join for one *tile*, a group of neighbouring pairs that share blocks.
"""

from collections.abc import Iterator
from itertools import chain
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.llm.components import UnionFind, connected_components
from labor_signals.llm.intervals import (
    DISTANCE_TOLERANCE,
    compute_block_extents,
    classify_interval_pairs,
    build_interval_links,
)
from labor_signals.llm.vectors import (
    group_by_dimension,
    is_finite_nonzero,
    normalize_vectors,
)
from labor_signals.operators.joins import join_lookup
from labor_signals.operators.matrices import to_list_array
from labor_signals.operators.partitioning import bounded_sample, add_row_positions
from labor_signals.storage.folders import MaterializedRows, materialize

MIN_COSINE = 0.98
AXES = 8
SAMPLE_ROWS = 4_096
BLOCK_ROWS = 4_096

# Cells narrower than epsilon give tighter bounding boxes and keep unrelated vectors out of the
# blocks of a dense cluster.
_CELLS_PER_EPSILON = 4
# Maximum blocks per tile side. The span shrinks for high-dimensional vectors so that
# span * dimension stays within _TILE_COMPONENTS.
_TILE_BLOCKS, _TILE_COMPONENTS = 16, 1_024
# Tasks bisect intervals until they contain at most this many rows.
_LEAF_ROWS = 128


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    num_axes: int = AXES,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they have the same `label` and the double-precision cosine similarity of
    their `embedding`s is at least `min_cosine`. `kept` marks the smallest id in each connected
    component. The result is exact: `num_axes` (fitted on at most `sample_rows` vectors) and
    `block_rows` affect only performance. Identical vectors are compared once, links within a dense
    cluster are counted from its size, and tasks emit counts and a spanning forest instead of pairs.

    A row has no links if its id or label is null, or if its vector is null, zero or has non-finite
    values. Vectors of different dimensions never link. Repeated rows link like any other exact
    duplicates, extra columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    is_valid = (
        is_finite_nonzero("embedding") & F.isnotnull("label") & F.isnotnull("vec_id")
    )
    content_hash = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.struct("label", F.array_size("embedding").alias("length")).alias("kind"),
        F.when(is_valid, content_hash).alias("content"),
    )
    by_content = rows.filter("content IS NOT NULL").groupBy(
        "kind", "embedding", "content"
    )
    distinct = by_content.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-vectors")
    matches = materialize(
        _grid_similarity_join(distinct, min_cosine, num_axes, sample_rows, block_rows),
        "found",
    )

    degrees = matches.read().groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = (
        distinct.read()
        .select("content", "node", "copies")
        .join(degrees, "node", "left")
    )
    node_stats = node_stats.join(connected_components(matches.read()), "node", "left")
    linked = materialize(node_stats.filter("links > 0 OR copies > 1"), "linked-vectors")
    component = F.coalesce("component", "node", "vec_id")
    return (
        join_lookup(
            rows.select("vec_id", "content"), linked, "content", "vec_id", how="left"
        )
        .fillna({"links": 0, "copies": 1})
        .select(
            "vec_id",
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def compute_principal_axes(
    vectors: MaterializedRows, num_axes: int, sample_rows: int
) -> dict[int, np.ndarray]:
    """Return the top `num_axes` principal axes for each vector dimension in a bounded sample."""
    sample = bounded_sample(
        vectors.read(), vectors.count, sample_rows, F.xxhash64("content")
    )
    axes_by_dimension = {}
    for _, points in group_by_dimension(
        sample.select("embedding").toArrow()["embedding"].combine_chunks()
    ):
        directions = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[2]
        axes_by_dimension[points.shape[1]] = directions[:num_axes].T
    return axes_by_dimension


def pack_tiles(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (`kind`, `left`, `right`) pairs with their `tile`, and each tile's distinct blocks.

    A block is shuffled once per tile, regardless of how many of the tile's pairs reference it.
    """
    span = f"least(greatest({_TILE_COMPONENTS} div kind.length, 1), {_TILE_BLOCKS})"
    tiled = pairs.withColumn(
        "tile", F.expr(f"array(left div {span}, right div {span})")
    )
    block = F.explode(F.array("left", "right")).alias("block")
    return tiled, tiled.select("kind", "tile", block).distinct()


def candidate_slice_pairs(
    points: np.ndarray, left: slice, right: slice, radius: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf-sized slices whose bounding boxes are within `radius` of each other.

    `left` must either equal or precede `right`.
    """
    left_points = points[left]
    right_points = points[right]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    )
    if np.linalg.norm(gaps.clip(0)) > radius:
        return
    if max(len(left_points), len(right_points)) <= _LEAF_ROWS:
        yield left, right
        return
    for left_part in _split_interval(left):
        for right_part in _split_interval(right):
            if left_part.start <= right_part.start:
                yield from candidate_slice_pairs(points, left_part, right_part, radius)


def _grid_similarity_join(
    distinct: MaterializedRows,
    min_cosine: float,
    num_axes: int,
    sample_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return partial `links` counts to sum per `node`, each with a `parent` in its component."""
    epsilon = sqrt(2 - 2 * min_cosine)
    radius = epsilon + DISTANCE_TOLERANCE
    axes_by_dimension = compute_principal_axes(distinct, num_axes, sample_rows)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        projected = np.zeros((len(embeddings), num_axes))
        for selection, points in group_by_dimension(embeddings):
            basis = axes_by_dimension.get(
                points.shape[1], np.eye(points.shape[1], num_axes)
            )
            projected[selection, : basis.shape[1]] = points @ basis
        return to_list_array(projected)

    with_points = (
        distinct.read().drop("content").withColumn("point", project("embedding"))
    )
    cells = F.transform(
        "point", lambda coord: F.floor(coord * _CELLS_PER_EPSILON / radius)
    )
    ordered, row_count = add_row_positions(with_points, "kind", cells, "node")
    ordered = ordered.withColumn("block", F.expr(f"position div {block_rows}"))
    blocks = compute_block_extents(ordered)
    pairs, linked_intervals = classify_interval_pairs(
        blocks, -(-row_count // block_rows), epsilon
    )
    pairs, tile_blocks = pack_tiles(pairs)
    tile_vectors = ordered.join(
        materialize(tile_blocks, "tile-blocks").join_side(), ["kind", "block"]
    )
    tiles = tile_vectors.groupBy("kind", "tile").cogroup(pairs.groupBy("kind", "tile"))
    matches = tiles.applyInArrow(
        lambda tile, tile_pairs: _join_blocks(tile, tile_pairs, min_cosine, radius),
        "node long, parent long, links long",
    )
    return (
        matches
        if linked_intervals.isEmpty()
        else matches.union(build_interval_links(ordered, blocks, linked_intervals))
    )


def _join_blocks(
    tile: pa.Table, pairs: pa.Table, min_cosine: float, radius: float
) -> pa.Table:
    tile = tile.sort_by("position")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = normalize_vectors(tile["embedding"])
    points = np.asfortranarray(
        pc.list_flatten(tile["point"]).to_numpy().reshape(len(tile), -1)
    )
    block_slices = (
        [
            slice(*blocks.searchsorted([block, block + 1]))
            for block in pairs[side].to_pylist()
        ]
        for side in ("left", "right")
    )
    candidates = (
        candidate_slice_pairs(points, left_block, right_block, radius)
        for left_block, right_block in zip(*block_slices)
    )

    union_find = UnionFind(nodes)
    links = np.zeros(len(tile), np.int64)
    for left, right in chain.from_iterable(candidates):
        is_match = vectors[left] @ vectors[right].T >= min_cosine
        if left == right:
            is_match = np.triu(is_match, 1)
        if is_match.any():
            links[left] += is_match @ copies[right]
            links[right] += copies[left] @ is_match
            left_indices, right_indices = np.nonzero(is_match)
            union_find.connect(left.start + left_indices, right.start + right_indices)
    return pa.table(
        {"node": nodes, "parent": union_find.smallest(), "links": links}
    ).filter(links > 0)


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
