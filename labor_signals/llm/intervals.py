"""Find candidate pairs for comparison among intervals of a sorted sequence of unit vectors.

Intervals form a hierarchy: blocks are the leaves, and each level merges several intervals from the
level below. An interval's *extent* is a bounding box around its projected points and a bounding
ball around its full vectors. Extents can prove that two intervals are *distant* (no vector pair is
within the distance threshold) or *linked* (every pair is). Only undecided pairs are split further,
so links within a dense cluster of near-duplicates are counted without pairwise comparisons.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.llm.vectors import normalize_vectors
from labor_signals.storage.folders import materialize

# Keeps floating-point error from deciding pairs that lie right at the threshold.
DISTANCE_TOLERANCE = 1e-6

# Each interval splits into 2 ** _SPLIT_BITS child intervals.
_SPLIT_BITS = 4
_EXTENT_SCHEMA = (
    "low array<double>, high array<double>, centre array<double>, radius double,"
    " copies long, least long"
)


def compute_block_extents(vectors_df: DataFrame) -> DataFrame:
    """Compute one extent per (`kind`, `block`) from (`node`, `copies`, `embedding`, `point`) rows.

    Each extent has a bounding box, a bounding ball, the total `copies` and the minimum node (`least`).
    """
    box_exprs = ["point AS low", "point AS high"]
    ball_exprs = ["embedding AS centre", "0D AS radius"]
    point_extents_df = vectors_df.selectExpr(
        "kind", "block", *box_exprs, *ball_exprs, "copies", "node AS least"
    )
    return _merge_extents(point_extents_df, normalize_vectors)


def classify_interval_pairs(
    extents_df: DataFrame, count: int, epsilon: float
) -> tuple[DataFrame, DataFrame]:
    """Return the undecided block pairs and linked interval pairs for the extents of `count` blocks.

    Undecided pairs are (`kind`, `left`, `right`) rows with `left <= right`. Linked pairs have a
    `kind`, the bit `shift` that maps a block to its interval, and `one` and `other` structs of
    (`block`, `copies`, `least`). Any two vectors of the same kind within `epsilon` of each other are
    covered by exactly one pair across the two results.
    """
    levels = [extents_df]
    while (count := -(-count // 2**_SPLIT_BITS)) > 1:
        children_df = levels[-1].withColumn("block", F.shiftright("block", _SPLIT_BITS))
        levels.append(_merge_extents(children_df, _to_matrix))
    undecided_df, linked_dfs = None, []
    for level in reversed(range(len(levels))):
        candidates_df = materialize(
            _refine_pairs(undecided_df, levels[level], epsilon), "interval-pairs"
        ).read()
        linked_dfs.append(
            candidates_df.filter("linked").withColumn(
                "shift", F.lit(level * _SPLIT_BITS)
            )
        )
        undecided_df = candidates_df.filter("NOT linked").select(
            "kind", "one.block", "other.block"
        )
        undecided_df = undecided_df.toDF("kind", "left", "right")
    return undecided_df, reduce(DataFrame.union, linked_dfs).drop("linked")


def build_interval_links(
    vectors_df: DataFrame, blocks_df: DataFrame, linked_df: DataFrame
) -> DataFrame:
    """Return (`node`, `parent`, `links`) rows with link counts and spanning edges for linked pairs.

    Each vector's parent is the minimum node of its interval, and one more edge connects the minimum
    nodes of each pair.
    """
    reversed_df = linked_df.filter("one != other").selectExpr(
        "kind", "other", "one", "shift"
    )
    by_interval = linked_df.union(reversed_df).groupBy(
        "kind", "shift", F.col("one.block").alias("ancestor")
    )
    interval_totals_df = by_interval.agg(
        F.sum("other.copies").alias("partners"),
        F.bool_or(F.expr("one = other")).alias("with_itself"),
        F.min("one.least").alias("parent"),
    )
    shifts = F.explode(F.lit(list(range(0, 64, _SPLIT_BITS)))).alias("shift")
    ancestors_df = blocks_df.select("kind", "block", shifts)
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.expr("shiftright(block, shift)")
    )
    by_block = ancestors_df.join(
        interval_totals_df, ["kind", "shift", "ancestor"]
    ).groupBy("kind", "block")
    block_totals = by_block.agg(
        F.sum("partners"), F.bool_or("with_itself"), F.min("parent")
    )
    block_totals = materialize(
        block_totals.toDF("kind", "block", "partners", "with_itself", "parent"), "gains"
    )

    members_df = vectors_df.join(block_totals.join_side(), ["kind", "block"])
    members_df = members_df.selectExpr(
        "node", "parent", "partners - if(with_itself, copies, 0) AS links"
    )
    endpoint_cols = "one.least", "other.least"
    return members_df.union(
        linked_df.select(F.greatest(*endpoint_cols), F.least(*endpoint_cols), F.lit(0))
    )


def _refine_pairs(
    pairs_df: DataFrame | None, children_df: DataFrame, epsilon: float
) -> DataFrame:
    """Expand each interval pair into pairs of child intervals and prune the distant ones."""
    parent_id = F.shiftright("block", _SPLIT_BITS)
    children_df = children_df.select(
        "kind", parent_id, F.struct(*children_df.drop("kind").columns)
    )
    left_df = children_df.toDF("kind", "left", "one")
    right_df = children_df.toDF("kind", "right", "other")
    # The search starts with each kind's root (interval 0, the whole sequence) paired with itself.
    root_pairs_df = left_df.withColumn("right", F.lit(0))
    left_expanded_df = (
        root_pairs_df if pairs_df is None else pairs_df.join(left_df, ["kind", "left"])
    )
    child_pairs_df = left_expanded_df.join(right_df, ["kind", "right"]).filter(
        "one.block <= other.block"
    )

    gaps = F.concat(
        _subtract_vectors("one.low", "other.high"),
        _subtract_vectors("other.low", "one.high"),
    )
    box_dist = _l2_norm(F.filter(gaps, lambda gap: gap > 0))
    centre_dist = _l2_norm(_subtract_vectors("one.centre", "other.centre"))
    radius_sum = F.col("one.radius") + F.col("other.radius")
    candidates_df = child_pairs_df.filter(
        F.greatest(box_dist, centre_dist - radius_sum) <= epsilon + DISTANCE_TOLERANCE
    )
    bound_fields = "low", "high", "centre", "radius"
    sides = [
        F.col(side).dropFields(*bound_fields).alias(side) for side in ("one", "other")
    ]
    return candidates_df.select(
        "kind",
        *sides,
        (centre_dist + radius_sum <= epsilon - DISTANCE_TOLERANCE).alias("linked"),
    )


def _subtract_vectors(left_col: str, right_col: str) -> Column:
    return F.zip_with(left_col, right_col, lambda a, b: a - b)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _merge_extents(
    extents_df: DataFrame, read_centres: Callable[[pa.ChunkedArray], np.ndarray]
) -> DataFrame:
    """Merge the extents of each (`kind`, `block`) group into one enclosing extent."""

    def merge_group(group: pa.Table) -> pa.Table:
        centres = read_centres(group["centre"])
        centre = centres.mean(axis=0)
        radii = np.linalg.norm(centres - centre, axis=1) + group["radius"].to_numpy()
        extent = {
            "low": [_to_matrix(group["low"]).min(axis=0)],
            "high": [_to_matrix(group["high"]).max(axis=0)],
            "centre": [centre],
            "radius": [radii.max()],
            "copies": [group["copies"].to_numpy().sum()],
            "least": [group["least"].to_numpy().min()],
        }
        return pa.table(
            {"kind": group["kind"][:1], "block": group["block"][:1], **extent}
        )

    schema = f"kind {extents_df.schema['kind'].dataType.simpleString()}, block long, {_EXTENT_SCHEMA}"
    merged_df = extents_df.groupBy("kind", "block").applyInArrow(merge_group, schema)
    return materialize(merged_df, "extents").read()


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
