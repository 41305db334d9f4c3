"""Helpers for searching user-supplied embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.arrays import collect_in_order


def filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose `embedding` has the expected dimensions, is finite and is not all zeros."""
    # NaN sorts above infinity, so checking the min and max catches every non-finite component.
    max_abs = F.greatest(F.array_max("embedding"), F.negative(F.array_min("embedding")))
    # array_contains returns null instead of false if the value is absent and an element is null.
    has_no_nulls = F.isnotnull(
        F.array_contains("embedding", F.lit(float("inf")).cast("float"))
    )
    is_finite_nonzero = (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls
    return vectors.filter((F.array_size("embedding") == dimensions) & is_finite_nonzero)


def mean_vectors(vectors: DataFrame, group_col: str) -> DataFrame:
    """Compute the element-wise mean `embedding` per non-null group, in double precision."""
    means = (
        vectors.filter(F.isnotnull(group_col))
        .select(group_col, F.posexplode("embedding").alias("axis", "component"))
        .groupBy(group_col, "axis")
        .agg(F.avg("component").alias("mean"))
    )
    return means.groupBy(group_col).agg(
        collect_in_order("mean", "axis").alias("embedding")
    )
