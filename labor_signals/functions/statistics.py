"""Ratio and correlation functions that return null instead of raising when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(part: Column, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`; null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percent change from `base` to `value`; null if `base` is 0."""
    return (F.try_divide(value, base) - 1) * 100


def pearson_corr(x: str, y: str) -> Column:
    """Aggregate non-null pairs into a Pearson correlation; null if either column is constant.

    Spark's `corr` raises on a constant column, and merging partial aggregates can give such a
    column a nonzero variance through floating-point error. Comparing min and max is an exact check.
    """
    both_not_null = F.isnotnull(x) & F.isnotnull(y)
    paired_x, paired_y = (F.when(both_not_null, F.col(name)) for name in (x, y))
    has_variance = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    stddev_product = F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    return F.when(
        has_variance, F.try_divide(F.covar_pop(paired_x, paired_y), stddev_product)
    )
