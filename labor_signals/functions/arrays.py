"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive column expression so that it is evaluated once per row.

    Spark inlines a plain column into the lambdas and filters that reference it, recomputing it for
    every element or predicate. Generator output is computed only once per row.
    """
    return F.explode(F.array(expr))


def chunk_array(array_col: str, size: int) -> Column:
    """Split an array column into chunks of `size` elements. The last chunk may be shorter."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.array_size(array_col), F.lit(1)), F.lit(size)
    )
    return F.transform(starts, lambda start: F.slice(array_col, start, size))


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length numeric arrays in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def collect_in_order(value: Column | str, order_by: str) -> Column:
    """Aggregate a group's values into an array sorted by `order_by`. Group size must be bounded."""
    pairs = F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(pairs))["value"]


def run_end_offsets(sorted_col: str) -> Column:
    """Return the exclusive end offset of each run of equal elements in a sorted array column."""
    offsets = F.sequence(F.lit(0), F.array_size(sorted_col))
    return F.filter(
        offsets,
        lambda i: (i > 0) & ~F.get(sorted_col, i - 1).eqNullSafe(F.get(sorted_col, i)),
    )
