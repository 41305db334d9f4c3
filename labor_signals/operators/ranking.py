"""Ranking and top-k helpers. The sort order must end in a tie-breaker for deterministic ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared at this precision so that floating-point summation order does not affect ranks.
SCORE_DECIMALS = 6


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top k rows with a 1-based `rank`. Each task keeps only k rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows of each group with a 1-based `rank`.

    Whole groups are never shuffled to one task. Spark limits each task to k rows per group before
    the shuffle; when k exceeds its window group limit threshold, that limit is applied explicitly.
    """

    def keep_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_k(
            df.withColumn("task", F.spark_partition_id()), *group_cols, "task"
        ).drop("task")
    return keep_top_k(df, *group_cols)


def order_by_score(tie_breaker: str, decimals: int = SCORE_DECIMALS) -> list[Column]:
    """Return sort expressions for rounded `score` descending, then `tie_breaker` ascending."""
    return [F.round("score", decimals).desc(), F.col(tie_breaker)]


def number_newest_first(monthly_df: DataFrame) -> DataFrame:
    """Sort a table with one row per month, newest first, and add a 1-based `position`."""
    month_desc = F.desc("month")
    position = F.row_number().over(Window.orderBy(month_desc))
    return monthly_df.withColumn("position", position).orderBy(month_desc)


def latest_value_aggs(
    columns: dict[str, str], order_col: str, condition: Column | None = None
) -> list[Column]:
    """Build aggregates that take values from the latest row by `order_col` matching `condition`.

    Null values are not skipped. `columns` maps each output name to its source column.
    """
    sort_key = (
        F.col(order_col) if condition is None else F.when(condition, F.col(order_col))
    )
    return [F.max_by(source, sort_key).alias(name) for name, source in columns.items()]
