"""Operators for DataFrames that hold multiple time series.

The window operators expect one row per series and date, as produced by `deduplicate_by_load_time`
or an aggregation. This bounds each window partition by the number of dates, regardless of how many
raw rows the series had.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.functions.dates import truncate_to_month
from labor_signals.functions.statistics import percent_change
from labor_signals.operators.ranking import top_k_per_group


def resample_monthly(
    df: DataFrame, group_cols: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return the mean value per series and `month`."""
    return df.groupBy(*group_cols, truncate_to_month(date_col).alias("month")).agg(
        F.avg(value_col).alias(value_col)
    )


def period_totals(
    events_df: DataFrame, date_col: str, value_col: str, grain: str
) -> DataFrame:
    """Return the `total` per non-empty `period`: 'week' (starting Monday), 'month' or 'year'."""
    return events_df.groupBy(F.trunc(date_col, grain).alias("period")).agg(
        F.sum(value_col).alias("total")
    )


def first_and_last_aggs(
    date_col: str, value_col: str, tie_break: str
) -> tuple[Column, Column]:
    """Return aggregates for the values on a group's first and last dates.

    In both cases, ties are resolved by the lowest `tie_break`.
    """
    negated_date = F.negative(F.unix_date(date_col))
    return (
        F.min_by(value_col, F.struct(date_col, tie_break)),
        F.min_by(value_col, F.struct(negated_date.alias(date_col), tie_break)),
    )


def date_range_aggs(date_col: Column | str) -> list[Column]:
    """Return aggregates for a group's `first_date` and `last_date`."""
    return [
        F.to_date(F.min(date_col)).alias("first_date"),
        F.to_date(F.max(date_col)).alias("last_date"),
    ]


def year_over_year_change(
    value_col: str, group_cols: Sequence[str] = (), by_calendar: bool = False
) -> Column:
    """Return the percent change of a monthly series over 12 rows, or over 12 calendar months.

    The results differ after a missing `month`, where the row-based lag goes one month further back.
    """
    if not by_calendar:
        prior_year_value = F.lag(value_col, 12).over(
            Window.partitionBy(*group_cols).orderBy("month")
        )
    else:
        month_number = F.year("month") * 12 + F.month("month")
        prior_year_window = (
            Window.partitionBy(*group_cols).orderBy(month_number).rangeBetween(-12, -12)
        )
        prior_year_value = F.first(value_col).over(prior_year_window)
    return percent_change(value_col, prior_year_value)


@dataclass(frozen=True)
class SpikeRule:
    """Defines a spike as a value more than `sigmas` standard deviations above the trailing mean."""

    window: int = 6
    min_periods: int = 4
    sigmas: float = 2.0
    tolerance: float = 1e-9


def flag_spikes(
    df: DataFrame,
    value_col: str,
    order_col: str,
    group_cols: Sequence[str] = (),
    rule: SpikeRule = SpikeRule(),
) -> DataFrame:
    """Add the trailing `baseline` and `threshold`, and a non-null `is_spike` flag."""
    trailing_window = (
        Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(-rule.window, -1)
    )
    trailing_stats = F.struct(
        F.count(value_col).over(trailing_window).alias("count"),
        F.avg(value_col).over(trailing_window).alias("mean"),
        F.stddev_samp(value_col).over(trailing_window).alias("spread"),
        F.min(value_col).over(trailing_window).alias("lowest"),
    )
    baseline = F.when(
        F.col("previous.count") >= rule.min_periods, F.col("previous.mean")
    )
    threshold = baseline + F.col("previous.spread") * rule.sigmas
    # Floating-point error can put the mean of identical, very large values below those values by
    # more than the tolerance.
    exceeds_min = F.col(value_col) > F.col("previous.lowest")
    is_spike = F.coalesce(
        exceeds_min & (F.col(value_col) - threshold > rule.tolerance), F.lit(False)
    )
    return (
        df.withColumn("previous", trailing_stats)
        .withColumns(
            {"baseline": baseline, "threshold": threshold, "is_spike": is_spike}
        )
        .drop("previous")
    )


def rebase_to_common_start(
    panel_df: DataFrame, order_col: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Return percent changes since the first period in which all source columns have a value.

    `column_map` maps each output column to its source column. Incomplete periods are dropped.
    """
    complete_df = panel_df.dropna(subset=list(column_map.values()))
    window = Window.orderBy(order_col)
    change_cols = [
        percent_change(source_col, F.first(source_col).over(window)).alias(output_col)
        for output_col, source_col in column_map.items()
    ]
    return complete_df.select(order_col, *change_cols)


def change_since(
    df: DataFrame,
    base_date: Column,
    group_cols: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add `change_pct` relative to `base_date`; null for any series with no value on that date."""
    base_df = df.filter(F.col(date_col) == base_date).select(
        *group_cols, F.col(value_col).alias("base")
    )
    joined_df = df.join(base_df, list(group_cols), "left")
    return joined_df.withColumn("change_pct", percent_change(value_col, "base")).drop(
        "base"
    )


def latest_with_change(
    df: DataFrame, group_cols: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return the latest observation per series, with `previous_date` and the `change` since."""
    date_desc_window = Window.partitionBy(*group_cols).orderBy(F.desc(date_col))
    latest_two_df = top_k_per_group(df, group_cols, [F.desc(date_col)], 2)
    changes_df = latest_two_df.select(
        *group_cols,
        date_col,
        value_col,
        F.lead(date_col).over(date_desc_window).alias("previous_date"),
        (F.col(value_col) - F.lead(value_col).over(date_desc_window)).alias("change"),
        "rank",
    )
    return changes_df.filter("rank = 1").drop("rank")


def join_markers_to_spans(
    spans_df: DataFrame, markers: Mapping[date, str]
) -> DataFrame:
    """Join each span to the markers between its `first_date` and `last_date`, inclusive."""
    marker_map = F.map_from_arrays(
        F.lit(list(markers)).cast("array<date>"),
        F.lit(list(markers.values())).cast("array<string>"),
    )
    exploded_df = spans_df.select(
        "*", F.explode(marker_map).alias("marker_date", "label")
    )
    return exploded_df.filter("marker_date between first_date and last_date")


def split_at_months(ranges_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each half-open date range at month boundaries. Empty ranges are dropped."""
    months = F.sequence(
        truncate_to_month(start_col),
        truncate_to_month(F.date_sub(end_col, 1)),
        F.expr("interval 1 month"),
    )
    exploded_df = ranges_df.filter(F.col(start_col) < F.col(end_col)).withColumn(
        "piece", F.explode(months)
    )
    return exploded_df.withColumns(
        {
            start_col: F.greatest(start_col, "piece"),
            end_col: F.least(end_col, F.add_months("piece", 1)),
        }
    ).drop("piece")
