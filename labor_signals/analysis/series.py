"""Time-series analyses applied to all stored series and tickers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.dates import is_in_date_range
from labor_signals.marts.economy import monthly_means_with_base_year
from labor_signals.operators import timeseries
from labor_signals.operators.dedup import deduplicate_by_load_time
from labor_signals.operators.reshape import pivot
from labor_signals.presets import ANALYSIS_START, WATCHLIST

_OBSERVATION_KEY = ("series_id", "observation_date")


def compute_monthly_yoy(
    raw_series: DataFrame, start: date = ANALYSIS_START, by_calendar: bool = False
) -> DataFrame:
    """Compute each series' monthly mean and `yoy_pct`.

    The `start` filter is applied last so that prior-year base values remain available.
    """
    yoy_pct = timeseries.year_over_year_change("value", ["series_id"], by_calendar)
    monthly_means = monthly_means_with_base_year(raw_series, start)
    return monthly_means.withColumn("yoy_pct", yoy_pct).filter(
        is_in_date_range("month", start)
    )


def detect_spikes(
    raw_series: DataFrame, rule: timeseries.SpikeRule = timeseries.SpikeRule()
) -> DataFrame:
    """Return the observations that spike above their series' trailing baseline."""
    observations = deduplicate_observations(raw_series.filter(F.isnotnull("value")))
    flagged = timeseries.flag_spikes(
        observations, "value", "observation_date", ["series_id"], rule
    )
    return flagged.filter("is_spike").drop("is_spike")


def deduplicate_observations(raw_series: DataFrame) -> DataFrame:
    """Keep the earliest-loaded row per series and date, even if its value is null."""
    return deduplicate_by_load_time(
        raw_series.filter(F.isnotnull("observation_date")), _OBSERVATION_KEY
    )


def get_latest_observations(raw_series: DataFrame) -> DataFrame:
    """Return each series' latest observation and its change from the previous one."""
    observations = deduplicate_observations(raw_series)
    return timeseries.latest_with_change(
        observations, ["series_id"], "observation_date", "value"
    )


def get_markers_in_range(
    raw_series: DataFrame, markers: Mapping[date, str]
) -> DataFrame:
    """Return the markers dated between each series' first and last non-null observation."""
    date_ranges = (
        raw_series.filter(F.isnotnull("value"))
        .groupBy("series_id")
        .agg(*timeseries.date_range_aggs("observation_date"))
    )
    return timeseries.join_markers_to_spans(date_ranges, markers).select(
        "series_id", "marker_date", "label", "first_date", "last_date"
    )


def normalize_prices(raw_prices: DataFrame) -> DataFrame:
    """Return daily closes with `change_pct` relative to the first trading day in the table."""
    valid_prices = raw_prices.filter(
        F.isnotnull("observation_date") & F.isnotnull("close_val")
    )
    base_date = valid_prices.agg(F.min("observation_date")).scalar()
    daily_closes = valid_prices.groupBy("ticker", "observation_date").agg(
        F.avg("close_val").alias("close_val")
    )
    return timeseries.change_since(
        daily_closes, base_date, ["ticker"], "observation_date", "close_val"
    )


def pivot_watchlist(normalized_prices: DataFrame) -> DataFrame:
    """Pivot `normalize_prices` output to one row per day and one column per watchlist ticker."""
    watchlist_prices = normalized_prices.filter(
        F.col("ticker").isin(*WATCHLIST.values())
    )
    return pivot(
        watchlist_prices, "observation_date", "ticker", "change_pct", WATCHLIST
    )


def summarize_coverage(
    observations: DataFrame, series_col: str, date_col: Column | str
) -> DataFrame:
    """Summarize dated observations in one row: series count, date range and default chart start."""
    series_dates = observations.select(
        series_col, F.to_date(date_col).alias("day")
    ).dropna()
    coverage = series_dates.agg(
        F.count_distinct(series_col).alias("series_count"),
        *timeseries.date_range_aggs("day")
    )
    predates_analysis = F.col("first_date") < ANALYSIS_START
    default_start = F.when(predates_analysis, ANALYSIS_START).otherwise(
        F.col("first_date")
    )
    return coverage.withColumn("default_start", default_start)
