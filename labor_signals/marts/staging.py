"""Staging views over the raw tables. They filter rows and add columns, but do not deduplicate."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.functions.dates import (
    MONTH_CODES,
    parse_period_month,
    truncate_to_month,
    is_in_date_range,
)
from labor_signals.functions.text import first_matching_label
from labor_signals.operators.reshape import union_with_label
from labor_signals.operators.timeseries import date_range_aggs
from labor_signals.presets import (
    ANALYSIS_START,
    MARKET_CATEGORIES,
    OTHER_MARKET_CATEGORY,
)
from labor_signals.sources import tables


def headlines(raw_df: DataFrame, start: date = ANALYSIS_START) -> DataFrame:
    """Filter to headlines in the analysis period with non-null text. Empty strings are kept."""
    return raw_df.filter(
        F.isnotnull("full_text") & is_in_date_range("published_at", start)
    )


def stage_layoffs(raw_df: DataFrame, start: date = ANALYSIS_START) -> DataFrame:
    """Filter to layoff events in the analysis period with a non-null company."""
    return raw_df.filter(
        F.isnotnull("company") & is_in_date_range("laid_off_date", start)
    )


def stage_period_series(raw_df: DataFrame) -> DataFrame:
    """Filter period-coded series to non-null monthly values of any year and add `month_date`."""
    monthly_df = raw_df.filter(
        F.isnotnull("value") & F.col("period").isin(*MONTH_CODES)
    )
    return monthly_df.withColumn("month_date", parse_period_month("year", "period"))


def stage_dated_series(
    raw_df: DataFrame, start: date = ANALYSIS_START, value: str = "value"
) -> DataFrame:
    """Filter dated series to non-null values in the analysis period and add `month_date`."""
    observations_df = raw_df.filter(
        F.isnotnull(value) & is_in_date_range("observation_date", start)
    )
    return observations_df.withColumn(
        "month_date", truncate_to_month("observation_date")
    )


def stage_prices(raw_df: DataFrame, start: date = ANALYSIS_START) -> DataFrame:
    """Filter to non-null closing prices in the analysis period and add `month_date`."""
    return stage_dated_series(raw_df, start, value="close_val")


def stage_markets(raw_df: DataFrame) -> DataFrame:
    """Drop outcomes with a null probability and add `month_date` and `market_category`.

    No date filter is applied.
    """
    category = first_matching_label(
        F.lower("question"), MARKET_CATEGORIES, OTHER_MARKET_CATEGORY
    )
    return raw_df.filter(F.isnotnull("probability")).withColumns(
        {"month_date": truncate_to_month("snapshot_date"), "market_category": category}
    )


@dataclass(frozen=True)
class StagingView:
    """A view's raw table, cleaning function (given the analysis start date) and date column."""

    table: tables.Table
    clean: Callable[[DataFrame, date], DataFrame]
    date_column: str


VIEWS = {
    "stg_news_headlines": StagingView(tables.HEADLINES, headlines, "published_at"),
    "stg_layoffs": StagingView(tables.LAYOFFS, stage_layoffs, "laid_off_date"),
    "stg_bls_jolts": StagingView(
        tables.JOLTS, lambda raw_df, _: stage_period_series(raw_df), "month_date"
    ),
    "stg_bls_cps": StagingView(
        tables.CPS, lambda raw_df, _: stage_period_series(raw_df), "month_date"
    ),
    "stg_fred_series": StagingView(tables.FRED, stage_dated_series, "observation_date"),
    "stg_stock_prices": StagingView(tables.PRICES, stage_prices, "observation_date"),
    "stg_job_postings": StagingView(
        tables.POSTINGS, stage_dated_series, "observation_date"
    ),
    "stg_prediction_markets": StagingView(
        tables.MARKETS, lambda raw_df, _: stage_markets(raw_df), "snapshot_date"
    ),
}


def publish_views(
    read_raw: Callable[[str], DataFrame], start: date = ANALYSIS_START
) -> None:
    """Register the eight temp views for ad hoc SQL. `read_raw` takes a table name."""
    for name, view in VIEWS.items():
        view.clean(read_raw(view.table.name), start).createOrReplaceTempView(name)


def describe_views(spark: SparkSession) -> DataFrame:
    """Return the `row_count` and the minimum and maximum date of each published view."""
    summaries = {
        name: spark.table(name).agg(
            F.count("*").alias("row_count"), *date_range_aggs(view.date_column)
        )
        for name, view in VIEWS.items()
    }
    return union_with_label(summaries, "view_name")
