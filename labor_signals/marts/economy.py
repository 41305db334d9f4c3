"""The monthly macro panel: control variables that separate business-cycle effects from AI effects."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals import presets
from labor_signals.functions.dates import is_in_date_range
from labor_signals.marts import staging
from labor_signals.marts.markets import pivot_tickers
from labor_signals.operators.reshape import join_to_spine, pivot
from labor_signals.operators.timeseries import resample_monthly, year_over_year_change

MACRO_COLUMNS = (
    "month",
    "unemployment_rate",
    "youth_unemployment_rate",
    "nonfarm_payroll_k",
    "info_employment_k",
    "fed_funds_rate",
    "cpi_yoy_pct",
    "core_cpi_yoy_pct",
    "postings_total_idx",
    "postings_software_idx",
    "sp500_close",
    "sp500_return_pct",
    "qqq_close",
    "qqq_return_pct",
)

_LABOUR_SERIES = {
    "unemployment_rate": presets.UNEMPLOYMENT_RATE,
    "nonfarm_payroll_k": presets.NONFARM_PAYROLL,
}
_SPINE_SERIES = {
    **_LABOUR_SERIES,
    "info_employment_k": presets.INFORMATION_EMPLOYMENT,
    "fed_funds_rate": presets.POLICY_RATE,
    "cpi": presets.CONSUMER_PRICES,
    "core_cpi": presets.CORE_CONSUMER_PRICES,
}


def monthly_means_with_base_year(raw_fred_df: DataFrame, start: date) -> DataFrame:
    """Compute monthly means with a one-year lookback from `start`, for year-over-year changes."""
    observations_df = staging.stage_dated_series(
        raw_fred_df, date(start.year - 1, start.month, 1)
    )
    return resample_monthly(observations_df, ["series_id"], "observation_date", "value")


def macro_spine(
    raw_fred_df: DataFrame, start: date = presets.ANALYSIS_START
) -> DataFrame:
    """Return employment, the policy rate and inflation for each month with data for any of them."""
    filtered_df = raw_fred_df.filter(F.col("series_id").isin(*_SPINE_SERIES.values()))
    monthly_means_df = monthly_means_with_base_year(filtered_df, start)
    inflation_cols = {
        f"{index}_yoy_pct": year_over_year_change(index)
        for index in ("cpi", "core_cpi")
    }
    return (
        pivot(monthly_means_df, "month", "series_id", "value", _SPINE_SERIES)
        .withColumns(inflation_cols)
        .filter(is_in_date_range("month", start))
        .drop("cpi", "core_cpi")
    )


def youth_unemployment(staged_cps_df: DataFrame) -> DataFrame:
    """Return monthly unemployment for ages 20 to 24, an early indicator of entry-level job loss."""
    youth_df = staged_cps_df.filter(F.col("series_id") == presets.YOUTH_UNEMPLOYMENT)
    by_month = youth_df.groupBy(F.col("month_date").alias("month"))
    return by_month.agg(F.max("value").alias("youth_unemployment_rate"))


def postings_indexes(staged_postings_df: DataFrame) -> DataFrame:
    """Compute monthly means of the total job postings index and of the pooled software sectors."""
    is_total = F.col("series_id") == presets.ALL_POSTINGS
    is_software = F.col("series_id").startswith(presets.SOFTWARE_POSTINGS_PREFIX)
    filtered_df = staged_postings_df.filter(is_total | is_software)
    return filtered_df.groupBy(F.col("month_date").alias("month")).agg(
        F.avg(F.when(is_total, F.col("value"))).alias("postings_total_idx"),
        F.avg(F.when(is_software, F.col("value"))).alias("postings_software_idx"),
    )


def stock_indexes(performance_df: DataFrame) -> DataFrame:
    """Return the monthly close and return for the S&P 500 and QQQ."""
    return pivot_tickers(performance_df, ["sp500", "qqq"], "return_pct")


def macro_panel(
    raw_fred_df: DataFrame,
    staged_cps_df: DataFrame,
    staged_postings_df: DataFrame,
    performance_df: DataFrame,
    start: date = presets.ANALYSIS_START,
) -> DataFrame:
    """Build the full macro panel, aggregating each source to monthly grain before joining."""
    monthly_dfs = [
        youth_unemployment(staged_cps_df),
        postings_indexes(staged_postings_df),
        stock_indexes(performance_df),
    ]
    return join_to_spine(macro_spine(raw_fred_df, start), monthly_dfs).select(
        *MACRO_COLUMNS
    )


def labour_spine(staged_fred_df: DataFrame) -> DataFrame:
    """Return unemployment and payrolls per reporting month (a month with a value in any series).

    Weekly series can therefore add a month to the spine before its monthly metrics are published.
    """
    series_df = staged_fred_df.withColumnRenamed("month_date", "month")
    return pivot(series_df, "month", "series_id", "value", _LABOUR_SERIES)
