"""Cleaned tech layoff events, and monthly totals for tech and economy-wide layoffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.timeseries import period_totals
from labor_signals.presets import TOTAL_LAYOFFS
from labor_signals.sources.tables import LAYOFFS


def fill_missing_measures(staged_layoffs_df: DataFrame) -> DataFrame:
    """Fill nulls in the layoff count, percentage of staff and funds raised with 0."""
    return staged_layoffs_df.fillna(
        0, subset=["laid_off_count", "percentage", "funds_raised_m"]
    )


def clean_events(staged_layoffs_df: DataFrame) -> DataFrame:
    """Return the cleaned layoff events. Duplicate rows and IDs are preserved."""
    return fill_missing_measures(staged_layoffs_df).select(LAYOFFS.data_columns)


def monthly_tech_layoffs(events_df: DataFrame) -> DataFrame:
    """Sum the employees laid off as `fyi_tech_layoffs` for each month that has events."""
    totals_df = period_totals(events_df, "laid_off_date", "laid_off_count", "month")
    return totals_df.toDF("month", "fyi_tech_layoffs")


def monthly_official_layoffs(staged_jolts_df: DataFrame) -> DataFrame:
    """Return monthly economy-wide layoffs, both in thousands (as published) and as a headcount."""
    total_layoffs_df = staged_jolts_df.filter(F.col("series_id") == TOTAL_LAYOFFS)
    return total_layoffs_df.groupBy(F.col("month_date").alias("month")).agg(
        F.max("value").alias("bls_total_layoffs_k"),
        (F.max("value") * 1000).alias("bls_total_layoffs"),
    )
