"""Layoff breakdowns and trends, and correlations between tech layoffs and the wider economy.

`panel` has the layoff columns of the integrated digest, and `events` are cleaned layoff events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.statistics import pearson_corr
from labor_signals.functions.text import map_display_name
from labor_signals.marts.layoffs import monthly_tech_layoffs, fill_missing_measures
from labor_signals.operators.ranking import top_k, top_k_per_group
from labor_signals.operators.reshape import pivot, unpivot
from labor_signals.operators.timeseries import period_totals
from labor_signals.presets import INDUSTRY_LAYOFFS, TURNOVER_NAMES

# Macro control variables that could explain tech layoffs as part of an ordinary business cycle.
CONTROL_MEASURES = (
    "unemployment_rate",
    "youth_unemployment_rate",
    "fed_funds_rate",
    "cpi_yoy_pct",
    "core_cpi_yoy_pct",
    "postings_total_idx",
    "postings_software_idx",
    "sp500_return_pct",
    "qqq_return_pct",
)


def compute_economy_correlation(panel: DataFrame) -> DataFrame:
    """Correlate tech and economy-wide layoffs, returning one row with the month count and range."""
    return panel.agg(
        F.count("*").alias("month_count"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        pearson_corr("bls_total_layoffs", "fyi_tech_layoffs").alias("corr_bls_tech"),
    )


def build_trend_comparison(panel: DataFrame) -> DataFrame:
    """Unpivot both layoff series, dividing the economy-wide one by ten to fit the same axis."""
    series = {
        "tech": F.col("fyi_tech_layoffs"),
        "economy_tenth": F.col("bls_total_layoffs") / 10,
    }
    return unpivot(panel, ["month"], series, "series", "persons")


def compute_control_correlations(macro: DataFrame, events: DataFrame) -> DataFrame:
    """Correlate tech layoffs with each control measure. Measures without data still get a row."""
    monthly = macro.join(monthly_tech_layoffs(events), "month", "left").fillna(
        {"fyi_tech_layoffs": 0}
    )
    correlation_aggs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("month_count"),
            pearson_corr(measure, "fyi_tech_layoffs").alias("correlation"),
        )
        for measure in CONTROL_MEASURES
    ]
    return monthly.agg(F.array(*correlation_aggs).alias("results")).select(
        F.inline("results")
    )


def compute_turnover_correlations(
    staged_turnover: DataFrame, events: DataFrame
) -> DataFrame:
    """Correlate each JOLTS series with tech layoffs, over the months present in both."""
    levels = (
        staged_turnover.filter(F.isnotnull("series_id") & F.isnotnull("year"))
        .groupBy("series_id", F.col("month_date").alias("month"))
        .agg(F.max("value").alias("level"))
    )
    # The layoff totals have only one row per month, so they are small enough to broadcast.
    joined = levels.join(F.broadcast(monthly_tech_layoffs(events)), "month", "left")
    return joined.groupBy("series_id").agg(
        F.count("fyi_tech_layoffs").alias("month_count"),
        pearson_corr("level", "fyi_tech_layoffs").alias("correlation"),
    )


def pivot_by_industry(staged_turnover: DataFrame) -> DataFrame:
    """Pivot monthly JOLTS layoffs, in thousands, to one column per tracked industry."""
    industry_layoffs = staged_turnover.filter(
        F.col("series_id").isin(*INDUSTRY_LAYOFFS.values())
    )
    monthly = industry_layoffs.withColumnRenamed("month_date", "month")
    return pivot(monthly, "month", "series_id", "value", INDUSTRY_LAYOFFS, how=F.avg)


def build_turnover_cycle(staged_turnover: DataFrame) -> DataFrame:
    """Return openings, hires, quits and layoffs as labeled series.

    Layoffs alone would not reveal a stagnant job market.
    """
    return staged_turnover.filter(F.col("series_id").isin(*TURNOVER_NAMES)).select(
        F.col("month_date").alias("month"),
        map_display_name("series_id", TURNOVER_NAMES).alias("series"),
        F.col("value").alias("level_k"),
    )


def compute_weekly_totals(events: DataFrame) -> DataFrame:
    """Sum layoff headcount by week, starting on Monday. Weeks without events are omitted."""
    return period_totals(events, "laid_off_date", "laid_off_count", "week").toDF(
        "week_start", "laid_off"
    )


def get_top_groups(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k industries and the top k funding stages by total layoff headcount."""
    totals = (
        events.unpivot(
            "laid_off_count", ["industry", "stage"], "dimension", "group_name"
        )
        .filter(F.isnotnull("group_name"))
        .groupBy("dimension", "group_name")
        .agg(F.sum("laid_off_count").alias("laid_off"))
    )
    ranked = top_k_per_group(
        totals, ["dimension"], [F.desc("laid_off"), "group_name"], k
    )
    return ranked.select("dimension", "rank", "group_name", "laid_off")


def get_largest_events(staged_layoffs: DataFrame, k: int = 15) -> DataFrame:
    """Return the k largest layoff events, breaking ties by most recent date."""
    order_by = [
        F.desc("laid_off_count"),
        F.desc("laid_off_date"),
        "layoff_id",
        "loaded_at",
    ]
    return top_k(fill_missing_measures(staged_layoffs), order_by, k).select(
        "rank",
        "layoff_id",
        "company",
        "industry",
        "laid_off_count",
        "stage",
        "country",
        "laid_off_date",
    )
