"""Query entry points that run a refresh job or quality check and return its report.

The data directory is treated as read-only. Jobs run on writable copies of its raw tables in a new
scratch warehouse, or on the `warehouse` passed by the caller.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.functions.dates import truncate_to_month
from labor_signals.marts import news, staging
from labor_signals.marts.build import (
    MARTS,
    BuildSettings,
    build_marts,
    marts_for_cadence,
    read_mart,
)
from labor_signals.operators.reshape import union_all, union_with_label
from labor_signals.operators.timeseries import date_range_aggs
from labor_signals.plans import checks
from labor_signals.plans.refresh import FEAR_INDEX_TABLE, NEWS_MARTS, RefreshPipeline
from labor_signals.plans.repair import repair_warehouse
from labor_signals.presets import ANALYSIS_END, ANALYSIS_START, JOBLESS_CLAIMS
from labor_signals.sources import tables
from labor_signals.sources.tables import PAYLOADS, RAW_TABLES, read_table
from labor_signals.storage.warehouse import Warehouse

_DAILY_TABLES = (tables.PRICES, tables.LAYOFFS, tables.HEADLINES, tables.MARKETS)


def quality_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return violation counts for the 22 quality checks, or raise on any violation if `strict`."""
    report_df = checks.run_checks(
        lambda name: read_table(spark, data_dir, RAW_TABLES[name])
    )
    if strict:
        checks.require_passed(report_df)
    return report_df


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw tables, to help trace loads that re-ingested history."""
    return checks.repeated_keys(
        lambda name: read_table(spark, data_dir, RAW_TABLES[name])
    )


def repair_raw_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine null-key and duplicate rows from the raw tables and return the repair metrics."""
    return repair_warehouse(warehouse or Warehouse.scratch(spark, data_dir))


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = ANALYSIS_END,
    strict: bool = False,
) -> DataFrame:
    """Run the daily job and report the row count and rows added for each table it maintains."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    table_names = [
        *(table.name for table in _DAILY_TABLES),
        *marts_for_cadence("daily"),
    ]
    before_dfs = {
        name: warehouse.read(name) for name in table_names if warehouse.exists(name)
    }
    RefreshPipeline(warehouse, strict=strict).daily(
        read_table(spark, data_dir, PAYLOADS), run_date
    )
    count_dfs = [
        _count_table_rows(warehouse, table_names).withColumn(
            "rows_added", F.col("row_count")
        )
    ]
    count_dfs += [
        df.selectExpr(
            f"'{name}' as table_name", "0L as row_count", "-count(*) as rows_added"
        )
        for name, df in before_dfs.items()
    ]
    sum_aggs = [F.sum(name).alias(name) for name in ("row_count", "rows_added")]
    return union_all(count_dfs).groupBy("table_name").agg(*sum_aggs)


def weekly_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the weekly job and report row counts and date ranges per claims and postings series."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    inserted_by_table = RefreshPipeline(warehouse).weekly(
        read_table(spark, data_dir, PAYLOADS)
    )
    stored_df = union_with_label(
        {name: warehouse.read(name) for name in inserted_by_table}, "table_name"
    )
    inserted_df = union_with_label(
        {name: rows.read() for name, rows in inserted_by_table.items()}, "table_name"
    )
    is_postings = F.col("table_name") == tables.POSTINGS.name
    is_claims = F.col("series_id") == JOBLESS_CLAIMS
    return (
        union_with_label({"stored": stored_df, "new": inserted_df}, "kind")
        .filter(is_postings | is_claims)
        .groupBy("table_name", "series_id")
        .agg(
            F.count_if(F.col("kind") == "new").alias("rows_added"),
            F.count_if(F.col("kind") == "stored").alias("row_count"),
            *date_range_aggs("observation_date"),
        )
    )


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the monthly job and return the refreshed key metrics and narratives for each month."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    RefreshPipeline(warehouse, strict=strict).monthly(
        read_table(spark, data_dir, PAYLOADS)
    )
    integrated_df = warehouse.read("monthly_integrated_digest").drop(
        "unemployment_rate", "nonfarm_payroll_k"
    )
    return integrated_df.join(warehouse.read("monthly_digest"), "month", "left").select(
        "month",
        "unemployment_rate",
        "nonfarm_payroll_k",
        "total_layoffs_k",
        "headline_count",
        "fyi_tech_layoffs",
        "qqq_return",
        "ipo_headline_count",
        "recession_probability",
        "narrative_digest",
        "ipo_market_digest",
    )


def catch_up_news(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date = date(2026, 5, 20),
    last: date = date(2026, 6, 22),
) -> DataFrame:
    """Backfill a date range from all three news feeds and report the effect on the fear index."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    before_df = build_marts(warehouse, NEWS_MARTS)[FEAR_INDEX_TABLE].read()
    history_batch, fresh_batch = RefreshPipeline(warehouse).catch_up(
        read_table(spark, data_dir, PAYLOADS), first, last
    )

    join_keys = ["month", "source_group"]
    batches = {"history_added": history_batch, "fresh_added": fresh_batch}
    inserted_df = union_with_label(
        {name: batch.read() for name, batch in batches.items()}, "load"
    )
    counts_df = (
        staging.headlines(inserted_df)
        .withColumn("is_forum", news.is_from_forum())
        .groupBy(truncate_to_month("published_at").alias("month"), news.source_group())
        .agg(*(F.count_if(F.col("load") == name).alias(name) for name in batches))
    )
    previous_df = before_df.selectExpr(
        *join_keys, "fear_share_pct as previous_fear_share_pct"
    )
    share_cols = ("previous_fear_share_pct", "fear_share_pct", "ai_causal_share_pct")
    comparison_df = (
        warehouse.read(FEAR_INDEX_TABLE)
        .join(counts_df, join_keys, "left")
        .join(previous_df, join_keys, "left")
    )
    return comparison_df.fillna(0, list(batches)).select(
        *join_keys, "headline_count", *batches, *share_cols
    )


def full_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = ANALYSIS_END,
    strict: bool = False,
) -> DataFrame:
    """Build all tables from the landed payloads alone and report their row counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    RefreshPipeline(warehouse, strict=strict).full(
        read_table(spark, data_dir, PAYLOADS), run_date
    )
    return _count_table_rows(warehouse, [*RAW_TABLES, *MARTS])


def rebuild_all_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = ANALYSIS_START,
    cadence: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all marts, or those for one cadence, without loading new data.

    Returns the row count and month range of each mart.
    """
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    mart_names = RefreshPipeline(warehouse, BuildSettings(start), strict).publish(
        cadence
    )
    summaries = {
        name: _describe_mart(read_mart(warehouse, name)) for name in mart_names
    }
    return union_with_label(summaries, "mart")


def _count_table_rows(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    counts = {
        name: warehouse.read(name).selectExpr("count(*) as row_count")
        for name in table_names
    }
    return union_with_label(counts, "table_name")


def _describe_mart(mart_df: DataFrame) -> DataFrame:
    date_col = next(
        name
        for name in ("month", "published_at", "laid_off_date")
        if name in mart_df.columns
    )
    return mart_df.agg(
        F.count("*").alias("row_count"),
        truncate_to_month(F.min(date_col)).alias("first_month"),
        truncate_to_month(F.max(date_col)).alias("last_month"),
    )
