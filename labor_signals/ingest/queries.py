"""Query entry points that run the ingestion loads against a data directory.

The directory is read-only. Each load appends to a writable copy of its raw table, either in a new
scratch warehouse or in the `warehouse` passed by the caller, and returns the inserted rows.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.concurrency import run_concurrently
from labor_signals.functions.dates import is_in_date_range
from labor_signals.ingest import audit, loads
from labor_signals.ingest.backfill import NewsBackfill, split_request_windows
from labor_signals.ingest.news_sessions import refresh_news
from labor_signals.ingest.receipts import SOURCES, load_incremental
from labor_signals.ingest.revisions import find_revised_values
from labor_signals.operators.incremental import insert_new
from labor_signals.operators.reshape import (
    conform_to_schema,
    union_all,
    union_with_label,
)
from labor_signals.presets import ANALYSIS_END, ANALYSIS_START, FORUM_THREAD_PREFIX
from labor_signals.sources.tables import (
    BACKFILL_REQUESTS,
    CPS,
    JOLTS,
    PAYLOADS,
    read_table,
)
from labor_signals.storage.warehouse import Warehouse

# Three routine sessions (the second after a long gap), followed by a catch-up over a date range.
NEWS_SESSIONS = (
    date(2026, 6, 2),
    date(2026, 6, 29),
    date(2026, 6, 30),
    (date(2026, 1, 1), date(2026, 6, 21)),
)
FEED_SESSIONS = (date(2026, 6, 15), ANALYSIS_END)


def ingest_bls_series(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the BLS series into the JOLTS and CPS tables, inserting only new keys."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, PAYLOADS)
    turnover, household = run_concurrently(
        spark,
        lambda: loads.build_turnover_load(payloads).run(warehouse),
        lambda: loads.build_household_load(payloads).run(warehouse),
    )
    schema = {name: JOLTS.types[name] for name in (*CPS.data_columns, "footnotes")}
    inserted = {
        "jolts": conform_to_schema(turnover.read(), schema),
        "cps": conform_to_schema(household.read(), schema),
    }
    return union_with_label(inserted, "feed")


def ingest_fred_series(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the FRED economic series. Existing observations are never updated."""
    return _ingest(spark, data_dir, warehouse, loads.build_economic_series_load)


def ingest_stock_prices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load daily closing prices, skipping failed tickers and dates that are already stored."""
    return _ingest(spark, data_dir, warehouse, loads.build_stock_prices_load)


def ingest_fresh_news(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Load news-search articles whose URL is not yet stored, with no date filter by default."""
    return _ingest(
        spark,
        data_dir,
        warehouse,
        partial(loads.build_news_search_load, first=first, last=last),
    )


def ingest_news_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date = ANALYSIS_START,
    last: date = ANALYSIS_END,
    thread_prefix: str = FORUM_THREAD_PREFIX,
) -> DataFrame:
    """Merge the press archive and forum feeds into the headlines table (full history by default)."""
    build_load = partial(
        loads.build_news_history_load,
        first=first,
        last=last,
        thread_prefix=thread_prefix,
    )
    return _ingest(spark, data_dir, warehouse, build_load)


def ingest_layoff_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the grid exports of company layoffs and insert the new events."""
    return _ingest(spark, data_dir, warehouse, loads.build_layoffs_load)


def ingest_job_postings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse each job postings CSV using its own header and apply an insert-only merge."""
    return _ingest(spark, data_dir, warehouse, loads.build_job_postings_load)


def ingest_prediction_markets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a daily snapshot of each outcome's odds for markets that match the study's topics."""
    return _ingest(spark, data_dir, warehouse, loads.build_prediction_markets_load)


def refresh_recent_news(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = ANALYSIS_END,
) -> DataFrame:
    """Load the lookback window of the three news feeds and return each new article with its feed."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    session = refresh_news(warehouse, read_table(spark, data_dir, PAYLOADS), run_date)
    inserted = union_all(batch.read() for batch in session.inserted)
    return inserted.select(
        "article_id", "feed", "source_name", "published_at", "full_text"
    )


def feed_refresh_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_dates: Sequence[date] = FEED_SESSIONS,
) -> DataFrame:
    """Incrementally load the non-news feeds per run date and count parsed and skipped payloads.

    Each run receives all payloads fetched through its date, but parses only the unprocessed ones.
    """
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, PAYLOADS)
    reports = []
    for run_date in run_dates:
        available_payloads = payloads.filter(
            is_in_date_range("fetched_at", None, run_date)
        )
        tasks = (
            partial(load_incremental, warehouse, source, available_payloads)
            for source in SOURCES
        )
        report = union_all(
            result.report() for result in run_concurrently(spark, *tasks)
        )
        reports.append(report.select(F.lit(run_date).alias("run_date"), "*"))
    return union_all(reports)


def news_refresh_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: Sequence[date | tuple[date, date]] = NEWS_SESSIONS,
) -> DataFrame:
    """Refresh the headlines in successive sessions and count parsed, reused and skipped payloads.

    A run given as a date receives the payloads fetched through that date. A run given as a date
    range receives all payloads.
    """
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, PAYLOADS)
    reports = []
    for run_number, period in enumerate(runs, start=1):
        is_available = is_in_date_range(
            "fetched_at", last=period if isinstance(period, date) else None
        )
        report = refresh_news(warehouse, payloads.filter(is_available), period).report()
        reports.append(report.select(F.lit(run_number).alias("run"), "*"))
    return union_all(reports)


def backfill_news_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date = ANALYSIS_START,
    last: date = ANALYSIS_END,
) -> DataFrame:
    """Run or resume a month-by-month backfill (full history by default) and return its report."""
    backfill = NewsBackfill(
        warehouse or Warehouse.scratch(spark, data_dir), first, last
    )
    backfill.run(read_table(spark, data_dir, PAYLOADS))
    return backfill.report()


def backfill_fill_gaps(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = datetime(2026, 6, 16),
    first: date = ANALYSIS_START,
    last: date = ANALYSIS_END,
) -> DataFrame:
    """Backfill from the payloads fetched before `cutoff`, then rerun with all payloads.

    The second run fills gaps in completed months. Returns each inserted article with its `run`.
    """
    backfill = NewsBackfill(
        warehouse or Warehouse.scratch(spark, data_dir), first, last
    )
    payloads = read_table(spark, data_dir, PAYLOADS)
    backfill.run(
        payloads.filter(F.col("fetched_at") < F.to_timestamp_ntz(F.lit(str(cutoff))))
    )
    backfill.run(payloads)
    output_columns = (
        "article_id",
        "run",
        "source_name",
        "url",
        "published_at",
        "full_text",
    )
    return backfill.articles().select(*output_columns)


def split_month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the backfill requests into the monthly windows used to fetch the archive."""
    return split_request_windows(read_table(spark, data_dir, BACKFILL_REQUESTS))


def payload_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine unusable payloads with their bodies and list all quarantined payloads."""
    warehouse = warehouse or Warehouse.scratch(spark)
    rejected_payloads = audit.find_rejected_payloads(
        read_table(spark, data_dir, PAYLOADS)
    )
    insert_new(warehouse, audit.QUARANTINE_TABLE, rejected_payloads, PAYLOADS.key)
    return warehouse.read(audit.QUARANTINE_TABLE).select("payload_id", "feed", "reason")


def record_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid records from usable payloads, with their content, and list them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    rejected_records = audit.find_rejected_records(
        _build_all_loads(read_table(spark, data_dir, PAYLOADS))
    )
    insert_new(
        warehouse,
        audit.RECORD_QUARANTINE_TABLE,
        rejected_records,
        ["payload_id", "position"],
    )
    return warehouse.read(audit.RECORD_QUARANTINE_TABLE).drop("content")


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what the loads would reject by feed and reason, to detect upstream format changes."""
    return audit.count_rejects(_build_all_loads(read_table(spark, data_dir, PAYLOADS)))


def ignored_revisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List stored values that have since been revised or filled in upstream, without loading."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, PAYLOADS)
    revisions = {}
    for load in _build_series_loads(payloads):
        table_name = load.table.name
        value_col = "value" if "value" in load.table.types else "close_val"
        revisions[table_name] = find_revised_values(
            load, payloads, warehouse.read(table_name), value_col
        )
    return union_with_label(revisions, "table_name")


def load_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize the pending series loads by table and month, including how much data is new."""
    warehouse = warehouse or Warehouse.scratch(spark, data_dir)
    payloads = read_table(spark, data_dir, PAYLOADS)

    def run_audit(
        build_load: Callable[[DataFrame], loads.LoadSpec],
    ) -> tuple[str, DataFrame]:
        load = build_load(payloads)
        return load.table.name, audit.audit_series_load(load, warehouse)

    load_builders = (
        loads.build_economic_series_load,
        loads.build_stock_prices_load,
        loads.build_job_postings_load,
    )
    audits = run_concurrently(
        spark, *(partial(run_audit, build_load) for build_load in load_builders)
    )
    return union_with_label(dict(audits), "table_name")


def _build_series_loads(payloads: DataFrame) -> list[loads.LoadSpec]:
    official_stats_builders = (
        loads.build_turnover_load,
        loads.build_household_load,
        loads.build_economic_series_load,
    )
    return [
        build(payloads)
        for build in (
            *official_stats_builders,
            loads.build_stock_prices_load,
            loads.build_job_postings_load,
        )
    ]


def _build_all_loads(payloads: DataFrame) -> list[loads.LoadSpec]:
    other_loads = [
        loads.build_layoffs_load(payloads),
        loads.build_prediction_markets_load(payloads),
    ]
    return [
        *_build_series_loads(payloads),
        *other_loads,
        loads.build_news_load_by_arrival(payloads, ANALYSIS_END),
    ]


def _ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    build_load: Callable[[DataFrame], loads.LoadSpec],
) -> DataFrame:
    load = build_load(read_table(spark, data_dir, PAYLOADS))
    inserted = load.run(warehouse or Warehouse.scratch(spark, data_dir))
    return inserted.read().select(load.table.data_columns)
