"""Load feed payloads into the raw tables.

Each load deduplicates records by key, appends those not already in its raw table, and writes
invalid input to the rejects table. Existing rows are never updated, so loads are idempotent.
"""

import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals import presets
from labor_signals.concurrency import run_concurrently
from labor_signals.functions.dates import truncate_to_month, is_in_date_range
from labor_signals.operators.dedup import first_per_key
from labor_signals.operators.incremental import insert_new
from labor_signals.operators.reshape import conform_to_schema, union_all
from labor_signals.sources import news_feeds, series_feeds, tables
from labor_signals.sources.layoff_feed import parse_layoff_events
from labor_signals.sources.market_feed import parse_market_outcomes
from labor_signals.sources.payloads import (
    ARRIVAL_ORDER,
    filter_accepted,
    mark_rejected,
    filter_rejected,
)
from labor_signals.sources.postings_feed import parse_postings_observations
from labor_signals.storage.folders import MaterializedRows
from labor_signals.storage.warehouse import Warehouse

REJECTS_TABLE = "load_rejects"
OUTSIDE_PERIOD = "outside_period"

# Loads run concurrently, but the shared rejects table supports only one writer at a time.
_rejects_lock = threading.Lock()

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSpec:
    """Decoded records, their target raw table, and the rules for loading them.

    Records outside `scope` are ignored. The rest are deduplicated on the table key, keeping the
    first record by `order`.
    """

    table: tables.Table
    records: DataFrame
    order: Sequence[Column | str] = ARRIVAL_ORDER
    scope: Column | None = None

    def candidates(self) -> DataFrame:
        """Return the valid, in-scope records before deduplication."""
        valid_df = filter_accepted(self.records)
        return valid_df if self.scope is None else valid_df.filter(self.scope)

    def winners(self) -> DataFrame:
        """Return one record per key, including keys that already exist in the table."""
        return first_per_key(self.candidates(), self.table.key, self.order)

    def run(self, warehouse: Warehouse) -> MaterializedRows:
        """Insert new records, write the rejects, and return the inserted rows."""
        with self.decoded_once():
            inserted, _ = run_concurrently(
                warehouse.spark,
                lambda: self.insert(warehouse),
                lambda: self.keep_rejects(warehouse),
            )
        return inserted

    def insert(
        self, warehouse: Warehouse, record_feed: bool = False
    ) -> MaterializedRows:
        """Append and return the deduplicated records whose keys are not yet in the table.

        With `record_feed`, the rows also include their source `feed`. That column is not visible
        to readers of the table, which use its declared schema.
        """
        output_df = stamp(self.winners(), self.table, record_feed)
        inserted = insert_new(warehouse, self.table.name, output_df, self.table.key)
        log.info("inserted %d rows into %s", inserted.count, self.table.name)
        return inserted

    def keep_rejects(self, warehouse: Warehouse) -> MaterializedRows:
        """Append rejected payloads and records to the rejects table, skipping existing ones."""
        with _rejects_lock:
            new_rejects = insert_new(
                warehouse, REJECTS_TABLE, filter_rejected(self.records), ARRIVAL_ORDER
            )
            warehouse.merge_appends(REJECTS_TABLE)
        return new_rejects

    @contextmanager
    def decoded_once(self) -> Iterator[None]:
        """Persist the records for the duration of the block so payloads are parsed only once."""
        self.records.persist()
        try:
            yield
        finally:
            self.records.unpersist()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def stamp(
    df: DataFrame,
    table: tables.Table,
    record_feed: bool = False,
    at: datetime | None = None,
) -> DataFrame:
    """Set `loaded_at` to `at` (default: now) and conform to the table schema.

    Columns that the feed does not provide are filled with nulls.
    """
    column_types = {**table.types, "feed": "string"} if record_feed else table.types
    return conform_to_schema(
        df.withColumn("loaded_at", F.lit((at or utc_now()).isoformat())), column_types
    )


def build_turnover_load(payloads: DataFrame) -> LoadSpec:
    """Build the load for JOLTS layoffs, openings, hires and quits."""
    return LoadSpec(
        tables.JOLTS, series_feeds.parse_period_observations(payloads, "jolts")
    )


def build_household_load(payloads: DataFrame) -> LoadSpec:
    """Build the load for CPS unemployment and participation rates."""
    return LoadSpec(tables.CPS, series_feeds.parse_period_observations(payloads, "cps"))


def build_economic_series_load(payloads: DataFrame) -> LoadSpec:
    """Build the load for FRED series. Revisions are ignored, even if the first value was null."""
    return LoadSpec(tables.FRED, series_feeds.parse_dated_observations(payloads))


def build_stock_prices_load(payloads: DataFrame) -> LoadSpec:
    """Build the load for daily closing prices."""
    return LoadSpec(tables.PRICES, series_feeds.parse_daily_closes(payloads))


def build_layoffs_load(payloads: DataFrame) -> LoadSpec:
    """Build the load for company layoff events."""
    return LoadSpec(tables.LAYOFFS, parse_layoff_events(payloads))


def build_job_postings_load(payloads: DataFrame) -> LoadSpec:
    """Build the load for job postings indexes.

    A file can contain several variants of a day's index; the lowest value is kept.
    """
    return LoadSpec(
        tables.POSTINGS,
        parse_postings_observations(payloads),
        order=("value", *ARRIVAL_ORDER),
    )


def build_prediction_markets_load(payloads: DataFrame) -> LoadSpec:
    """Build the load for daily snapshots of prediction market outcome probabilities."""
    return LoadSpec(tables.MARKETS, parse_market_outcomes(payloads))


def build_news_search_load(
    payloads: DataFrame, first: date | None = None, last: date | None = None
) -> LoadSpec:
    """Build the load for news search articles published from `first` through `last`.

    The date range is unbounded by default.
    """
    return build_news_search_load_from_decoded(
        news_feeds.parse_news_articles(payloads), first, last
    )


def build_news_search_load_from_decoded(
    decoded: DataFrame, first: date | None, last: date | None
) -> LoadSpec:
    """Build the same load as `build_news_search_load` from already decoded records."""
    return LoadSpec(
        tables.HEADLINES, decoded, scope=is_in_date_range("published_at", first, last)
    )


def build_news_history_load(
    payloads: DataFrame,
    first: date,
    last: date,
    thread_prefix: str = presets.FORUM_THREAD_PREFIX,
) -> LoadSpec:
    """Build the load for archive articles and forum stories published from `first` through `last`.

    Duplicate URLs are resolved by earliest publication month, then by preferring the archive over
    the forum. Records elsewhere in the analysis period are left for other runs; records outside
    both the date range and the analysis period are rejected.
    """
    decoded = union_all(
        [
            news_feeds.parse_archive_articles(payloads),
            news_feeds.parse_forum_stories(payloads, thread_prefix),
        ]
    )
    return build_news_history_load_from_decoded(decoded, first, last)


def build_news_history_load_from_decoded(
    decoded: DataFrame, first: date, last: date
) -> LoadSpec:
    """Build the same load as `build_news_history_load` from already decoded records."""
    valid_range = (min(first, presets.ANALYSIS_START), max(last, presets.ANALYSIS_END))
    records_df = mark_rejected(
        decoded,
        {OUTSIDE_PERIOD: ~is_in_date_range("published_at", *valid_range)},
        evidence=F.struct("url", "title", "published_at"),
    )
    dedup_order = (
        truncate_to_month("published_at"),
        F.col("feed") != "archive",
        *ARRIVAL_ORDER,
    )
    return LoadSpec(
        tables.HEADLINES,
        records_df,
        dedup_order,
        is_in_date_range("published_at", first, last),
    )


def build_news_load_by_arrival(payloads: DataFrame, last: date) -> LoadSpec:
    """Build one load for all three news feeds, deduplicated by arrival order alone.

    A streaming load cannot prioritize by feed or month, since it cannot retract written rows.
    """
    history_load = build_news_history_load(payloads, presets.ANALYSIS_START, last)
    records_df = news_feeds.parse_news_articles(payloads).unionByName(
        history_load.records
    )
    return LoadSpec(
        tables.HEADLINES,
        records_df,
        scope=(F.col("feed") == "news") | history_load.scope,
    )
