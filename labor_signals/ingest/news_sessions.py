"""Refresh headlines incrementally, so cost scales with the new responses and requested dates.

Each news response is decoded once, by the first session that sees it. The result is cached in an
auxiliary table made up of segments:

    bodies/                 each response's date range: the min and max date of its valid records
    records/month=<day>/    the successfully parsed records, partitioned by publication month

A session reads only the month partitions that overlap its date range. Old articles in a
late-arriving response are written to their publication month's partition and are loaded whenever
those dates are requested.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals import presets
from labor_signals.concurrency import run_concurrently
from labor_signals.functions.dates import truncate_to_month
from labor_signals.ingest import loads
from labor_signals.operators.key_index import KeyIndex
from labor_signals.operators.reshape import conform_to_schema, union_all
from labor_signals.sources import news_feeds
from labor_signals.sources.payloads import filter_accepted
from labor_signals.sources.tables import HEADLINES
from labor_signals.storage.folders import (
    Folder,
    MaterializedRows,
    materialize,
    write_folder,
)
from labor_signals.storage.warehouse import Warehouse

RESPONSES_TABLE = "news_responses"

SEARCH_FEEDS = ("news",)
HISTORY_FEEDS = ("archive", "forum")

_BODIES_SCHEMA = "payload_id bigint, feed string, first_day date, last_day date"
_RECORDS_SCHEMA = f"""payload_id bigint, feed string, position array<int>, reason string, content string,
    {HEADLINES.schema}"""
_COUNT_COLUMNS = ("new_bodies", "overlapping_bodies", "skipped_bodies", "inserted")

# Inclusive date range to load per feed group. The first group takes precedence for duplicate URLs.
FeedWindows = Mapping[tuple[str, ...], tuple[date, date]]


def get_feed_windows(date_or_range: date | tuple[date, date]) -> FeedWindows:
    """Return the date range to load for each feed group, in precedence order.

    A run date gives lookback windows, with the news search first. An explicit range applies to
    both groups, with the history feeds first.
    """
    if isinstance(date_or_range, date):
        return {
            SEARCH_FEEDS: (
                date_or_range - timedelta(presets.FRESH_NEWS_DAYS),
                date_or_range,
            ),
            HISTORY_FEEDS: (
                date_or_range - timedelta(presets.NEWS_HISTORY_DAYS),
                date_or_range,
            ),
        }
    first, last = date_or_range
    if first > last:
        raise ValueError(f"the gap starts on {first}, after its last day {last}")
    return {HISTORY_FEEDS: date_or_range, SEARCH_FEEDS: date_or_range}


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh session.

    `opened` and `earlier` hold the date ranges of the newly decoded and previously cached
    responses, respectively. `inserted` holds the rows added to the headlines table.
    """

    windows: FeedWindows
    opened: DataFrame
    earlier: DataFrame
    inserted: list[MaterializedRows]

    def report(self) -> DataFrame:
        """Count new, overlapping and skipped responses, and inserted articles, per feed.

        A previously cached response counts as skipped unless it overlaps its feed's window.
        """
        overlaps = F.lit(False)
        for feeds, (first, last) in self.windows.items():
            in_window = (F.col("first_day") <= last) & (F.col("last_day") >= first)
            overlaps |= F.col("feed").isin(*feeds) & F.coalesce(in_window, F.lit(False))
        all_feeds = F.explode(F.lit([*SEARCH_FEEDS, *HISTORY_FEEDS])).alias("feed")
        flag_dfs = [
            self.opened.sparkSession.range(1).select(all_feeds),
            self.opened.withColumn("new_bodies", F.lit(True)),
            self.earlier.withColumns(
                {"overlapping_bodies": overlaps, "skipped_bodies": ~overlaps}
            ),
            *(
                batch.read().withColumn("inserted", F.lit(True))
                for batch in self.inserted
            ),
        ]
        schema = {"feed": "string", **dict.fromkeys(_COUNT_COLUMNS, "boolean")}
        grouped_by_feed = union_all(
            conform_to_schema(df, schema) for df in flag_dfs
        ).groupBy("feed")
        return grouped_by_feed.agg(
            *(F.count_if(name).alias(name) for name in _COUNT_COLUMNS)
        )


def refresh_news(
    warehouse: Warehouse, payloads: DataFrame, date_or_range: date | tuple[date, date]
) -> RefreshResult:
    """Load all three news feeds for a run date's lookback windows or an inclusive date range.

    The resulting headlines are the same as if all `payloads` had been decoded again. A response is
    marked as processed only after its records and rejects are stored, so an interrupted session
    can safely be rerun.
    """
    windows = get_feed_windows(date_or_range)
    cache = DecodedResponseCache(warehouse)
    is_first_session = not warehouse.exists(RESPONSES_TABLE)
    if not is_first_session and warehouse.exists(HEADLINES.name):
        # Build the key index only after the first session; a one-off run is faster without it.
        key_schema = warehouse.read(HEADLINES.name).select(*HEADLINES.key).schema
        if not (key_index := KeyIndex(warehouse, HEADLINES.name, key_schema)).exists():
            key_index.update()
    cached_ranges_df = cache.bodies()
    new_ranges_df = cache.add_unseen(payloads, *windows[HISTORY_FEEDS])

    inserted = []
    for feeds, (first, last) in windows.items():
        records_df = cache.records(first, last).filter(F.col("feed").isin(*feeds))
        if not is_first_session:
            feed_payloads_df = payloads.filter(F.col("feed").isin(*feeds))
            records_df = records_df.join(
                feed_payloads_df.select("payload_id"), "payload_id", "left_semi"
            )
        build_load = (
            loads.build_news_search_load_from_decoded
            if feeds == SEARCH_FEEDS
            else loads.build_news_history_load_from_decoded
        )
        inserted.append(
            build_load(records_df, first, last).insert(warehouse, record_feed=True)
        )
    warehouse.merge_appends(HEADLINES.name)
    return RefreshResult(windows, new_ranges_df, cached_ranges_df, inserted)


class DecodedResponseCache:
    """A warehouse-backed cache of decoded news responses."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark

    def bodies(self) -> DataFrame:
        """Return each response's `feed` and date range, which is null if no record is valid."""
        return self._bodies_of(self._warehouse.folders(RESPONSES_TABLE))

    def records(self, first: date, last: date) -> DataFrame:
        """Read parsed records from only the month partitions that overlap the date range."""
        return self._records_of(self._warehouse.folders(RESPONSES_TABLE), first, last)

    def add_unseen(self, payloads: DataFrame, first: date, last: date) -> DataFrame:
        """Decode and cache new responses, write their rejects, and return their date ranges.

        Archive and forum records outside both the requested range and the analysis period are
        rejected and excluded from the response's date range. They are still cached, in case their
        dates are requested later.
        """
        warehouse = self._warehouse
        new_payloads_df = self._unseen(payloads)
        if new_payloads_df is None:
            return self._bodies_of([])
        history_df = loads.build_news_history_load(new_payloads_df, first, last).records
        load = loads.LoadSpec(
            HEADLINES,
            news_feeds.parse_news_articles(new_payloads_df).unionByName(history_df),
        )
        valid_date = F.when(F.isnull("reason"), F.to_date("published_at"))
        date_ranges_df = load.records.groupBy("payload_id", "feed").agg(
            F.min(valid_date).alias("first_day"), F.max(valid_date).alias("last_day")
        )
        parsed_df = filter_accepted(
            load.records.replace(loads.OUTSIDE_PERIOD, None, "reason")
        )
        with load.decoded_once(), warehouse.new_folder(RESPONSES_TABLE) as segment:
            run_concurrently(
                self._spark,
                lambda: self._write_segment(segment, date_ranges_df, parsed_df),
                lambda: load.keep_rejects(warehouse),
            )
        while small_segments := warehouse.mergeable_folders(RESPONSES_TABLE):
            self._rewrite(small_segments, replace=small_segments)
        return self._bodies_of([segment])

    def compact(self) -> None:
        """Merge the segments into one."""
        self._rewrite(self._warehouse.folders(RESPONSES_TABLE), replace=True)

    def _rewrite(self, segments: Sequence[str], replace: bool | Sequence[str]) -> None:
        with self._warehouse.new_folder(RESPONSES_TABLE, replace) as merged_segment:
            self._write_segment(
                merged_segment, self._bodies_of(segments), self._records_of(segments)
            )

    def _unseen(self, payloads: DataFrame) -> DataFrame | None:
        """Return uncached news payloads, matched by ID only, or None if an existing cache has them all."""
        news_payloads_df = payloads.filter(
            F.col("feed").isin(*SEARCH_FEEDS, *HISTORY_FEEDS)
        )
        if not self._warehouse.exists(RESPONSES_TABLE):
            return news_payloads_df
        new_ids_df = (
            news_payloads_df.select("payload_id")
            .distinct()
            .join(self.bodies(), "payload_id", "left_anti")
        )
        materialized_ids = materialize(new_ids_df, "new-responses")
        min_id, max_id = (
            materialized_ids.read()
            .agg(F.min("payload_id"), F.max("payload_id"))
            .first()
        )
        if min_id is None:
            return None
        # IDs increase in arrival order, so this range filter lets the scan skip older files.
        recent_df = news_payloads_df.filter(F.col("payload_id").between(min_id, max_id))
        return recent_df.join(materialized_ids.join_side(), "payload_id", "left_semi")

    def _write_segment(
        self, path: str, date_ranges_df: DataFrame, records_df: DataFrame
    ) -> None:
        rebalanced_df = records_df.withColumn(
            "month", truncate_to_month("published_at")
        ).hint("rebalance", "month")
        sorted_df = rebalanced_df.sortWithinPartitions("month", "published_at")
        run_concurrently(
            self._spark,
            lambda: sorted_df.write.partitionBy("month").parquet(f"{path}/records"),
            lambda: write_folder(date_ranges_df.hint("rebalance"), f"{path}/bodies"),
        )

    def _bodies_of(self, segments: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(_BODIES_SCHEMA).parquet(
            *(f"{path}/bodies" for path in segments)
        )

    def _records_of(
        self, segments: Sequence[str], first: date = date.min, last: date = date.max
    ) -> DataFrame:
        partition_paths = [
            f"{path}/records/{name}"
            for path in segments
            for name in Folder(self._spark, f"{path}/records").subfolders()
            if f"month={first.replace(day=1)}" <= name <= f"month={last}"
        ]
        return self._spark.read.schema(_RECORDS_SCHEMA).parquet(*partition_paths)
