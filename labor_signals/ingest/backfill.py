"""Backfill the news archive with monthly checkpoints so that an interrupted run can resume."""

import logging
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.concurrency import run_concurrently
from labor_signals.functions.dates import truncate_to_month
from labor_signals.ingest import loads
from labor_signals.operators.incremental import filter_not_in_table
from labor_signals.operators.timeseries import split_at_months
from labor_signals.presets import ANALYSIS_START, NEWS_HISTORY_DAYS
from labor_signals.sources.tables import HEADLINES
from labor_signals.storage.warehouse import CommitMetadata, Warehouse

_FEEDS = ("archive", "forum")
_PROGRESS_SCHEMA = pa.schema(
    {
        "run": pa.int32(),
        "month": pa.string(),
        "unique_articles": pa.int64(),
        "inserted": pa.int64(),
        "loaded_at": pa.string(),
    }
)

log = logging.getLogger(__name__)


def split_request_windows(requests: DataFrame) -> DataFrame:
    """Split each backfill request into half-open monthly fetch windows.

    The start defaults to one week before the request date, and the end defaults to the request
    date, inclusive.
    """
    request_date = F.to_date("requested_at")
    start = F.coalesce(
        F.when(F.col("full_history"), ANALYSIS_START),
        "from_date",
        F.date_sub(request_date, NEWS_HISTORY_DAYS),
    )
    end = F.date_add(F.coalesce("to_date", request_date), 1)
    date_ranges = requests.select(
        "backfill_id", start.alias("window_start"), end.alias("window_end")
    )
    return split_at_months(date_ranges, "window_start", "window_end")


class NewsBackfill:
    """Resumable backfill of the archive and forum feeds from `first` through `last`, inclusive.

    The expensive steps, parsing the bodies and deduplicating against stored ids, run once for all
    pending months. Months are then committed oldest first, each together with its checkpoint.
    Checkpoints are scoped to a *run*, identified by the date range and the set of landed payloads.
    The same payloads resume their run; a different set starts a new run, which reprocesses every
    month and inserts any missing articles. Existing articles are never modified.
    """

    def __init__(self, warehouse: Warehouse, first: date, last: date):
        if first > last:
            raise ValueError(
                f"the backfill starts on {first}, after its last day {last}"
            )
        self._warehouse = warehouse
        self._first, self._last = first, last
        self._identity = f"{first} {last}"

    def run(self, payloads: DataFrame) -> None:
        """Load the months that have no checkpoint for this set of payloads."""
        warehouse = self._warehouse
        fingerprint = _fingerprint_payloads(payloads)
        loaded_at = loads.utc_now()
        checkpoints = self._progress()
        completed = [
            entry for entry in checkpoints if entry["responses"] == fingerprint
        ]
        run_id = (
            completed[0]["run"]
            if completed
            else 1 + max((entry["run"] for entry in checkpoints), default=0)
        )
        pending_months = self._open_months({entry["month"] for entry in completed})
        if not pending_months:
            return
        load = loads.build_news_history_load(
            payloads, max(self._first, pending_months[0]), self._last
        )
        with load.decoded_once():
            (staged_paths, inserted_counts), article_counts, _ = run_concurrently(
                warehouse.spark,
                lambda: self._stage_new_articles(load, loaded_at),
                lambda: _aggregate_by_month(
                    load.candidates(), F.count_distinct("article_id")
                ),
                lambda: load.keep_rejects(warehouse),
            )
        for month in pending_months:
            checkpoint = {
                "backfill": self._identity,
                "responses": fingerprint,
                "run": run_id,
                "month": str(month),
                "unique_articles": article_counts.get(month, 0),
                "inserted": inserted_counts.get(month, 0),
                "loaded_at": loaded_at.isoformat(),
            }
            warehouse.append_staged(
                HEADLINES.name, staged_paths.get(str(month)), note=checkpoint
            )
            log.info(
                "run %(run)d, %(month)s: %(inserted)d of %(unique_articles)d were new",
                checkpoint,
            )

    def report(self) -> DataFrame:
        """Summarize each completed month across runs.

        Returns the latest `unique_articles`, the sum of `inserted` and its running total.
        """
        monthly_counts = (
            self.report_by_run()
            .groupBy("month")
            .agg(
                F.max_by("unique_articles", "run").alias("unique_articles"),
                F.sum("inserted").alias("inserted"),
            )
        )
        return monthly_counts.withColumn(
            "total_inserted", F.sum("inserted").over(Window.orderBy("month"))
        )

    def report_by_run(self) -> DataFrame:
        """Return the `unique_articles` and `inserted` counts per `run` and completed `month`."""
        return self._progress_table().drop("loaded_at")

    def articles(self) -> DataFrame:
        """Return the stored headlines inserted by this backfill, each with its `run`."""
        run_timestamps = self._progress_table().select("loaded_at", "run").distinct()
        return self._warehouse.read(HEADLINES.name).join(
            F.broadcast(run_timestamps), "loaded_at"
        )

    def _progress(self) -> list[CommitMetadata]:
        commit_metadata = self._warehouse.notes(HEADLINES.name)
        checkpoints = [
            entry
            for entry in commit_metadata
            if entry.get("backfill") == self._identity
        ]
        # Deduplicate, because a compaction repeats the previous commit's metadata.
        return list(
            {(entry["run"], entry["month"]): entry for entry in checkpoints}.values()
        )

    def _progress_table(self) -> DataFrame:
        checkpoints = pa.Table.from_pylist(self._progress(), _PROGRESS_SCHEMA)
        return self._warehouse.spark.createDataFrame(checkpoints).withColumns(
            {"month": F.to_date("month"), "loaded_at": F.to_timestamp_ntz("loaded_at")}
        )

    def _open_months(self, completed_months: set[str]) -> list[date]:
        months = [self._first.replace(day=1)]
        while months[-1] < self._last.replace(day=1):
            months.append((months[-1] + timedelta(31)).replace(day=1))
        return [month for month in months if str(month) not in completed_months]

    def _stage_new_articles(
        self, load: loads.LoadSpec, loaded_at: datetime
    ) -> tuple[dict[str, str], dict[date, int]]:
        """Stage new articles partitioned by month, and return each month's path and row count."""
        warehouse = self._warehouse
        deduplicated = loads.stamp(load.winners(), HEADLINES, at=loaded_at)
        new_articles = filter_not_in_table(
            warehouse, HEADLINES.name, deduplicated, HEADLINES.key
        )
        staged_paths = warehouse.stage(new_articles, truncate_to_month("published_at"))
        staged_articles = warehouse.spark.read.schema(HEADLINES.schema).parquet(
            *staged_paths.values()
        )
        return staged_paths, _aggregate_by_month(staged_articles, F.count("*"))


def _fingerprint_payloads(payloads: DataFrame) -> str:
    """Compute a fingerprint of the archive and forum payloads without reading their bodies."""
    news_payloads = payloads.filter(F.col("feed").isin(*_FEEDS))
    hashes = news_payloads.select(
        F.xxhash64("payload_id", "feed", "fetched_at").alias("hash")
    ).distinct()
    count, combined_hash = hashes.agg(F.count("*"), F.bit_xor("hash")).first()
    return f"{count} {combined_hash}"


def _aggregate_by_month(articles: DataFrame, agg_expr: Column) -> dict[date, int]:
    return dict(
        articles.groupBy(truncate_to_month("published_at")).agg(agg_expr).collect()
    )
