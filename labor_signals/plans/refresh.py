"""Refresh jobs, one for each cadence at which the sources publish.

Writes are atomic and steps are idempotent, so an interrupted job can simply be rerun. Scheduled
jobs are incremental: they parse only the responses that the warehouse has not yet processed. In
`strict` mode, a failed data quality check aborts the job before any mart is modified.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.concurrency import Step, run_steps, run_concurrently
from labor_signals.ingest import loads, receipts
from labor_signals.ingest.news_sessions import refresh_news
from labor_signals.marts import staging
from labor_signals.marts.build import (
    ARTICLE_MARTS,
    BuildSettings,
    plan_mart_steps,
    marts_for_cadence,
    read_mart,
)
from labor_signals.plans.checks import check_warehouse
from labor_signals.presets import JOBLESS_CLAIMS
from labor_signals.search.index import SearchIndex
from labor_signals.sources import tables
from labor_signals.storage.folders import MaterializedRows
from labor_signals.storage.warehouse import Warehouse

FEAR_INDEX_TABLE = "monthly_news_fear_index"
NEWS_MARTS = (*ARTICLE_MARTS, FEAR_INDEX_TABLE)


@dataclass(frozen=True)
class RefreshPipeline:
    """Jobs that refresh a warehouse from a table of landed payloads."""

    warehouse: Warehouse
    settings: BuildSettings = BuildSettings()
    strict: bool = False

    def daily(self, payloads_df: DataFrame, run_date: date) -> None:
        """Load prices, layoffs, recent news and odds; refresh the daily marts and search index."""
        self._load(
            dict.fromkeys(
                [receipts.PRICES, receipts.LAYOFFS, receipts.MARKETS], payloads_df
            ),
            partial(refresh_news, self.warehouse, payloads_df, run_date),
        )
        self.publish("daily", index=True)

    def weekly(self, payloads_df: DataFrame) -> dict[str, MaterializedRows]:
        """Load jobless claims and the postings indexes; return the inserted rows per table."""
        claims_payloads_df = payloads_df.filter(F.col("request_key") == JOBLESS_CLAIMS)
        claims, postings = self._load(
            {receipts.ECONOMY: claims_payloads_df, receipts.POSTINGS: payloads_df}
        )
        return {tables.FRED.name: claims, tables.POSTINGS.name: postings}

    def monthly(self, payloads_df: DataFrame) -> None:
        """Load the economic releases; rebuild the themes, digests and their upstream marts."""
        release_sources = [receipts.TURNOVER, receipts.HOUSEHOLDS, receipts.ECONOMY]
        self._load(dict.fromkeys(release_sources, payloads_df))
        self.publish("monthly")

    def full(self, payloads_df: DataFrame, run_date: date) -> None:
        """Load the full history of every feed; publish all marts and the search index."""

        def load_all_news() -> None:
            loads.build_news_history_load(
                payloads_df, self.settings.start, run_date
            ).run(self.warehouse)
            loads.build_news_search_load(payloads_df).run(self.warehouse)

        self.warehouse.create_raw_tables()
        self._load(
            dict.fromkeys(receipts.SOURCES, payloads_df), load_all_news, reopen=True
        )
        self.publish(index=True)

    def catch_up(
        self, payloads_df: DataFrame, first: date, last: date
    ) -> list[MaterializedRows]:
        """Backfill a date range from all news feeds; refresh the news marts and the search index.

        Returns two batches of inserted articles: archive and forum first, then news search.
        """
        inserted = refresh_news(self.warehouse, payloads_df, (first, last)).inserted
        if self.strict:
            self.warehouse.create_raw_tables()
            check_warehouse(self.warehouse, strict=True)
        steps = plan_mart_steps(self.warehouse, NEWS_MARTS, self.settings)
        steps["index"] = Step(self._replace_search_index, after=["news_embeddings"])
        run_steps(self.warehouse.spark, steps)
        return inserted

    def publish(self, cadence: str | None = None, index: bool = False) -> list[str]:
        """Validate the raw tables and build all marts, or one cadence's and their dependencies.

        If `index` is set, rebuilds the search index after the embeddings. Returns the mart names.
        """
        warehouse = self.warehouse
        warehouse.create_raw_tables()
        steps = plan_mart_steps(warehouse, marts_for_cadence(cadence), self.settings)
        mart_names = list(steps)
        if self.strict:
            check_warehouse(warehouse, strict=True)
        else:
            steps["checks"] = Step(partial(check_warehouse, warehouse, strict=False))
        steps["views"] = Step(
            partial(staging.publish_views, warehouse.read, self.settings.start)
        )
        if index:
            steps["index"] = Step(self._replace_search_index, after=["news_embeddings"])
        run_steps(warehouse.spark, steps)
        return mart_names

    def _load(
        self,
        payloads_by_source: Mapping[receipts.Source, DataFrame],
        *extra_loads: Callable[[], object],
        reopen: bool = False,
    ) -> list:
        """Run loads concurrently. Each load must write to a different table."""

        def load_source(source: receipts.Source) -> MaterializedRows:
            return receipts.load_incremental(
                self.warehouse, source, payloads_by_source[source], reopen
            ).inserted

        return run_concurrently(
            self.warehouse.spark,
            *(partial(load_source, source) for source in payloads_by_source),
            *extra_loads,
        )

    def _replace_search_index(self) -> None:
        SearchIndex(self.warehouse).rebuild(
            read_mart(self.warehouse, "news_embeddings")
        )
