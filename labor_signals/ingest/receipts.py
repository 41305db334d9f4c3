"""Incremental loads that parse only the payloads not processed by an earlier run.

Once a payload is fully loaded, the target table contains all its keys, so reprocessing it cannot
insert any rows. Each raw table therefore tracks its processed payloads in a *receipts* table, and
a run parses only payloads without a receipt. Payloads are matched on id and fetch time alone, so
late-arriving payloads are still loaded.

News is loaded by date range rather than by whole payload, so `news_sessions` tracks it instead.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.ingest import loads
from labor_signals.operators.incremental import filter_by_keys
from labor_signals.operators.reshape import union_with_label
from labor_signals.sources import tables
from labor_signals.storage.folders import MaterializedRows, materialize
from labor_signals.storage.warehouse import CommitMetadata, Warehouse

_RESPONSE_KEY = ("payload_id", "fetched_at")


@dataclass(frozen=True, eq=False)
class Source:
    """A raw table, the feeds that populate it, and the function that builds its load."""

    table: tables.Table
    feeds: tuple[str, ...]
    make_load: Callable[[DataFrame], loads.LoadSpec]

    @property
    def receipts_table(self) -> str:
        """Name of the warehouse table that tracks the payloads already loaded."""
        return f"receipts/{self.table.name}"

    def stamp(self, warehouse: Warehouse) -> CommitMetadata:
        """Return metadata tying receipts to the table's base version, which appends don't change."""
        return {"base": warehouse.base_version(self.table.name)}

    def has_receipts(self, warehouse: Warehouse) -> bool:
        """Return whether receipts exist and are valid for the table's current base version."""
        return warehouse.last_note(self.receipts_table) == self.stamp(warehouse)


TURNOVER = Source(tables.JOLTS, ("jolts",), loads.build_turnover_load)
HOUSEHOLDS = Source(tables.CPS, ("cps",), loads.build_household_load)
ECONOMY = Source(tables.FRED, ("fred",), loads.build_economic_series_load)
PRICES = Source(tables.PRICES, ("prices",), loads.build_stock_prices_load)
LAYOFFS = Source(tables.LAYOFFS, ("layoffs",), loads.build_layoffs_load)
POSTINGS = Source(
    tables.POSTINGS,
    ("postings_total", "postings_sector"),
    loads.build_job_postings_load,
)
MARKETS = Source(tables.MARKETS, ("markets",), loads.build_prediction_markets_load)
SOURCES = (TURNOVER, HOUSEHOLDS, ECONOMY, PRICES, LAYOFFS, POSTINGS, MARKETS)


@dataclass(frozen=True)
class IncrementalLoadResult:
    """A run's input payload keys (`given`), the subset parsed (`opened`), and the inserted rows."""

    source: Source
    given: DataFrame
    opened: MaterializedRows
    inserted: MaterializedRows

    def report(self) -> DataFrame:
        """Return one row with the table name and the opened, skipped and inserted counts."""
        dfs_by_label = {
            "given": self.given,
            "opened": self.opened.read(),
            "added": self.inserted.read(),
        }
        labeled_df = union_with_label(
            {label: df.select() for label, df in dfs_by_label.items()}, "part"
        )
        input_count, parsed_count, inserted_count = (
            F.count_if(F.col("part") == label) for label in dfs_by_label
        )
        return labeled_df.agg(
            F.lit(self.source.table.name).alias("table_name"),
            parsed_count.alias("opened"),
            (input_count - parsed_count).alias("skipped"),
            inserted_count.alias("inserted"),
        )


def load_incremental(
    warehouse: Warehouse, source: Source, payloads: DataFrame, reopen: bool = False
) -> IncrementalLoadResult:
    """Load the source's payloads that have no receipt, or all of them if `reopen` is set.

    The resulting table is the same as if all `payloads` had been reprocessed. Receipts are written
    after the rows and rejects, so an interrupted run is safe to retry. Replacing the table outside
    `preserve_receipts` invalidates the receipts, since rows may have been lost.
    """
    table_name = source.table.name
    receipts_table = source.receipts_table
    source_payloads = payloads.filter(F.col("feed").isin(*source.feeds))
    input_keys = source_payloads.select(*_RESPONSE_KEY).distinct()
    metadata = source.stamp(warehouse)
    if reopen or not source.has_receipts(warehouse):
        inserted = source.make_load(source_payloads).run(warehouse)
        return IncrementalLoadResult(
            source,
            input_keys,
            warehouse.replace(receipts_table, input_keys, metadata),
            inserted,
        )

    new_keys_df = filter_by_keys(
        input_keys, warehouse.read(receipts_table), "left_anti"
    )
    new_keys = materialize(new_keys_df, "new-responses")
    if new_keys.count == 0:
        return IncrementalLoadResult(
            source,
            input_keys,
            new_keys,
            materialize(warehouse.read(table_name).limit(0), table_name),
        )
    inserted = source.make_load(_bodies_of(source_payloads, new_keys)).run(warehouse)
    warehouse.append(receipts_table, new_keys.read(), metadata)
    for appended_table in (table_name, receipts_table):
        warehouse.merge_appends(appended_table)
    return IncrementalLoadResult(source, input_keys, new_keys, inserted)


@contextmanager
def preserve_receipts(warehouse: Warehouse, table_name: str) -> Iterator[None]:
    """Keep receipts valid across a key-preserving table rewrite, so no payload is reprocessed.

    Receipts that were already invalid stay invalid. If the job fails after the rewrite but before
    the receipts are updated, all of them are invalidated.
    """
    valid_sources = [
        src
        for src in SOURCES
        if src.table.name == table_name and src.has_receipts(warehouse)
    ]
    yield
    for source in valid_sources:
        if not source.has_receipts(warehouse):
            receipts_df = warehouse.read(source.receipts_table).hint("rebalance")
            warehouse.replace(
                source.receipts_table, receipts_df, source.stamp(warehouse)
            )


def _bodies_of(payloads: DataFrame, keys: MaterializedRows) -> DataFrame:
    """Select payloads by key. Ids follow arrival order, so a range filter prunes older files."""
    min_id, max_id = keys.read().agg(F.min("payload_id"), F.max("payload_id")).first()
    candidates = payloads.filter(
        F.col("payload_id").between(min_id, max_id) | F.isnull("payload_id")
    )
    return filter_by_keys(candidates, keys.join_side(), "left_semi")
