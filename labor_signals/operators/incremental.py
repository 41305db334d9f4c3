"""Incremental table updates: inserting new keys, enriching new rows and upserting.

Every operation is idempotent and safe to rerun after an interruption.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.dedup import first_per_key
from labor_signals.operators.key_index import KeyIndex
from labor_signals.storage.folders import (
    MaterializedRows,
    paths_exceed_size,
    materialize,
)
from labor_signals.storage.warehouse import CommitMetadata, Warehouse

# Up to this size, a stored table is compared with incoming rows using a plain anti join. This also
# caps the unindexed data in a table that repeatedly receives small batches.
LARGE_TABLE_BYTES = 16 * 2**20

# Larger batches are not broadcast, and skip the index lookup since it would read most of the index.
SMALL_BATCH_KEYS = 50_000

# A subset of a large batch's keys is broadcast only if it is at most this fraction of the batch.
_MAX_KEY_FRACTION = 0.25


def filter_new_rows(
    rows: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    stored_is_large: bool,
    index: KeyIndex | None = None,
    update_index: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in `stored` (null-safe). `rows` must be unique by key.

    For a large table, only keys are compared, and the measured size of each intermediate result
    determines the next join strategy. A small batch's keys are broadcast, so the stored keys are
    not shuffled, and an `index` avoids reading most of them. For a large batch, only key hashes are
    shuffled at first. If few of its keys already exist, or few are new, that subset is broadcast
    to avoid shuffling the wide rows.
    """
    key = list(key)
    stored_keys_df = stored.select(key)
    if not stored_is_large:
        return filter_by_keys(rows, stored_keys_df.distinct(), "left_anti")
    batch_keys = materialize(rows.select(key), "wanted-keys")
    if batch_keys.count <= SMALL_BATCH_KEYS and batch_keys.is_small():
        if update_index:
            index.update(min_bytes=LARGE_TABLE_BYTES)
        candidate_keys_df = index.keys_to_check(batch_keys) if index else stored_keys_df
        matched_keys_df = filter_by_keys(
            candidate_keys_df, F.broadcast(batch_keys.read()), "left_semi"
        ).distinct()
        return filter_by_keys(rows, F.broadcast(matched_keys_df), "left_anti")
    hash_expr = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in batch_keys.schema)
    )
    stored_hashes_df, batch_hashes_df = (
        df.select(hash_expr.alias("key_hash"))
        for df in (stored_keys_df, batch_keys.read())
    )
    matched_hashes_df = stored_hashes_df.join(
        batch_hashes_df.hint("merge"), "key_hash", "left_semi"
    ).distinct()
    matched_hashes = materialize(matched_hashes_df, "suspect-keys")
    if matched_hashes.count == 0:
        return rows
    if _is_small_key_set(matched_hashes, batch_keys):
        matched_keys_df = stored_keys_df.join(
            F.broadcast(matched_hashes.read()),
            hash_expr == F.col("key_hash"),
            "left_semi",
        )
        return filter_by_keys(
            rows, F.broadcast(matched_keys_df.distinct()), "left_anti"
        )
    new_keys_df = filter_by_keys(
        batch_keys.read(), stored_keys_df.distinct().hint("merge"), "left_anti"
    )
    new_keys = materialize(new_keys_df, "missing-keys")
    join_strategy = "broadcast" if _is_small_key_set(new_keys, batch_keys) else "merge"
    return filter_by_keys(rows, new_keys.read().hint(join_strategy), "left_semi")


def _is_small_key_set(keys: MaterializedRows, batch: MaterializedRows) -> bool:
    return keys.count <= _MAX_KEY_FRACTION * batch.count and keys.is_small()


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `rows` with a null-safe semi or anti join on all columns of `keys`."""
    join_conditions = [
        F.expr(f"own.`{name}` <=> other.`{name}`") for name in keys.columns
    ]
    return rows.alias("own").join(keys.alias("other"), join_conditions, how)


def filter_not_in_table(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    key: Sequence[str],
    part: str = "",
    read_only: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in the table, or not in the given `part` of its folders.

    All rows are returned if the table does not exist. From the table's second load onwards, a small
    batch also updates the key index, unless `read_only` is set.
    """
    if not warehouse.exists(table):
        return rows
    index = KeyIndex(warehouse, table, rows.select(*key).schema, part)
    update_index = not read_only and warehouse.version(table) > 0
    is_large = index.exists() or paths_exceed_size(
        warehouse.spark, warehouse.paths(table), LARGE_TABLE_BYTES
    )
    new_rows_df = filter_new_rows(
        rows, index.stored_keys(), key, is_large, index, update_index
    )
    return new_rows_df.select(rows.columns)


def insert_new(
    warehouse: Warehouse, table: str, rows: DataFrame, key: Sequence[str]
) -> MaterializedRows:
    """Append the rows whose key is not yet in the table. Existing rows are never updated."""
    return warehouse.append(table, filter_not_in_table(warehouse, table, rows, key))


def enrich_new(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    key: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame],
    note: CommitMetadata | None = None,
) -> MaterializedRows:
    """Apply an expensive transform to the source rows not yet in the table, and append the result.

    The table schema evolves to match the transform's output. Existing rows no longer expose dropped
    columns and have nulls in added ones; they are never re-enriched or rewritten.
    """
    enriched_df = enrich(filter_not_in_table(warehouse, table, source, key))
    if warehouse.exists(table) and warehouse.read(table).dtypes != enriched_df.dtypes:
        return warehouse.evolve(table, enriched_df, note)
    appended_rows = warehouse.append(table, enriched_df, note)
    warehouse.merge_appends(table)
    return appended_rows


class UpsertTable:
    """A keyed, merge-on-read table that supports upserts.

    An upsert appends only the changed rows with a revision number, and a read returns the latest
    revision of each key. Every `compact_every` upserts, compaction removes superseded revisions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        compact_every: int = 32,
    ):
        self._warehouse = warehouse
        self._name = name
        self._key = key
        self._compact_every = compact_every

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert new keys and replace existing ones. `updates_df` must be unique by key."""
        revision = F.lit(self._warehouse.version(self._name) + 1)
        self._warehouse.append(self._name, updates_df.withColumn("revision", revision))
        if len(self._warehouse.folders(self._name)) > self._compact_every:
            self._warehouse.replace(self._name, self._latest_revisions())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest_revisions().drop("revision")

    def _latest_revisions(self) -> DataFrame:
        return first_per_key(
            self._warehouse.read(self._name), self._key, [F.negative("revision")]
        )
