"""Repair raw tables that fail their key checks, so that a strict refresh can run again.

Each table is deduplicated to the earliest-loaded row per key, as an insert-only load would have
produced. All other rows are moved intact to its quarantine table with one of these reasons:

    null_key    a key column is null
    copy        a duplicate loaded at the same time as the retained row
    reloaded    a duplicate loaded after the retained row
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.concurrency import run_concurrently
from labor_signals.ingest.receipts import preserve_receipts
from labor_signals.operators.joins import join_lookup
from labor_signals.operators.reshape import (
    conform_to_schema,
    combine_single_rows,
    union_all,
    union_with_label,
)
from labor_signals.plans import checks
from labor_signals.sources.tables import RAW_TABLES, Table
from labor_signals.storage.folders import materialize, write_folder
from labor_signals.storage.warehouse import Warehouse

QUARANTINE_REASONS = ("null_key", "copy", "reloaded")

_REPAIR_METRICS = (
    "rows_before",
    *(f"{reason}_rows" for reason in QUARANTINE_REASONS),
    "conflicting_keys",
    "rows_after",
    "failed_checks_before",
    "failed_checks_after",
)


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for a raw table."""
    return f"quarantine_{table}"


def repair_warehouse(warehouse: Warehouse) -> DataFrame:
    """Repair all raw tables, write a new quality report, and return the metrics per table."""
    warehouse.create_raw_tables()
    report_df = checks.run_checks(warehouse.read)
    report_before_df, *count_dfs = run_concurrently(
        warehouse.spark,
        lambda: materialize(report_df, "checks").read(),
        *(partial(repair_table, warehouse, table) for table in RAW_TABLES.values()),
    )
    checks.check_warehouse(warehouse, strict=False)
    metric_dfs = [
        union_with_label(dict(zip(RAW_TABLES, count_dfs)), "table_name"),
        report_before_df.withColumn("failed_checks_before", ~F.col("passed")),
        warehouse.read(checks.REPORT_TABLE).withColumn(
            "failed_checks_after", ~F.col("passed")
        ),
    ]
    schema = {"table_name": "string", **dict.fromkeys(_REPAIR_METRICS, "bigint")}
    grouped_metrics = union_all(
        conform_to_schema(df, schema) for df in metric_dfs
    ).groupBy("table_name")
    return grouped_metrics.agg(*(F.sum(name).alias(name) for name in _REPAIR_METRICS))


def repair_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Repair one table and return a single row of before, after and quarantined row counts.

    A valid table is left unchanged. Otherwise the quarantine is committed before the table is
    replaced, so an interruption loses no rows and the next repair supersedes the incomplete one.
    """
    raw_df = warehouse.read(table.name)
    valid_df, classified_df = _split_by_key_validity(raw_df, table)
    quarantined_df = classified_df.filter(F.isnotnull("reason"))
    if not quarantined_df.isEmpty():
        quarantine_table = quarantine_table_name(table.name)
        last_attempt_version = warehouse.last_note(quarantine_table).get(
            "of_version", -1
        )
        last_attempt_incomplete = last_attempt_version >= warehouse.base_version(
            table.name
        )
        supersedes = (
            warehouse.folders(quarantine_table)[-1:]
            if last_attempt_incomplete
            else False
        )
        commit_metadata = {"of_version": warehouse.version(table.name)}
        with warehouse.new_folder(
            quarantine_table, supersedes, commit_metadata
        ) as path:
            write_folder(quarantined_df.drop("differs"), path)
        retained_df = classified_df.filter(F.isnull("reason")).select(raw_df.columns)
        with preserve_receipts(warehouse, table.name):
            warehouse.replace(table.name, valid_df.unionByName(retained_df))

    conflicting_key = F.when(
        F.col("differs") & (F.col("reason") == "reloaded"), F.struct(*table.key)
    )
    reason_counts = [
        F.count_if(F.col("reason") == name).alias(f"{name}_rows")
        for name in QUARANTINE_REASONS
    ]
    return combine_single_rows(
        raw_df.agg(F.count("*").alias("rows_before")),
        quarantined_df.agg(
            *reason_counts, F.count_distinct(conflicting_key).alias("conflicting_keys")
        ),
        warehouse.read(table.name).agg(F.count("*").alias("rows_after")),
    )


def _split_by_key_validity(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique, non-null key and the rest.

    The rest get a quarantine `reason` (null for the retained row) and a `differs` flag that
    compares their data with the retained row's. Invalid keys are found from the key columns alone.
    As long as they are few enough to broadcast, valid rows are not shuffled.
    """
    has_null_key = reduce(or_, (F.isnull(F.col("key")[name]) for name in table.key))
    keyed_df = df.withColumns(
        {"key": F.struct(*table.key), "row": F.monotonically_increasing_id()}
    )
    invalid_keys_df = (
        keyed_df.groupBy("key").count().filter((F.col("count") > 1) | has_null_key)
    )
    flagged_df = join_lookup(
        keyed_df, materialize(invalid_keys_df, "doubtful-keys"), "key", "row", "left"
    )
    invalid_rows_df = materialize(
        flagged_df.filter("count > 0").drop("count"), "contested-rows"
    ).read()

    content = F.struct(*table.data_columns)
    earliest_row_agg = F.min(
        F.struct("loaded_at", "row", content.alias("content"))
    ).alias("kept")
    earliest_rows = materialize(
        invalid_rows_df.groupBy("key").agg(earliest_row_agg), "kept-rows"
    )
    reason = (
        F.when(has_null_key, "null_key")
        .when(F.col("row") == F.col("kept.row"), None)
        .when(F.col("loaded_at") == F.col("kept.loaded_at"), "copy")
        .otherwise("reloaded")
    )
    classified_df = join_lookup(
        invalid_rows_df, earliest_rows, "key", spread_by="row"
    ).select(
        *df.columns,
        reason.alias("reason"),
        (content != F.col("kept.content")).alias("differs"),
    )
    return flagged_df.filter(F.isnull("count")).select(df.columns), classified_df
