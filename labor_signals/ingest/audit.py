"""Audit landed payloads for invalid data and new keys without loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labor_signals.functions.arrays import collect_in_order
from labor_signals.functions.dates import truncate_to_month
from labor_signals.ingest.loads import LoadSpec
from labor_signals.operators.incremental import filter_not_in_table
from labor_signals.operators.reshape import union_all, union_with_label
from labor_signals.operators.timeseries import date_range_aggs
from labor_signals.sources.payloads import (
    JSON_FEEDS,
    RECORD_REJECT_REASONS,
    is_blank_body,
    with_parsed_body,
)
from labor_signals.sources.postings_feed import CSV_FEEDS, with_header_positions
from labor_signals.storage.folders import materialize
from labor_signals.storage.warehouse import Warehouse

QUARANTINE_TABLE = "payload_quarantine"
RECORD_QUARANTINE_TABLE = "record_quarantine"

# Feeds whose records are nested one level deep, inside an array of series.
_SERIES_FEEDS = ("jolts", "cps", "prices")


def find_rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return the distinct payloads that cannot be loaded, with the first applicable `reason`."""
    feed = F.col("feed")
    reason = (
        F.when(~feed.isin(*JSON_FEEDS, *CSV_FEEDS), "unknown_feed")
        .when(is_blank_body(), "empty")
        .when(feed.isin(*CSV_FEEDS), F.when(F.isnotnull("missing_role"), "bad_header"))
        .when(~F.col("is_json"), "not_json")
    )
    for feed_name, feed_spec in JSON_FEEDS.items():
        reason = reason.when(feed == feed_name, feed_spec.fault())
    parsed = with_parsed_body(with_header_positions(payloads))
    # Valid payloads have an empty reason array, so explode drops them. A filter would be pushed
    # down below the parsing step and would re-parse the body for every condition.
    rejected = parsed.select(
        *payloads.columns, F.explode(F.array_compact(F.array(reason))).alias("reason")
    )
    return rejected.distinct()


def find_rejected_records(loads: Sequence[LoadSpec]) -> DataFrame:
    """Return the distinct rejected records of valid payloads, with their reason and content.

    `position` is the 1-based index of the record in its body, across all series. A market with
    invalid outcomes is reported as one record, with one line of content per invalid outcome.
    """
    is_rejected = F.col("reason").isin(*RECORD_REJECT_REASONS)
    is_series_feed = F.col("feed").isin(*_SERIES_FEEDS)
    position_cols = [
        F.get("position", level).alias(name)
        for level, name in enumerate(("outer", "inner"))
    ]
    records = union_all(
        load.records.select("payload_id", "feed", "reason", "content", *position_cols)
        for load in loads
    )
    # A single parsing pass yields both the rejects and the last valid record index of each series.
    reject_details = F.when(is_rejected, F.struct("inner", "reason", "content")).alias(
        "fault"
    )
    grouped = records.filter(is_rejected | is_series_feed).groupBy(
        "payload_id", "feed", "outer", reject_details
    )
    summary = materialize(
        grouped.agg(F.max("inner").alias("inner")), "record-faults"
    ).read()

    payload_window = Window.partitionBy("payload_id").orderBy("outer")
    series_offsets = (
        summary.filter(is_series_feed)
        .groupBy("payload_id", "outer")
        .agg(F.zeroifnull(F.max("inner") + 1).alias("length"))
        .withColumn("before", F.sum("length").over(payload_window) - F.col("length"))
    )
    position = F.coalesce(F.col("before") + F.col("inner"), "outer") + 1
    rejects = summary.filter(F.isnotnull("fault")).join(
        series_offsets, ["payload_id", "outer"], "left"
    )
    return rejects.groupBy(
        "payload_id", position.cast("int").alias("position"), "feed"
    ).agg(
        F.min("fault.reason").alias("reason"),
        F.array_join(collect_in_order("fault.content", "inner"), "\n").alias("content"),
    )


def count_rejects(loads: Sequence[LoadSpec]) -> DataFrame:
    """Count rejected bodies or records, and the payloads affected, per feed and reason.

    Duplicate deliveries of a payload are counted once.
    """
    records = union_all(
        load.records.select("feed", "reason", "payload_id", "position")
        for load in loads
    )
    rejects = records.filter(F.isnotnull("reason")).distinct()
    level = F.when(F.array_size("position") == 0, "body").otherwise("record")
    return rejects.groupBy("feed", level.alias("level"), "reason").agg(
        F.count("*").alias("reject_count"),
        F.count_distinct("payload_id").alias("payload_count"),
    )


def audit_series_load(load: LoadSpec, warehouse: Warehouse) -> DataFrame:
    """Summarize a pending time-series load by month: key and series counts, and date range."""
    series_col, date_col = key_cols = load.table.key
    pending_keys = materialize(
        load.candidates().select(*key_cols).distinct(), "pending-keys"
    ).read()
    new_keys = filter_not_in_table(
        warehouse, load.table.name, pending_keys, key_cols, read_only=True
    )
    labeled_keys = union_with_label({"unique": pending_keys, "new": new_keys}, "kind")
    return labeled_keys.groupBy(truncate_to_month(date_col).alias("month")).agg(
        F.count_if(F.col("kind") == "unique").alias("unique_rows"),
        F.count_if(F.col("kind") == "new").alias("new_rows"),
        F.count_distinct(series_col).alias("series_count"),
        *date_range_aggs(date_col),
    )
