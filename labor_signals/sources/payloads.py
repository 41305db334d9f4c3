"""Parsing of landed JSON responses, and the record schema shared by all feed parsers.

A parser converts the payload table into *records*. Each has its target table's columns, plus:

    payload_id, feed    the source response
    position            the index in that response at each nesting level; [] for the whole body
    reason              the reject reason, or null
    content             the rejected content, or null

Invalid bodies and records are returned as ordinary rows and never fail the job. Each body is split
into records that are parsed independently, so one malformed record does not affect the others. A
record's reject reason is the first of `RECORD_REJECT_REASONS` that applies.

Exports can be far larger than other responses. The task that reads an export only splits it into
*chunks* of whole records, which are then repartitioned and parsed in parallel.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.parsing import parse_json_elements, parse_json

# Default ordering for deduplicating records with the same key; a load can override it.
ARRIVAL_ORDER = ("payload_id", "position")

RECORD_REJECT_REASONS = (
    "missing_key",
    "missing_title",
    "bad_date",
    "bad_lists",
    "bad_value",
    "bad_outcome",
)

RECORDS_PER_CHUNK = 2_000

# Bodies are parsed inside a wrapper object because Spark stops after the first JSON value and
# would not detect trailing garbage.
_WRAPPER_TRAILING_FIELDS = "complete boolean, _corrupt_record string"
_WRAPPER_SCHEMA = f"""
    object struct<
        status: string, Results: struct<series: array<string>>, observations: array<string>,
        chart: struct<result: array<string>>, articles: array<string>, hits: array<string>,
        data: struct<table: struct<columns: array<string>, rows: array<string>>>>,
    list array<string>, {_WRAPPER_TRAILING_FIELDS}"""


@dataclass(frozen=True)
class JsonFeed:
    """The path to a feed's records in the parsed `body`, and its response validation settings."""

    records: str
    ok_status: str | None = None
    needs_request_key: bool = False

    def fault(self) -> Column:
        """Return the first reject reason for a response with valid JSON, or null if none applies."""
        reasons = []
        if self.ok_status is not None:
            is_ok = F.equal_null("body.object.status", F.lit(self.ok_status))
            reasons.append(F.when(~is_ok, "bad_status"))
        if self.needs_request_key:
            reasons.append(F.when(F.isnull("request_key"), "no_request_key"))
        reasons.append(
            F.when(F.zeroifnull(F.array_size(self.records)) == 0, "no_records")
        )
        return F.coalesce(*reasons)


_LABOUR_STATISTICS_FEED = JsonFeed(
    "body.object.Results.series", ok_status="REQUEST_SUCCEEDED"
)
JSON_FEEDS = {
    "jolts": _LABOUR_STATISTICS_FEED,
    "cps": _LABOUR_STATISTICS_FEED,
    "fred": JsonFeed("body.object.observations", needs_request_key=True),
    "prices": JsonFeed("body.object.chart.result", needs_request_key=True),
    "news": JsonFeed("body.object.articles", ok_status="ok"),
    "archive": JsonFeed("body.object.articles"),
    "forum": JsonFeed("body.object.hits"),
    "layoffs": JsonFeed("body.object.data.table.rows"),
    "markets": JsonFeed("body.list"),
}


def is_blank_body() -> Column:
    """Return whether the `payload` column is null, empty or only whitespace."""
    return F.isnull("payload") | ~F.rlike("payload", F.lit(r"(?U)\S"))


def with_parsed_body(payloads_df: DataFrame) -> DataFrame:
    """Add the parsed `body` of JSON responses, and `is_json` (true for a single valid value)."""
    wrapper_prefix = F.when(F.col("feed") == "markets", '{"list":').when(
        F.col("feed").isin(*JSON_FEEDS), '{"object":'
    )
    wrapped = F.concat(wrapper_prefix, "payload", F.lit(',"complete":true}'))

    def is_well_formed(parsed: Column) -> Column:
        return F.coalesce(
            parsed["complete"] & F.isnull(parsed["_corrupt_record"]), F.lit(False)
        )

    # Valid JSON that does not match the schema is also reported as corrupt, so re-parse those few
    # bodies with only the wrapper's trailing fields.
    is_valid_as_field = is_well_formed(F.col("body")) | is_well_formed(
        parse_json(wrapped, _WRAPPER_TRAILING_FIELDS)
    )
    # Trailing content can parse as extra object fields or extra array elements, but never as both.
    wrapped_in_array = F.concat(
        wrapper_prefix, F.lit("["), "payload", F.lit('],"complete":true}')
    )
    is_json = is_valid_as_field & is_well_formed(
        parse_json(wrapped_in_array, _WRAPPER_TRAILING_FIELDS)
    )
    return payloads_df.withColumn(
        "body", parse_json(wrapped, _WRAPPER_SCHEMA)
    ).withColumn("is_json", is_json)


def parse_feed_bodies(
    payloads_df: DataFrame, feed: str, record_schema: str
) -> DataFrame:
    """Return one row per response of the feed, with its parsed `body`, `records` and `reason`."""
    feed_config = JSON_FEEDS[feed]
    parse_error = F.when(is_blank_body(), "empty").when(~F.col("is_json"), "not_json")
    return with_parsed_body(payloads_df.filter(F.col("feed") == feed)).withColumns(
        {
            "records": parse_json_elements(feed_config.records, record_schema),
            "reason": parse_error.otherwise(feed_config.fault()),
        }
    )


def explode_bodies(bodies_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode `records` into one `record` per row. A rejected body yields a single row."""
    projected_df = bodies_df.select(
        "payload_id",
        "feed",
        *passthrough_columns,
        "records",
        "reason",
        F.when(F.isnotnull("reason"), F.col("payload")).alias("content"),
        F.expr("cast(array() as array<int>) as position"),
    )
    return explode_nested(projected_df, F.col("records")).drop("records")


def explode_in_chunks(
    bodies_df: DataFrame, items: Column, chunk_size: int, *passthrough_columns: str
) -> DataFrame:
    """Explode bodies whose `records` are chunks of `chunk_size` records (the last may be smaller).

    Chunks are repartitioned along with `passthrough_columns`. Each chunk, exposed as `record`, is
    exploded into its `items` only after the shuffle. Positions match those that `explode_bodies`
    produces without chunking.
    """
    spark = bodies_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    chunks_df = explode_bodies(bodies_df, *passthrough_columns).repartition(
        num_partitions, *ARRIVAL_ORDER
    )
    record_index = F.get("position", 0) * chunk_size + F.get("position", 1)
    return explode_nested(chunks_df, items).withColumn(
        "position", F.array_compact(F.array(record_index))
    )


def parse_json_records(
    payloads_df: DataFrame, feed: str, record_schema: str, *passthrough_columns: str
) -> DataFrame:
    """Parse the feed's records with `record_schema`, keeping the payload's `passthrough_columns`."""
    return explode_bodies(
        parse_feed_bodies(payloads_df, feed, record_schema), *passthrough_columns
    )


def explode_nested(records_df: DataFrame, items: Column) -> DataFrame:
    """Explode `items` into `record` and extend `position`. Rejected rows pass through once."""
    accepted_items = F.when(F.isnull("reason"), items)
    position = F.array_append("position", F.col("item_index"))
    return (
        records_df.select(
            "*", F.posexplode_outer(accepted_items).alias("item_index", "item")
        )
        .withColumn("position", F.nvl2("item_index", position, "position"))
        .drop("record", "item_index")
        .withColumnRenamed("item", "record")
    )


def mark_rejected(
    records_df: DataFrame,
    reject_rules: Mapping[str, Column],
    evidence: Column | str = "record",
) -> DataFrame:
    """Set `reason` from the first matching rule on each record that is not already rejected."""
    reasons = [F.when(condition, reason) for reason, condition in reject_rules.items()]
    validated_df = records_df.withColumn("reason", F.coalesce("reason", *reasons))
    content = F.when(F.isnotnull("reason"), F.to_json(evidence))
    return validated_df.withColumn("content", F.coalesce("content", content))


def select_record_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the shared record columns and `columns`, dropping intermediate ones."""
    return df.select("payload_id", "feed", "position", "reason", "content", *columns)


def filter_accepted(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records_df.filter(F.isnull("reason")).drop("reason", "content")


def filter_rejected(records_df: DataFrame) -> DataFrame:
    """Return the rejected bodies and records, deduplicated across redelivered responses."""
    return select_record_columns(
        records_df.filter(F.isnotnull("reason")), []
    ).distinct()
