"""Parsers for the numeric feeds: labour statistics, economic series and price charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.parsing import (
    epoch_to_utc,
    parse_json_elements,
    parse_json,
    parse_date,
    to_integer,
    to_number,
)
from labor_signals.sources.payloads import (
    select_record_columns,
    explode_nested,
    parse_json_records,
    mark_rejected,
)
from labor_signals.sources.tables import CPS, FRED, PRICES

_PERIOD_SERIES_SCHEMA = "struct<seriesID: string, data: array<string>>"
_PERIOD_OBSERVATION_SCHEMA = """struct<
    year: string, period: string, periodName: string, value: string, footnotes: array<string>>"""
_FOOTNOTE_SCHEMA = "struct<text: string>"
_DATED_OBSERVATION_SCHEMA = "struct<date: string, value: string>"
_PRICE_CHART_SCHEMA = (
    "struct<timestamp: array<string>, indicators: struct<quote: array<string>>>"
)
_QUOTE_SCHEMA = "struct<close: array<string>>"

# Placeholder that the labour statistics feeds use for unpublished values.
_UNPUBLISHED_MARKER = "-"


def parse_period_observations(payloads_df: DataFrame, feed: str) -> DataFrame:
    """Parse `jolts` or `cps` responses into one record per series, year and period code."""
    series_df = parse_json_records(payloads_df, feed, _PERIOD_SERIES_SCHEMA).withColumn(
        "series_id", F.col("record.seriesID")
    )
    data_points = parse_json_elements("record.data", _PERIOD_OBSERVATION_SCHEMA)
    footnotes = F.array_remove(
        parse_json_elements("record.footnotes", _FOOTNOTE_SCHEMA)["text"], ""
    )
    observations_df = explode_nested(series_df, data_points).withColumns(
        {
            "year": to_integer("record.year"),
            "period": F.col("record.period"),
            "period_name": F.col("record.periodName"),
            "value": to_number("record.value"),
            "footnotes": F.coalesce(F.array_join(footnotes, ", "), F.lit("")),
        }
    )
    reject_rules = {
        "no_records": _is_empty_series(),
        "missing_key": F.isnull("series_id") | F.isnull("period"),
        "bad_date": F.isnull("year"),
        "bad_value": F.isnull("value")
        & ~F.col("record.value").eqNullSafe(_UNPUBLISHED_MARKER),
    }
    return select_record_columns(
        mark_rejected(observations_df, reject_rules), [*CPS.data_columns, "footnotes"]
    )


def parse_dated_observations(payloads_df: DataFrame) -> DataFrame:
    """Parse the `fred` feed into one record per observation, keeping invalid values as null."""
    observations_df = parse_json_records(
        payloads_df, "fred", _DATED_OBSERVATION_SCHEMA, "request_key"
    ).withColumns(
        {
            "series_id": F.col("request_key"),
            "observation_date": parse_date("record.date"),
            "value": to_number("record.value"),
        }
    )
    reject_rules = {"bad_date": F.isnull("observation_date")}
    return select_record_columns(
        mark_rejected(observations_df, reject_rules), FRED.data_columns
    )


def parse_daily_closes(payloads_df: DataFrame) -> DataFrame:
    """Parse the `prices` feed into one record per timestamp and closing price pair.

    Only the first result and first quote of each chart are used.
    """
    charts_df = parse_json_records(
        payloads_df, "prices", _PRICE_CHART_SCHEMA, "request_key"
    ).filter(F.coalesce(F.get("position", 0), F.lit(0)) == 0)
    close_prices = parse_json(F.get("record.indicators.quote", 0), _QUOTE_SCHEMA)[
        "close"
    ]
    charts_df = charts_df.withColumns(
        {"time": F.col("record.timestamp"), "close": close_prices}
    )
    min_length = F.least(F.array_size("time"), F.array_size("close"))
    closes_df = explode_nested(
        charts_df, F.slice(F.arrays_zip("time", "close"), 1, min_length)
    ).withColumns(
        {
            "ticker": F.col("request_key"),
            "observation_date": F.to_date(epoch_to_utc("record.time")),
            "close_val": to_number("record.close"),
        }
    )
    reject_rules = {
        "no_records": _is_empty_series(),
        "bad_date": F.isnull("observation_date"),
        "bad_value": F.isnull("close_val"),
    }
    return select_record_columns(
        mark_rejected(closes_df, reject_rules), PRICES.data_columns
    )


def _is_empty_series() -> Column:
    """Return whether the row represents a series or chart with no observations to explode."""
    return F.array_size("position") == 1
