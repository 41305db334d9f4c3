"""Strict parsers for the text fields of feeds. Malformed input returns null and never raises.

Spark's casts are too permissive (they accept '1f' as a number and '2024' as a date), so each parser
validates the format first. Timestamps are UTC wall-clock times regardless of the session time zone.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+"
_INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
# ISO 8601 calendar dates and times of day, each in extended or basic format.
_ISO_DATE_PATTERN = rf"(?:{_DATE_PATTERN}|(?!0000)\d{{8}})"
_TIME_OF_DAY_PATTERN = (
    r"[T ]\d{2}(?::\d{2}(?::\d{2}(?:[.,]\d+)?)?|\d{2}(?:\d{2}(?:[.,]\d+)?)?)?"
)
_ISO_TIMESTAMP_PATTERN = rf"^({_ISO_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN}|\z))(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"
_TIMESTAMP_DIGITS_PATTERN = r"(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{6})"
_COMPACT_TIMESTAMP_PATTERN = r"(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.rlike(text, F.lit(rf"^{pattern}\z")), text)


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse JSON with the given schema. Mistyped fields become null; `string` accepts any value.

    For an array or map of objects, declare the elements as strings and use `parse_json_elements`;
    otherwise Spark discards the whole collection if one element is malformed. VARIANT is not an
    option because Spark 4.1 decodes variant strings with the JVM's default charset.
    """
    return F.from_json(text, schema, {"allowSingleQuotes": "false"})


def parse_json_elements(json_strings: Column | str, schema: str) -> Column:
    """Parse each element of an array of JSON strings independently."""
    return F.transform(json_strings, lambda text: parse_json(text, schema))


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double; '1,204', 'NaN' and '' return null."""
    number = _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def to_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer; null if malformed or out of range."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("int")


def parse_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date; null if invalid."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the date part of an ISO timestamp without applying its UTC offset."""
    return parse_date(F.substring(text, 1, 10))


def iso_time_to_utc(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp to UTC (assumed if no offset); null outside years 1 to 9999."""
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3, 4)
    )

    def to_signed_int(digits: Column) -> Column:
        return F.concat(sign, F.lit("0"), digits).cast("int")

    offset_minutes = to_signed_int(hours) * 60 + to_signed_int(minutes)
    padded_digits = F.rpad(F.regexp_replace(local_time, r"\D", ""), 20, "0")
    timestamp_str = F.regexp_replace(
        padded_digits, _TIMESTAMP_DIGITS_PATTERN, "$1-$2-$3 $4:$5:$6.$7"
    )
    utc_time = F.timestamp_add(
        "MINUTE", -offset_minutes, timestamp_str.try_cast("timestamp_ntz")
    )
    return F.when(F.year(utc_time).between(1, 9999), utc_time)


def compact_time_to_utc(text: Column | str) -> Column:
    """Parse a compact UTC timestamp such as 20240820T101500Z."""
    timestamp_str = F.regexp_replace(
        _null_unless_matches(text, _COMPACT_TIMESTAMP_PATTERN),
        _COMPACT_TIMESTAMP_PATTERN,
        "$1-$2-$3 $4:$5:$6",
    )
    return timestamp_str.try_cast("timestamp_ntz")


def epoch_to_utc(text: Column | str) -> Column:
    """Parse epoch seconds to a UTC timestamp; null outside years 1 to 9999."""
    seconds = to_number(text)
    whole_seconds = F.when(seconds.between(*_EPOCH_RANGE), F.floor(seconds))
    return F.timestamp_add(
        "SECOND", whole_seconds, F.expr("timestamp_ntz '1970-01-01'")
    )
