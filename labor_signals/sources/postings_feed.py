"""Parser for the job postings CSVs, whose column names and order vary between responses.

The date, index value and sector columns are located from each body's header, so any number of
layouts can be read in one pass. The three column positions are attached to every chunk of lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.arrays import prevent_inlining
from labor_signals.functions.parsing import parse_date, to_number
from labor_signals.functions.text import is_empty, strip_whitespace
from labor_signals.presets import ALL_POSTINGS
from labor_signals.sources.payloads import (
    RECORDS_PER_CHUNK,
    select_record_columns,
    explode_in_chunks,
    is_blank_body,
    mark_rejected,
)
from labor_signals.sources.tables import POSTINGS

TOTAL_FEED = "postings_total"
SECTOR_FEED = "postings_sector"
CSV_FEEDS = (TOTAL_FEED, SECTOR_FEED)

# A field is either fully quoted, in which case it may contain commas, line breaks and doubled
# quotes, or it extends to the next comma or line ending.
_FIELD = r'(?>"(?:[^"]++|"")*+"(?![^,\r\n])|[^,\r\n]*+)'
_LINE = rf"{_FIELD}(?:,{_FIELD})*+"

# Patterns for each role's lowercased column name, in priority order. A seasonally adjusted
# index ('sa') is preferred, and an unadjusted one ('nsa') is the last resort.
_HEADER_ROLE_PATTERNS = {
    "date": (r"(?:^|_)date\z",),
    "value": (r"^(?=.*index)(?:.*_)?sa(?:_|\z)", r"^(?!.*nsa).*index", "index"),
    "sector": (r"^(?:display_name|sector|sector_name)\z",),
}


def with_header_positions(payloads_df: DataFrame) -> DataFrame:
    """Add the column positions `date_at`, `value_at` and `sector_at`, plus `missing_role`.

    `missing_role` names the first required column absent from the header. Only CSV feed bodies
    are parsed.
    """
    body = F.when(F.col("feed").isin(*CSV_FEEDS), F.col("payload"))
    header = F.lower(F.regexp_extract(body, f"^\ufeff?({_LINE})", 1))
    positions = {
        f"{role}_at": F.coalesce(
            *(_first_matching_position(pattern) for pattern in patterns)
        )
        for role, patterns in _HEADER_ROLE_PATTERNS.items()
    }
    missing_role = (
        F.when(F.isnull("date_at"), "date")
        .when(F.isnull("value_at"), "value")
        .when(F.isnull("sector_at") & (F.col("feed") == SECTOR_FEED), "sector")
    )
    return (
        payloads_df.withColumn("header", F.transform(_fields(header), _unquote))
        .withColumns(positions)
        .withColumn("missing_role", missing_role)
    )


def parse_postings_observations(
    payloads_df: DataFrame, chunk_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Parse the total and sector feeds into one record per data line, skipping blank lines."""
    line_pattern = rf"(?=[^\r\n]){_LINE}"
    # The first match is just the header. Chunks are never split at a quoted line break.
    header_and_chunks = F.regexp_extract_all(
        "payload",
        F.lit(rf"\A{line_pattern}|(?:{line_pattern}[\r\n]*+){{1,{chunk_size}}}+"),
        0,
    )
    header_error = F.concat(F.lit("bad_header: no "), "missing_role", F.lit(" column"))
    bodies_df = (
        with_header_positions(payloads_df.filter(F.col("feed").isin(*CSV_FEEDS)))
        .withColumn("pieces", header_and_chunks)
        .withColumns(
            {
                "records": F.slice("pieces", 2, F.array_size("pieces")),
                "reason": F.coalesce(
                    F.when(is_blank_body(), "empty"),
                    header_error,
                    F.when(F.array_size("pieces") < 2, "no_records"),
                ),
            }
        )
    )
    lines = F.regexp_extract_all("record", F.lit(line_pattern), 0)
    sector = F.upper(strip_whitespace(_field_at("sector_at")))
    observations_df = (
        explode_in_chunks(
            bodies_df, lines, chunk_size, "date_at", "value_at", "sector_at"
        )
        .withColumn("record", prevent_inlining(_fields("record")))
        .withColumns(
            {
                "series_id": F.when(
                    F.col("feed") == TOTAL_FEED, ALL_POSTINGS
                ).otherwise(sector),
                "observation_date": parse_date(_field_at("date_at")),
                "value": to_number(_field_at("value_at")),
            }
        )
    )
    reject_rules = {
        "missing_key": is_empty("series_id"),
        "bad_date": F.isnull("observation_date"),
        "bad_value": F.isnull("value"),
    }
    return select_record_columns(
        mark_rejected(observations_df, reject_rules), POSTINGS.data_columns
    )


def _fields(line: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    """Unquote a CSV field, returning null for an unterminated quote (e.g. in a truncated body)."""
    unquoted = F.replace(
        F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), F.lit('""'), F.lit('"')
    )
    return F.when(F.like(field, F.lit('"%"')), unquoted).when(
        ~F.like(field, F.lit('"%')), field
    )


def _field_at(position_column: str) -> Column:
    return _unquote(F.try_element_at("record", position_column))


def _first_matching_position(pattern: str) -> Column:
    """Return the 1-based position of the first matching header name, or null if none matches."""
    matches = F.transform("header", lambda name: F.rlike(name, F.lit(f"(?s){pattern}")))
    return F.nullifzero(F.array_position(matches, True)).cast("int")
