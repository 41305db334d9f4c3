"""Parser for prediction-market listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.parsing import parse_date_prefix, parse_json, to_number
from labor_signals.functions.text import contains_any, is_empty
from labor_signals.presets import MARKET_KEYWORDS
from labor_signals.sources.payloads import (
    select_record_columns,
    explode_nested,
    parse_json_records,
    mark_rejected,
)
from labor_signals.sources.tables import MARKETS

# `outcomes` and `outcomePrices` arrive as either native arrays or JSON-encoded strings.
# Declaring them as strings reads both forms as JSON text.
_MARKET_SCHEMA = """struct<id: string, question: string, outcomes: string, outcomePrices: string,
    volume: string, liquidity: string, endDate: string>"""


def parse_market_outcomes(
    payloads_df: DataFrame, keywords: Sequence[str] = MARKET_KEYWORDS
) -> DataFrame:
    """Return one record per outcome of each market whose question contains a keyword.

    The snapshot date is the fetch date. Non-matching markets are filtered out, not rejected.
    """
    matches_keyword = contains_any(F.lower("record.question"), keywords)
    markets_df = (
        parse_json_records(payloads_df, "markets", _MARKET_SCHEMA, "fetched_at")
        .filter(F.isnotnull("reason") | matches_keyword)
        .withColumns(
            {
                "market_id": F.col("record.id"),
                "question": F.col("record.question"),
                "outcome": parse_json("record.outcomes", "array<string>"),
                "price": parse_json("record.outcomePrices", "array<string>"),
                "volume": _parse_amount("record.volume"),
                "liquidity": _parse_amount("record.liquidity"),
                "end_date": parse_date_prefix("record.endDate"),
                "snapshot_date": F.to_date("fetched_at"),
            }
        )
    )
    lengths_match = F.nullifzero(F.array_size("outcome")) == F.array_size("price")
    market_reject_rules = {
        "missing_key": F.isnull("market_id"),
        "bad_lists": ~F.coalesce(lengths_match, F.lit(False)),
        "bad_value": F.isnull("volume") | F.isnull("liquidity"),
    }
    exploded_df = explode_nested(
        mark_rejected(markets_df, market_reject_rules), F.arrays_zip("outcome", "price")
    )
    outcomes_df = exploded_df.withColumns(
        {"outcome": F.col("record.outcome"), "probability": to_number("record.price")}
    )
    outcome_reject_rules = {
        "bad_outcome": F.isnull("outcome") | F.isnull("probability")
    }
    return select_record_columns(
        mark_rejected(outcomes_df, outcome_reject_rules), MARKETS.data_columns
    )


def _parse_amount(field: str) -> Column:
    """Parse a numeric field, returning 0 if it is missing or empty and null if it is invalid."""
    return F.when(is_empty(field), 0.0).otherwise(to_number(field))
