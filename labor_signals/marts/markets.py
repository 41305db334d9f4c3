"""Market marts: monthly stock performance and prediction-market odds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.dedup import first_per_key
from labor_signals.operators.reshape import pivot_measures
from labor_signals.operators.timeseries import first_and_last_aggs
from labor_signals.presets import WATCHLIST

_OUTCOME_COLUMNS = (
    "market_category",
    "snapshot_date",
    "outcome",
    "probability",
    "volume",
)


def monthly_performance(staged_prices_df: DataFrame) -> DataFrame:
    """Compute each ticker's first and last close per month, and the return between them.

    The previous month's close is not used. This is a single aggregation, so it supports streaming.
    """
    first_close, last_close = first_and_last_aggs(
        "observation_date", "close_val", tie_break="loaded_at"
    )
    closes_df = staged_prices_df.groupBy(
        "ticker", F.col("month_date").alias("month")
    ).agg(last_close.alias("close_val"), first_close.alias("start_close"))
    return closes_df.selectExpr(
        "*",
        "try_divide(close_val - start_close, start_close) * 100 as monthly_return_pct",
    )


def pivot_tickers(
    performance_df: DataFrame, names: Sequence[str], return_suffix: str
) -> DataFrame:
    """Pivot to one row per month with `<name>_close` and `<name>_<return_suffix>` per watchlist name."""
    column_specs = {}
    for name in names:
        column_specs[f"{name}_close"] = (WATCHLIST[name], "close_val")
        column_specs[f"{name}_{return_suffix}"] = (
            WATCHLIST[name],
            "monthly_return_pct",
        )
    filtered_df = performance_df.filter(
        F.col("ticker").isin([WATCHLIST[name] for name in names])
    )
    return pivot_measures(filtered_df, "month", "ticker", column_specs)


def primary_outcomes(staged_markets_df: DataFrame) -> DataFrame:
    """Select one outcome per market and snapshot: 'yes' if present, otherwise the most probable.

    Averaging all outcomes would be meaningless, since a market's probabilities sum to about 1.
    """
    outcomes_df = staged_markets_df.select(
        "market_id", "month_date", *_OUTCOME_COLUMNS, "loaded_at"
    )
    return first_per_key(
        outcomes_df, ["market_id", "snapshot_date"], _primary_outcome_ordering()
    )


def latest_odds(staged_markets_df: DataFrame) -> DataFrame:
    """Return the primary outcome of each market's latest snapshot. Supports streaming input."""
    outcomes_df = staged_markets_df.select("market_id", *_OUTCOME_COLUMNS, "loaded_at")
    snapshot_date_desc = F.negative(F.unix_date("snapshot_date"))
    return first_per_key(
        outcomes_df, ["market_id"], [snapshot_date_desc, *_primary_outcome_ordering()]
    ).drop("loaded_at")


def monthly_odds(staged_markets_df: DataFrame) -> DataFrame:
    """Aggregate odds by month and category.

    Each market-day has equal weight, and its volume is counted once.
    """
    by_month = primary_outcomes(staged_markets_df).groupBy(
        F.col("month_date").alias("month"), "market_category"
    )
    return by_month.agg(
        F.avg("probability").alias("avg_probability"),
        F.max("probability").alias("max_probability"),
        F.count_distinct("market_id").alias("market_count"),
        F.sum("volume").alias("total_volume"),
    )


def _primary_outcome_ordering() -> list[Column | str]:
    is_not_yes = ~F.lower("outcome").eqNullSafe("yes")
    return [
        is_not_yes,
        F.negative("probability"),
        F.isnull("outcome"),
        "outcome",
        "loaded_at",
    ]
