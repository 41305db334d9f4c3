"""Joins for heavily skewed keys."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.partitioning import Shards
from labor_signals.storage.folders import MaterializedRows, materialize

HOT_KEYS = 100_000
SHARD_ROWS = 1_000_000


def join_lookup(
    facts_df: DataFrame,
    lookup: MaterializedRows,
    key: str,
    spread_by: str,
    how: Literal["inner", "left", "left_semi"] = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup table, handling key skew. Null keys never match.

    The lookup is broadcast if its measured size is small. Otherwise each hot key is salted: its
    fact rows are split by `spread_by` into shards of about `SHARD_ROWS` rows, and its lookup rows
    are replicated to every shard. Hot keys are detected by counting `facts_df`, or `keys` if given
    as a cheaper source of the same keys.
    """
    if lookup.is_small():
        return facts_df.join(F.broadcast(lookup.read()), key, how)
    shards = Shards.measure(facts_df if keys is None else keys, key, SHARD_ROWS)
    replicated_lookup_df = shards.replicate(lookup.read(), "shard")
    return (
        shards.deal(facts_df, spread_by, "shard")
        .join(replicated_lookup_df, [key, "shard"], how)
        .drop("shard")
    )


def join_key_statistics(
    facts_df: DataFrame,
    stats_df: DataFrame,
    key: str,
    frequency: str,
    hot_keys: int | None = None,
) -> DataFrame:
    """Join each fact row to the single `stats_df` row for its key, handling key skew.

    `frequency` names the column with each key's fact count. Statistics for the `hot_keys` most
    frequent keys are broadcast, so their fact rows are not shuffled. Every other key accounts for
    less than 1/`hot_keys` of the facts, which keeps the shuffle join of the long tail balanced.

    If `hot_keys` is omitted, the statistics are materialized and measured. If small, they are
    broadcast in full and the facts are scanned only once; otherwise the top `HOT_KEYS` are broadcast.
    """
    if hot_keys is None:
        materialized_stats = materialize(stats_df, "key-statistics")
        if materialized_stats.is_small():
            return facts_df.join(F.broadcast(materialized_stats.read()), key)
        stats_df = materialized_stats.read()
        hot_keys = HOT_KEYS
    hot_stats_df = stats_df.orderBy(F.desc(frequency), key).limit(hot_keys)
    tail_facts_df = facts_df.join(
        F.broadcast(hot_stats_df.select(key)), key, "left_anti"
    )
    return facts_df.join(F.broadcast(hot_stats_df), key).unionByName(
        tail_facts_df.join(stats_df, key)
    )
