"""One row per key.

The operators are aggregates: every task first reduces its own copies of a key to one row, so a
key that holds a third of the table still sends only a row per task through the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.operators.sieve import Sieve, key_hash
from labor_signals.storage.folders import materialize, input_exceeds_size

# Up to this size of a table, shuffling all its rows is quicker than finding the repeated keys.
PREFILTER_THRESHOLD_BYTES = 32 * 2**20


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """The row of each key that comes first by `order`, ascending with nulls first."""
    others = [name for name in rows.columns if name not in key]
    first = F.min_by(F.struct(*others), F.struct(*order))
    return rows.groupBy(*key).agg(first.alias("first")).select(*key, "first.*")


def deduplicate_by_load_time(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The version of each key with the lowest `loaded_at`, without that column.

    Each column is its own aggregate, so those that the caller never uses are not even read.
    """
    others = [name for name in rows.columns if name not in (*key, "loaded_at")]
    return rows.groupBy(*key).agg(
        *(F.min_by(name, "loaded_at").alias(name) for name in others)
    )


def deduplicate_wide_by_load_time(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """`earliest_loaded` for wide rows, which must be the same every time that they are read.

    Of a large table only the keys' hashes are shuffled, at once, to find the keys that have a
    version to choose. Just their rows go through the aggregate; the others are neither sorted nor
    moved.
    """
    if not input_exceeds_size(rows, PREFILTER_THRESHOLD_BYTES):
        return deduplicate_by_load_time(rows, key)
    is_contested = (F.count("*") > 1) | F.bool_or(F.isnull("loaded_at"))
    keys = rows.groupBy(key_hash(key)).agg(is_contested.alias("is_contested"))
    contested = materialize(
        keys.filter("is_contested").select("key_hash"), "contested-keys"
    )
    sieve = Sieve.of(contested.read(), contested.count)
    chosen = deduplicate_by_load_time(sieve.caught(rows, key), key)
    return sieve.missed(rows, key).select(chosen.columns).union(chosen)
