"""Split tables into partitions of bounded size, regardless of key skew."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.storage.folders import MaterializedRows, materialize

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Shards:
    """Shard counts per key value, including null, for salting. Only hot keys are stored."""

    key: str
    crowded: MaterializedRows

    @classmethod
    def measure(cls, df: DataFrame, key: str, rows_per_shard: int) -> "Shards":
        """Count the rows per key and allocate one shard for every `rows_per_shard` rows."""
        shard_counts_df = df.groupBy(key).agg(
            F.ceil(F.count("*") / rows_per_shard).alias("shards")
        )
        return cls(
            key, materialize(shard_counts_df.filter("shards > 1"), "crowded-keys")
        )

    def counted(self, df: DataFrame) -> DataFrame:
        """Add a `shards` column with the shard count of each row's key."""
        if self.crowded.count == 0:
            return df.withColumn("shards", F.lit(1).cast("long"))
        hot_keys_df = self.crowded.join_side().withColumnRenamed(
            self.key, "crowded_key"
        )
        joined_df = df.join(
            hot_keys_df, F.col(self.key).eqNullSafe(F.col("crowded_key")), "left"
        )
        return joined_df.drop("crowded_key").fillna({"shards": 1})

    def deal(self, df: DataFrame, hash_col: str, shard_col: str) -> DataFrame:
        """Salt the rows: assign each to one shard of its key by hashing `hash_col`."""
        shard_id = F.pmod(F.xxhash64(hash_col, self.key), "shards")
        return self.counted(df).withColumn(shard_col, shard_id).drop("shards")

    def replicate(self, df: DataFrame, shard_col: str) -> DataFrame:
        """Replicate each row to every shard of its key."""
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        return self.counted(df).withColumn(shard_col, shard_ids).drop("shards")


def add_row_positions(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based `position` in the given order, and the total row count.

    The sort is distributed; only one count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "position", F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "sorted").read()
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    position = F.get(F.lit(offsets), partition_id) + F.col("position") % 2**_ROW_BITS
    return sorted_df.withColumn("position", position), offsets[-1]


def bounded_sample(
    df: DataFrame, total_rows: int, sample_size: int, sample_hash: Column
) -> DataFrame:
    """Sample at most `sample_size` of `total_rows` rows by hash, independently of partitioning.

    Rows are filtered before the top-k so that the data collected does not grow with the task count.
    """
    candidates_df = df.filter(
        F.pmod(sample_hash, F.lit(max(total_rows, 1))) < 2 * sample_size
    )
    return candidates_df.orderBy(sample_hash).limit(sample_size)
