from pyspark.sql import functions as F

from labor_signals.operators.partitioning import (
    Shards,
    bounded_sample,
    add_row_positions,
)
from tests.support import collect_sorted_rows


def test_skewed_key_is_salted_into_bounded_shards_and_replicated_to_each(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id) as key")
    shards = Shards.measure(df, "key", 100)
    shard_sizes = collect_sorted_rows(
        shards.deal(df, "id", "shard").groupBy("key", "shard").count()
    )
    assert max(size for *_, size in shard_sizes) < 140
    replicated_df = shards.replicate(df.select("key").distinct(), "shard")
    assert collect_sorted_rows(replicated_df) == [
        (key, shard) for key, shard, _ in shard_sizes
    ]


def test_rows_are_numbered_in_order_across_partitions(spark):
    ranked_df, row_count = add_row_positions(spark.range(0, 500, 1, 7), F.desc("id"))
    assert row_count == 500
    assert all(row.position == 499 - row.id for row in ranked_df.collect())


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_sorted_rows(
            bounded_sample(
                spark.range(0, 5000, 1, num_partitions), 5000, 40, F.xxhash64("id")
            )
        )
        for num_partitions in (1, 9)
    )
    assert sample_a == sample_b and len(sample_a) == 40
