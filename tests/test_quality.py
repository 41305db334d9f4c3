from datetime import date

from pyspark.sql import functions as F

from labor_signals.operators import quality
from tests.support import assert_rows_equal, make_df


def test_find_duplicate_keys_bounds_partition_size_for_large_table(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_KEYS", 100)
    df = spark.range(2_000, numPartitions=1).selectExpr("id div 2 as k")
    duplicates_df = quality.find_duplicate_keys(df, ["k"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        size for _, size in duplicates_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) <= 100


def test_null_and_hot_keys_in_large_table_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_KEYS", 4)
    day = date(2024, 3, 5)
    keys = (
        [("a", day)] * 20 + [(None, None)] * 3 + [("", None), ("A", day), (None, day)]
    )
    df = make_df(spark, "k string, day date", keys)
    assert_rows_equal(
        quality.find_duplicate_keys(df, ["k", "day"]), [("a", day, 20), (None, None, 3)]
    )
    report_df = quality.count_violations(
        df, quality.TableChecks(not_null=["k"], unique=["k", "day"])
    )
    assert_rows_equal(
        report_df, [("not_null", "k", 4, False), ("unique", "k,day", 2, False)]
    )
