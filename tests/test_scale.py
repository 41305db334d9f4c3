"""Tests of the query plan properties that jobs need to scale to 1000x the data volume."""

import re

import pytest
from pyspark.sql import functions as F
from labor_signals.analysis import queries as analysis
from labor_signals.functions.text import distinct_words
from labor_signals.marts import markets, staging
from labor_signals.operators import joins, terms
from labor_signals.operators.dedup import deduplicate_by_load_time, first_per_key
from labor_signals.operators.incremental import filter_new_rows
from labor_signals.operators.joins import join_key_statistics
from labor_signals.operators.ranking import top_k_per_group
from labor_signals.search import queries as search
from labor_signals.storage import folders
from tests.support import get_physical_plan, settings

NUM_ROWS = 60_000
NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def count_shuffled_rows(df):
    """Run the query and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffled_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffled_rows += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffled_rows


@pytest.fixture
def one_hot_key(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        yield spark.range(NUM_ROWS, numPartitions=4).selectExpr(
            "if(id < 10, string(id), 'hot') as k",
            "id as loaded_at",
            "double(id % 7) as v",
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        fear_plan = get_physical_plan(analysis.fear_vs_layoffs(spark, tiny_dir))
        rebased_plan = get_physical_plan(
            analysis.market_vs_tech_rebased(spark, tiny_dir)
        )
        keyword_plan = get_physical_plan(search.keyword_search(spark, tiny_dir))
    read_schemas = re.findall("ReadSchema: struct<(.*)>", fear_plan)
    assert sorted(re.sub(r":\w+", "", columns) for columns in read_schemas) == [
        "article_id,published_at,full_text,loaded_at",
        "company,laid_off_count,laid_off_date",
    ]
    assert re.search(r"PushedFilters: [^\n]*In\(ticker", rebased_plan)
    assert re.search(r"PushedFilters: [^\n]*In\(series_id", rebased_plan)
    assert re.search(r"PushedFilters: [^\n]*In\(word", keyword_plan)


def test_hot_key_is_reduced_before_shuffle(one_hot_key):
    assert 0 < count_shuffled_rows(deduplicate_by_load_time(one_hot_key, ["k"])) < 20
    assert (
        0
        < count_shuffled_rows(first_per_key(one_hot_key, ["k"], ["v", "loaded_at"]))
        < 20
    )
    assert (
        0
        < count_shuffled_rows(top_k_per_group(one_hot_key, ["k"], ["loaded_at"], 5))
        < 40
    )


def test_hot_ticker_or_month_is_reduced_before_shuffle(one_hot_key):
    prices = one_hot_key.selectExpr(
        "k as ticker",
        "date '2024-01-05' as observation_date",
        "v as close_val",
        "loaded_at",
    )
    assert (
        0
        < count_shuffled_rows(markets.monthly_performance(staging.stage_prices(prices)))
        < 20
    )
    articles = one_hot_key.selectExpr("1 as month", "concat('layoffs at ', k) as text")
    assert (
        0
        < count_shuffled_rows(
            terms.count_words(articles, ["month"], distinct_words("text"))
        )
        < 100
    )


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    one_hot_key, monkeypatch
):
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "SHARD_ROWS", 1000)
    lookup = folders.materialize(one_hot_key.select("k").distinct(), "lookup")
    joined = joins.join_lookup(one_hot_key, lookup, "k", spread_by="loaded_at")
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 3


def test_left_lookup_join_keeps_null_keys_without_skew(spark, monkeypatch):
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "SHARD_ROWS", 1000)
    facts = spark.range(NUM_ROWS).withColumn(
        "k", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    lookup = folders.materialize(
        facts.select("k", F.lit(1).alias("found")).distinct(), "lookup"
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined = joins.join_lookup(facts, lookup, "k", spread_by="id", how="left")
        partition_stats = joined.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count("found")
        )
        _, sizes, match_counts = zip(*partition_stats.collect())
    assert (sum(sizes), sum(match_counts)) == (NUM_ROWS, NUM_ROWS / 2) and max(
        sizes
    ) < NUM_ROWS / 3


def test_join_key_statistics_does_not_shuffle_hot_key_rows(one_hot_key):
    counts = one_hot_key.groupBy("k").count()
    joined = join_key_statistics(one_hot_key, counts, "k", "count", hot_keys=1)
    assert 0 < count_shuffled_rows(joined) < 40


def test_filtering_small_batch_does_not_shuffle_large_table(spark, one_hot_key):
    batch = spark.range(NUM_ROWS - 2, NUM_ROWS + 2).toDF("loaded_at")
    new_rows = filter_new_rows(batch, one_hot_key, ["loaded_at"], stored_is_large=True)
    assert new_rows.count() == 2
    assert count_shuffled_rows(new_rows) <= batch.count()


def test_large_batch_keys_are_not_broadcast(spark):
    batch = spark.range(NUM_ROWS).toDF("k")
    stored = spark.range(NUM_ROWS // 2, 2 * NUM_ROWS).toDF("k")
    new_rows = filter_new_rows(batch, stored, ["k"], stored_is_large=True)
    assert new_rows.count() == NUM_ROWS // 2
    assert "Broadcast" not in get_physical_plan(new_rows)


def test_appends_are_merged_without_shuffle(spark, warehouse, monkeypatch):
    plans = []

    def write_folder_spy(df, *args):
        plans.append(get_physical_plan(df))
        return folders.write_folder(df, *args)

    for start in range(8):
        warehouse.append("t", spark.range(start, start + 1))
    monkeypatch.setattr(
        "labor_signals.storage.warehouse.write_folder", write_folder_spy
    )
    warehouse.merge_appends("t")
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert (
        warehouse.read("t").count() == 8 and len(warehouse.read("t").inputFiles()) == 1
    )
