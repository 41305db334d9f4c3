"""Tests for the storage footprint of the search index. All headlines are synthetic."""

from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labor_signals.operators import joins
from labor_signals.search import expected_sql, index, queries
from labor_signals.search.index import SearchIndex
from labor_signals.storage import folders
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_headline,
    settings,
    write_data_dir,
)
from tests.test_scale import NO_AUTO_BROADCAST_CONF, count_shuffled_rows


@pytest.fixture
def articles(spark):
    return spark.range(40, numPartitions=1).selectExpr(
        "md5(string(id)) as article_id",
        "concat('Zinc jobs, zinc ', id % 2) as full_text",
        "'neutral' as category",
        "'Daily Example' as source_name",
        "timestamp_ntz '2024-03-05 00:00:00' as published_at",
    )


def open_parquet_files(df):
    return [pq.ParquetFile(path.removeprefix("file:")) for path in df.inputFiles()]


def test_entries_are_written_in_bounded_sorted_runs(
    spark, warehouse, articles, monkeypatch
):
    monkeypatch.setattr(index, "RUN_WORDS", 80)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        tables = SearchIndex(warehouse).rebuild(articles)
    (file,) = open_parquet_files(tables.entries)
    sorted_run = ["0"] * 10 + ["1"] * 10 + ["jobs"] * 20 + ["zinc"] * 20
    assert file.read()["word"].to_pylist() == sorted_run * 2
    counts = tables.words.select("word", "article_count", "occurrences")
    assert_rows_equal(
        counts, [("0", 20, 20), ("1", 20, 20), ("jobs", 40, 40), ("zinc", 40, 80)]
    )


def test_index_and_marts_use_zstd_compression(warehouse, articles):
    tables = SearchIndex(warehouse).rebuild(articles)
    for df in (
        tables.articles,
        tables.entries,
        warehouse.append("mart", articles).read(),
    ):
        (file,) = open_parquet_files(df)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_ids_and_timestamps_stay_dictionary_encoded_when_one_word_fills_a_page(
    spark, warehouse
):
    articles_df = spark.range(25_000, numPartitions=1).selectExpr(
        "md5(string(id)) as article_id",
        "'a plant cuts jobs' as full_text",
        "'neutral' as category",
        "'Daily Example' as source_name",
        "timestampadd(second, id, timestamp_ntz '2024-03-05 00:00:00') as published_at",
    )
    (file,) = open_parquet_files(SearchIndex(warehouse).rebuild(articles_df).entries)
    for name in ("article_id", "published_at"):
        column = file.metadata.row_group(0).column(file.schema.names.index(name))
        assert column.has_dictionary_page


def test_word_count_join_avoids_shuffle_with_large_vocabulary(
    spark, warehouse, articles
):
    words_expr = (
        f"transform(sequence(1, {joins.HOT_KEYS // 30}), at -> concat(article_id, at))"
    )
    large_vocab_df = articles.withColumn(
        "full_text", F.expr(f"array_join({words_expr}, ' ')")
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        entries = SearchIndex(warehouse).rebuild(large_vocab_df).entries_with_counts()
        assert count_shuffled_rows(entries) == 0
    assert entries.count() == 40 * (joins.HOT_KEYS // 30)


def test_build_returns_entries_clustered_by_article(spark, tmp_path):
    rows = [make_headline(i, f"zinc jobs {i}") for i in range(30)]
    entries = queries.build_search_index(
        spark, write_data_dir(tmp_path, raw_news_headlines=rows)
    )
    assert len(list(groupby(entry.article_id for entry in entries.collect()))) == 30


def test_build_matches_sql_with_many_sorted_runs_and_partial_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(index, "RUN_WORDS", 5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        entries = queries.build_search_index(spark, odd_dir)
        assert_matches_sql(entries, expected_sql.WORD_ENTRIES, odd_dir)
