import re
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from labor_signals.marts import news, queries, themes
from labor_signals.marts.build import ARTICLE_MARTS, BuildSettings, build_marts
from labor_signals.marts.inputs import open_inputs
from labor_signals.sources.tables import HEADLINES
from labor_signals.storage.folders import materialize
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    make_headline,
    collect_sorted_rows,
    make_table_df,
    tokenize_words,
    write_data_dir,
)


@pytest.fixture(scope="module")
def built(spark, any_dir):
    warehouse = Warehouse.scratch(spark, any_dir)
    build_marts(warehouse)
    return warehouse


def count_sentences(text):
    return len(re.findall(r"[.!?](?:\s|$)", text))


def test_mart_row_count_exposes_lost_commit(spark, tmp_path, monkeypatch):
    def append_without_commit(warehouse, table, rows, note=None):
        if not warehouse.exists(table):
            return warehouse.replace(table, rows, note)
        return materialize(rows, "lost")

    monkeypatch.setattr(Warehouse, "append", append_without_commit)
    rows = [
        make_headline(1, "IPO", loaded="2024-06-01"),
        make_headline(2, "IPO", loaded="2025-06-01"),
    ]
    data_dir = write_data_dir(tmp_path, raw_news_headlines=rows)
    runs_df = queries.incremental_enrichment_runs(spark, data_dir)
    classified_runs_df = runs_df.filter("mart = 'news_classified'").drop("mart")
    assert collect_sorted_rows(classified_runs_df) == [(2024, 1, 1), (2025, 1, 1)]


def test_article_mart_build_is_idempotent(built):
    assert [
        inserted.count for inserted in build_marts(built, ARTICLE_MARTS).values()
    ] == [0, 0, 0]


def test_themes_come_from_monthly_vocabulary_and_have_stance(built):
    vocabulary = defaultdict(set)
    for article in built.read("news_classified").collect():
        vocabulary[article.published_at.date().replace(day=1)].update(
            tokenize_words(article.full_text)
        )
    for month, summary in collect_sorted_rows(
        built.read("monthly_sentiment_themes"), "month", "theme_summary"
    ):
        theme_terms = re.findall(
            r"(\w+) \((?:displacement|opportunity|neither)\)", summary
        )
        assert len(set(theme_terms)) == min(5, len(vocabulary[month]))
        assert set(theme_terms) <= vocabulary[month]


def test_narratives_have_three_sentences(built):
    texts = collect_sorted_rows(built.read("monthly_digest"), "narrative_digest")
    texts += collect_sorted_rows(
        built.read("monthly_integrated_digest"), "ipo_market_digest"
    )
    assert all(count_sentences(text) == 3 for (text,) in texts)


def test_themes_prefer_content_words_and_handle_month_without_words(spark, tmp_path):
    texts = ["The layoffs of 2024", "the layoffs", "The hiring spree", "the law"]
    rows = [make_headline(i, text) for i, text in enumerate(texts)] + [
        make_headline(9, "?!", "2024-04-01")
    ]
    classified_df = news.classify(
        open_inputs(spark, write_data_dir(tmp_path, raw_news_headlines=rows)).articles()
    )
    (_, march), (_, april) = collect_sorted_rows(
        themes.sentiment_themes(classified_df), "month", "theme_summary"
    )
    assert march.startswith(
        "layoffs (displacement); hiring (opportunity); law (neither); spree ("
    )
    assert april.startswith("no themes")


def test_theme_terms_are_distinctive_across_months(spark, small_dir):
    summaries = collect_sorted_rows(
        open_inputs(spark, small_dir).themes(), "theme_summary"
    )
    term_counts = Counter(
        word for (text,) in summaries for word in re.findall(r"(\w+) \(", text)
    )
    assert max(term_counts.values()) <= len(summaries) / 4


def test_whole_word_matching_excludes_ipo_substring_matches(spark, tmp_path):
    # The headline about real companies is fictional test data.
    rows = [
        make_headline(1, "New tripod"),
        make_headline(2, "SpaceX and OpenAI eye an IPO"),
    ]
    articles_df = open_inputs(
        spark, write_data_dir(tmp_path, raw_news_headlines=rows)
    ).articles()
    companies = collect_sorted_rows(
        news.listing_articles(articles_df), "target_company"
    )
    assert companies == [("OpenAI",), ("Tech Sector",)]
    assert collect_sorted_rows(
        news.listing_articles(articles_df, whole_words=True), "article_id"
    ) == [("2",)]


def test_incremental_build_reads_only_new_headlines(spark, warehouse):
    def append_headlines(*rows):
        return warehouse.append(HEADLINES.name, make_table_df(spark, HEADLINES, rows))

    def run_build(**settings):
        inserted_by_mart = build_marts(
            warehouse, ARTICLE_MARTS, BuildSettings(**settings)
        )
        return [inserted.count for inserted in inserted_by_mart.values()]

    first_load = append_headlines(
        make_headline(1, "Rain"), make_headline(2, "IPO", published="2019-06-01")
    )
    assert run_build() == [1, 1, 0]
    assert run_build(start=date(2019, 1, 1)) == [1, 1, 1]

    # Corrupt the processed files so that the build fails if it reads them again.
    for path in Path(first_load.path).glob("*.parquet"):
        path.write_bytes(b"made-up junk")
    append_headlines(
        make_headline(1, "IPO after all", loaded="2026-02-01"), make_headline(3, "IPO")
    )
    assert run_build(start=date(2019, 1, 1)) == [1, 1, 1]


@pytest.mark.parametrize("fill_missing", [True, False])
def test_digests_omit_missing_metrics_for_month_with_only_weekly_claims(
    spark, tmp_path, fill_missing
):
    claims = [
        {"series_id": "ICSA", "observation_date": date(2024, 3, 9), "value": 210.0}
    ]
    warehouse = Warehouse.scratch(
        spark, write_data_dir(tmp_path, raw_fred_series=claims)
    )
    build_marts(warehouse, settings=BuildSettings(fill_missing=fill_missing))

    assert warehouse.read("macro_monthly").isEmpty()
    (integrated_digest,) = warehouse.read("monthly_integrated_digest").collect()
    (economic_digest,) = warehouse.read("monthly_digest").collect()
    assert integrated_digest.unemployment_rate is None
    assert integrated_digest.bls_total_layoffs == (0 if fill_missing else None)
    for text in (integrated_digest.ipo_market_digest, economic_digest.narrative_digest):
        assert count_sentences(text) == 3
        assert re.findall(r"\d+", text) == ["2024"]


def test_analysis_start_date_is_configurable(spark, tiny_dir):
    warehouse = Warehouse.scratch(spark, tiny_dir)
    build_marts(warehouse, ["macro_monthly"], BuildSettings(start=date(2023, 1, 1)))
    full_df = queries.macro_monthly(spark, tiny_dir)
    assert_rows_equal(
        warehouse.read("macro_monthly"), full_df.filter("month >= '2023-01-01'")
    )
