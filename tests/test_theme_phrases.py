import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise, starmap

import pytest

from labor_signals.marts import queries
from labor_signals.marts.inputs import open_inputs
from labor_signals.marts.theme_phrases import (
    CONNECTOR_WORDS,
    THEME_PHRASES_TABLE,
    extract_theme_phrases,
)
from labor_signals.marts.themes import LISTING_SUMMARY_CONFIG, listing_sentiment
from labor_signals.operators.phrases import find_frequent_phrases
from labor_signals.storage import folders
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    make_df,
    make_headline,
    tokenize_words,
    write_data_dir,
)


def extract_ngrams(words, max_length=5):
    lengths = range(2, max_length + 1)
    return {
        " ".join(words[i : i + n]) for n in lengths for i in range(len(words) - n + 1)
    }


def shares_bigram(left, right):
    return not set(pairwise(left.split())).isdisjoint(pairwise(right.split()))


def expected_stance(articles):
    fear_count = sum(
        row.ai_causal_flag or row.category == "ai_fear" for row in articles
    )
    positive_count = sum(row.category == "ai_positive" for row in articles)
    if 2 * fear_count > len(articles):
        return "displacement"
    return "opportunity" if 2 * positive_count > len(articles) else "unrelated"


def test_themes_are_frequent_distinct_and_include_bursty_phrase(spark, any_dir):
    articles = open_inputs(spark, any_dir).classified().collect()
    monthly_counts = Counter()
    overall_counts = Counter()
    phrase_index = defaultdict(lambda: defaultdict(list))
    for article in articles:
        month = article.published_at.date().replace(day=1)
        monthly_counts[month] += 1
        for phrase in extract_ngrams(tokenize_words(article.full_text)):
            overall_counts[phrase] += 1
            phrase_index[month][phrase].append(article)
    themes = defaultdict(list)
    for month, phrase, count, stance in queries.monthly_theme_phrases(
        spark, any_dir
    ).collect():
        assert (count, stance) == (
            len(phrase_index[month][phrase]),
            expected_stance(phrase_index[month][phrase]),
        )
        themes[month].append(phrase)

    for month, articles_by_phrase in phrase_index.items():
        candidates = {
            phrase: len(rows)
            for phrase, rows in articles_by_phrase.items()
            if len(rows) >= max(2, monthly_counts[month] / 100)
            and {phrase.split()[0], phrase.split()[-1]}.isdisjoint(CONNECTOR_WORDS)
        }
        selected = themes[month]
        assert set(selected) <= set(candidates) and len(selected) <= 5
        assert not any(shares_bigram(*pair) for pair in combinations(selected, 2))
        assert len(selected) == 5 or all(
            any(shares_bigram(c, theme) for theme in selected) for c in candidates
        )
        bursty_phrases = [
            phrase
            for phrase, count in candidates.items()
            if count >= 5
            and count * len(articles)
            >= 10 * overall_counts[phrase] * monthly_counts[month]
        ]
        assert not bursty_phrases or not set(bursty_phrases).isdisjoint(selected)


def test_seeded_phrases_are_extracted_in_full(spark, tmp_path):
    seeded_phrases = {
        "Robots REPLACE the night shift": (9, "displacement"),
        "productivity boom": (6, "opportunity"),
        "the port of Hull strike": (4, "unrelated"),
    }
    texts = [
        text for text, (count, _) in seeded_phrases.items() for _ in range(count)
    ] + [""] * 80
    rows = [
        make_headline(i, f"before{i} {text}, after{i}") for i, text in enumerate(texts)
    ]
    data_dir = write_data_dir(tmp_path, raw_news_headlines=rows)
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.replace(THEME_PHRASES_TABLE, spark.range(1))
    queries.monthly_theme_phrases(spark, data_dir, warehouse)
    expected = [
        (date(2024, 3, 1), text.lower().removeprefix("the "), *count_and_stance)
        for text, count_and_stance in seeded_phrases.items()
    ]
    assert_rows_equal(warehouse.read(THEME_PHRASES_TABLE), expected)


def test_digest_uses_phrases_when_month_has_enough(spark, tmp_path):
    texts = (
        ["robots replace staff"] * 4 + ["productivity boom"] * 3 + ["port strike"] * 2
    )
    rows = [*starmap(make_headline, enumerate(texts))]
    rows += [make_headline(f"april{i}", "port strike", "2024-04-02") for i in range(2)]
    series_rows = [
        {"series_id": series_id, "observation_date": date(2024, month, 1), "value": 4.0}
        for series_id in ("UNRATE", "PAYEMS")
        for month in (3, 4)
    ]
    data_dir = write_data_dir(
        tmp_path, raw_news_headlines=rows, raw_fred_series=series_rows
    )
    digest_df = queries.monthly_phrase_digest(spark, data_dir)
    march, april = (
        row.narrative_digest for row in digest_df.orderBy("month").collect()
    )
    assert (
        "robots replace staff (displacement); productivity boom (opportunity); "
        in march
    )
    assert (
        "; port strike (neither)" in march
        and "port (neither); strike (neither)" in april
    )
    baseline_df = queries.monthly_digest(spark, data_dir)
    assert_rows_equal(
        digest_df.drop("narrative_digest"), baseline_df.drop("narrative_digest")
    )


def test_listing_phrase_counts_and_stances_match_source_articles(spark, any_dir):
    warehouse = Warehouse.scratch(spark, any_dir)
    themes = queries.monthly_listing_phrases(spark, any_dir, warehouse).collect()
    stance_counts = defaultdict(Counter)
    for article in warehouse.read("news_ipo_classified").collect():
        month = article.published_at.date().replace(day=1)
        for phrase in extract_ngrams(tokenize_words(article.full_text)):
            stance_counts[month, phrase][
                LISTING_SUMMARY_CONFIG.stances.get(article.category, "mixed")
            ] += 1
    for month, phrase, count, stance in themes:
        ((top_stance, top_count),) = stance_counts[month, phrase].most_common(1)
        assert count == stance_counts[month, phrase].total() >= 2
        assert stance == (top_stance if 2 * top_count > count else "mixed")
    themes_per_month = Counter(theme.month for theme in themes)
    assert max(themes_per_month.values(), default=0) <= LISTING_SUMMARY_CONFIG.themes
    assert set(themes_per_month) == {
        month
        for (month, phrase), counts in stance_counts.items()
        if counts.total() >= 2
        and {phrase.split()[0], phrase.split()[-1]}.isdisjoint(CONNECTOR_WORDS)
    }


def test_listing_summary_uses_phrases_when_month_has_two(spark):
    articles = [(3, "Record funding round", "valuation_hype")] * 3 + [
        (3, "listing delayed", "ipo_pessimism"),
        (3, "listing delayed", "neutral"),
        *[(4, "strong debut", "ipo_optimism")] * 2,
    ]
    rows = [
        (date(2024, month, 5), text, category, True)
        for month, text, category in articles
    ]
    schema = "published_at date, full_text string, category string, ipo_flag boolean"
    expected = [
        (
            date(2024, 3, 1),
            "record funding round (hyped); listing delayed (mixed)",
            5,
            5,
        ),
        (date(2024, 4, 1), "debut (optimistic); strong (optimistic)", 2, 2),
    ]
    assert_rows_equal(
        listing_sentiment(make_df(spark, schema, rows), phrases=True), expected
    )


def test_single_entity_does_not_dominate_themes(spark, tmp_path):
    texts = [f"Acme {topic}" for topic in ("strike", "review", "summit")] * 5 + [
        "rate rise"
    ] * 2
    data_dir = write_data_dir(
        tmp_path, raw_news_headlines=starmap(make_headline, enumerate(texts))
    )
    themes_df = extract_theme_phrases(
        open_inputs(spark, data_dir).classified(), themes=2
    )
    assert_rows_equal(themes_df.select("phrase"), [("acme review",), ("rate rise",)])


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_levelwise_mining_finds_all_frequent_phrases(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", broadcast_rows)
    rng = random.Random(0)
    texts = [(i % 3, rng.choices("aaaabbcdefg"[i % 3 :], k=i % 9)) for i in range(300)]
    group_counts = Counter(
        (group, ngram) for group, words in texts for ngram in extract_ngrams(words, 3)
    )
    overall_counts = Counter(
        ngram for _, words in texts for ngram in extract_ngrams(words, 3)
    )
    result_df = find_frequent_phrases(
        make_df(spark, "g int, words array<string>", texts), "g", 0.07, 2, 3
    )
    expected = [
        (*key, count, overall_counts[key[1]])
        for key, count in group_counts.items()
        if count >= 7
    ]
    assert_rows_equal(
        result_df.select("g", "phrase", "text_count", "overall_count"), expected
    )
