import hashlib
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from labor_signals.marts import news
from labor_signals.marts.build import BuildSettings, build_marts
from labor_signals.marts.inputs import open_inputs
from labor_signals.models.embedding import hash_word_lists
from labor_signals.models.identity import ModelMismatchError
from labor_signals.models.offline import WordCountModel
from labor_signals.models.scorers import VectorScorer
from labor_signals.operators import joins
from labor_signals.operators.ranking import order_by_score, top_k_per_group
from labor_signals.search import bm25, expected_sql, queries, ranking
from labor_signals.search.index import SearchIndex
from labor_signals.sources.tables import SEARCH_REQUESTS, read_table
from labor_signals.storage import folders
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_headline,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    make_table_df,
    tokenize_words,
    write_data_dir,
)
from tests.test_scale import NO_AUTO_BROADCAST_CONF, count_shuffled_rows


@pytest.fixture(scope="module")
def indexed(spark, any_dir):
    warehouse = Warehouse.scratch(spark)
    queries.build_search_index(spark, any_dir, warehouse)
    return warehouse


def is_eligible(request, article):
    source = "forum" if article.source_name == "Hacker News" else "press"
    published_date = article.published_at.date()
    return (
        (not request.categories or article.category in request.categories)
        and (
            request.source_pick not in ("forum", "press")
            or request.source_pick == source
        )
        and (request.date_from or date.min)
        <= published_date
        <= (request.date_to or date.max)
    )


def rank_by_score(request_id, scores, decimals=6):
    top_ids = sorted(
        scores,
        key=lambda article_id: (-round(scores[article_id], decimals), article_id),
    )[:20]
    return [
        (request_id, rank, article_id, scores[article_id])
        for rank, article_id in enumerate(top_ids, start=1)
    ]


def l2_normalize(vector):
    vector = np.asarray(vector, np.float32).astype(float)
    return vector / (np.linalg.norm(vector) or 1)


def test_hashed_embeddings_are_similar_for_shared_stems_and_backward_compatible():
    plural, singular, unrelated = hash_word_lists(
        pa.array([["layoffs"], ["layoff"], ["hiring"]])
    )
    assert plural @ singular > 0.4 > 0.2 > abs(plural @ unrelated)
    assert np.flatnonzero(plural)[:6].tolist() == [17, 19, 33, 44, 46, 47]


def test_index_postings_match_sql(indexed, any_dir):
    postings = SearchIndex(indexed).read().entries_with_counts()
    assert_matches_sql(postings, expected_sql.WORD_ENTRIES, any_dir)


@pytest.mark.parametrize(
    "search", [queries.keyword_search, queries.pruned_keyword_search]
)
def test_keyword_search_matches_sql(spark, indexed, any_dir, search):
    assert_matches_sql(
        search(spark, any_dir, indexed), expected_sql.KEYWORD_HITS, any_dir
    )


def test_pruning_skips_most_common_word_postings_and_preserves_ties(
    spark, tmp_path, warehouse
):
    def make_text(i):
        return "the " + "jobs " * (i % 2) + "robot " * (i % 97 == 0) + "x " * (i % 41)

    query_texts = ["the", "the jobs", "the robot jobs"]
    data_dir = write_data_dir(
        tmp_path / "data",
        raw_news_headlines=[make_headline(i, make_text(i)) for i in range(8_000)],
        search_requests=[
            {"request_id": i, "query_text": text} for i, text in enumerate(query_texts)
        ],
    )
    articles = open_inputs(spark, data_dir).articles()
    index = SearchIndex(warehouse)
    index.add_unseen(articles.filter("article_id < '3'"), news.classify)
    index.add_unseen(articles, news.classify)
    matches = bm25.score_top_candidates(
        index.read(), read_table(spark, data_dir, SEARCH_REQUESTS), 20, 0
    )
    scored_counts = dict(matches.scored.groupBy("request_id").count().collect())
    assert (
        scored_counts[0] < 8_000 / 5
        and max(scored_counts[1], scored_counts[2]) < 12_000 / 5
    )
    hits = top_k_per_group(
        matches.scores, ["request_id"], order_by_score("article_id"), 20
    )
    expected = (
        f"SELECT request_id, article_id, score, rank FROM ({expected_sql.KEYWORD_HITS})"
    )
    assert_matches_sql(hits, expected, data_dir)


def test_keyword_search_works_without_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(ranking, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "SHARD_ROWS", 3)
    monkeypatch.setattr(bm25, "_MAX_PUSHED_WORDS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(
            queries.keyword_search(spark, odd_dir), expected_sql.KEYWORD_HITS, odd_dir
        )


def test_unneeded_postings_are_not_shuffled(spark, tmp_path, warehouse, monkeypatch):
    texts = ("the " + "robot " * (i % 40 == 0) + "x " * (i % 7) for i in range(4_000))
    rows = [make_headline(i, text) for i, text in enumerate(texts)]
    request_rows = [{"request_id": 1, "query_text": "the robot"}]
    data_dir = write_data_dir(
        tmp_path / "data", raw_news_headlines=rows, search_requests=request_rows
    )
    index = SearchIndex(warehouse).rebuild(open_inputs(spark, data_dir).classified())
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", 0)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        matches = bm25.score_top_candidates(
            index, read_table(spark, data_dir, SEARCH_REQUESTS), 20, 0
        )
        assert 0 < count_shuffled_rows(matches.scores) < 4_000 / 5
    hits = top_k_per_group(
        matches.scores, ["request_id"], order_by_score("article_id"), 20
    )
    expected = (
        f"SELECT request_id, article_id, score, rank FROM ({expected_sql.KEYWORD_HITS})"
    )
    assert_matches_sql(hits, expected, data_dir)


def test_semantic_search_matches_brute_force_and_returns_relevant_hits(
    spark, indexed, any_dir
):
    articles = SearchIndex(indexed).read().articles.collect()
    vectors = {
        article.article_id: l2_normalize(article.embedding) for article in articles
    }
    article_words = {
        article.article_id: set(tokenize_words(article.full_text))
        for article in articles
    }
    expected, top_hit_relevant = [], []
    for request in read_table(spark, any_dir, SEARCH_REQUESTS).collect():
        query_words = set(tokenize_words(request.query_text or ""))
        if query_words:
            query_vector = l2_normalize(
                hash_word_lists(pa.array([sorted(query_words)]))[0]
            )
            eligible_ids = [
                article.article_id
                for article in articles
                if is_eligible(request, article)
            ]
            hits = rank_by_score(
                request.request_id,
                {
                    doc_id: float(vectors[doc_id] @ query_vector)
                    for doc_id in eligible_ids
                },
            )
            expected += hits
            if any(query_words <= article_words[doc_id] for doc_id in eligible_ids):
                top_hit_relevant.append(bool(query_words & article_words[hits[0][2]]))
    actual = queries.semantic_search(spark, any_dir)
    assert_rows_equal(
        actual.select("request_id", "rank", "article_id", "score"), expected
    )
    assert sum(top_hit_relevant) >= 0.9 * len(top_hit_relevant)


def test_hybrid_search_uses_reciprocal_rank_fusion(spark, indexed, any_dir):
    ranks = defaultdict(lambda: defaultdict(lambda: [None, None]))
    for i, search in enumerate([queries.keyword_search, queries.semantic_search]):
        for hit in search(spark, any_dir, indexed).collect():
            ranks[hit.request_id][hit.article_id][i] = hit.rank
    expected = []
    for request_id, candidates in ranks.items():
        scores = {
            doc_id: sum(1 / (60 + rank) for rank in rank_pair if rank)
            for doc_id, rank_pair in candidates.items()
        }
        expected += [
            (*hit[:3], *candidates[hit[2]], hit[3])
            for hit in rank_by_score(request_id, scores, 9)
        ]
    assert_rows_equal(queries.hybrid_search(spark, any_dir, indexed), expected)


def test_index_supports_append_compaction_and_full_rebuild(spark, tmp_path, warehouse):
    rows = [
        make_headline(1, "old news"),
        make_headline(2, "new news"),
        make_headline(3, ""),
    ]
    data_dir = write_data_dir(tmp_path / "data", raw_news_headlines=rows)
    articles = open_inputs(spark, data_dir).articles()
    index = SearchIndex(warehouse)

    initial = index.rebuild(news.classify(articles.filter("article_id = '1'")))
    index.add_unseen(articles, news.classify)
    appended = index.read()
    compacted = index.compact()
    assert (len(appended.segments), len(compacted.segments)) == (2, 1)
    assert_matches_sql(
        appended.entries_with_counts(), expected_sql.WORD_ENTRIES, data_dir
    )
    assert_rows_equal(compacted.words, appended.words)

    rebuilt = index.rebuild(news.classify(articles.filter("article_id > '1'")))
    assert collect_sorted_rows(rebuilt.articles, "article_id", "article_length") == [
        ("2", 2),
        ("3", 0),
    ]
    assert collect_sorted_rows(rebuilt.words, "word", "article_count") == [
        ("new", 1),
        ("news", 1),
    ]
    assert collect_sorted_rows(initial.words, "word") == [("news",), ("old",)]


def md5_hash_embedding(text):
    buckets = [hashlib.md5(word.encode()).digest()[0] for word in tokenize_words(text)]
    return l2_normalize(np.bincount(buckets, minlength=256))


@pytest.fixture(scope="module")
def own_model(spark, tiny_dir):
    """Return a warehouse indexed with a supplied model, and the search hits from that run."""
    warehouse = Warehouse.scratch(spark, tiny_dir)
    return warehouse, queries.search_with_supplied_model(spark, tiny_dir, warehouse)


def test_supplied_model_embeds_articles_and_queries(spark, tiny_dir, own_model):
    warehouse, actual = own_model
    articles = {
        row.article_id: row
        for row in open_inputs(spark, tiny_dir).classified().collect()
    }
    vectors = {
        doc_id: md5_hash_embedding(row.full_text) for doc_id, row in articles.items()
    }
    keyword_hits = queries.keyword_search(spark, tiny_dir, warehouse).collect()
    expected_hybrid, expected_semantic = [], []
    for request in read_table(spark, tiny_dir, SEARCH_REQUESTS).collect():
        if tokenize_words(request.query_text or ""):
            query_vector, scores = md5_hash_embedding(request.query_text), defaultdict(
                float
            )
            eligible_ids = [
                doc_id for doc_id, row in articles.items() if is_eligible(request, row)
            ]
            hits = rank_by_score(
                request.request_id,
                {
                    doc_id: float(vectors[doc_id] @ query_vector)
                    for doc_id in eligible_ids
                },
            )
            for request_id, rank, article_id, *_ in [*hits, *keyword_hits]:
                if request_id == request.request_id:
                    scores[article_id] += 1 / (60 + rank)
            expected_hybrid += rank_by_score(request.request_id, scores, 9)
            expected_semantic += hits
    output_columns = ranking.ARTICLE_COLUMNS
    assert_rows_equal(
        actual,
        [
            (*hit, *(articles[hit[2]][name] for name in output_columns))
            for hit in expected_hybrid
        ],
    )
    scorer = VectorScorer(WordCountModel)
    assert_rows_equal(
        queries.semantic_search(spark, tiny_dir, warehouse, scorer, columns=()),
        expected_semantic,
    )


def test_model_mismatch_with_stored_embeddings_raises(spark, tiny_dir, own_model):
    warehouse = Warehouse(spark, own_model[0].root)
    SearchIndex(warehouse).compact()
    articles = open_inputs(spark, tiny_dir).classified()
    operations = (
        lambda: queries.semantic_search(spark, tiny_dir, warehouse),
        lambda: queries.hybrid_search(spark, tiny_dir, warehouse),
        lambda: build_marts(warehouse, ["news_embeddings"], BuildSettings()),
        lambda: SearchIndex(warehouse).add_unseen(articles, news.embed),
    )
    for operation in operations:
        with pytest.raises(
            ModelMismatchError, match="WordCountModel, not hashed-words"
        ):
            operation()

    class TruncatedEmbeddingModel(WordCountModel):
        def embed(self, texts):
            return super().embed(texts)[:, :64]

    wrong_dim_scorer = VectorScorer(
        TruncatedEmbeddingModel, name="labor_signals.models.offline:WordCountModel"
    )
    with pytest.raises(Exception, match="have 256 components"):
        queries.semantic_search(spark, tiny_dir, warehouse, wrong_dim_scorer)


def test_date_and_category_filters_are_pushed_down_to_vector_scan(spark, own_model):
    request_rows = [
        {"query_text": "jobs", "categories": ["policy"], "date_from": date(2025, 2, 1)}
    ]
    articles = SearchIndex(own_model[0]).read().articles
    requests = make_table_df(spark, SEARCH_REQUESTS, request_rows)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_physical_plan(
            ranking.semantic_hits(articles, requests, VectorScorer(WordCountModel))
        )
    assert (
        "GreaterThanOrEqual(published_at,2025-02-01" in plan
        and "(category,policy)" in plan
    )


def test_vector_scoring_does_not_read_text_column(spark, tiny_dir, own_model):
    scorer = VectorScorer(WordCountModel)
    hits = queries.semantic_search(spark, tiny_dir, own_model[0], scorer, columns=())
    assert "MapInArrow" in get_physical_plan(
        hits
    ) and "full_text" not in get_physical_plan(hits)
    with pytest.raises(ValueError, match="cannot return"):
        queries.keyword_search(spark, tiny_dir, own_model[0], columns=["score"])
