from collections import defaultdict
from datetime import date
from functools import partial

import numpy as np
import pytest

from labor_signals.marts import news
from labor_signals.marts.inputs import open_inputs
from labor_signals.models.identity import ModelMismatchError
from labor_signals.models.offline import WordCountModel
from labor_signals.models.scorers import KEYWORD_SCORER, VectorScorer
from labor_signals.operators import neighbours
from labor_signals.operators.matrices import normalize_rows
from labor_signals.search import probing, queries
from labor_signals.search.quantizer import Quantizer, decode
from labor_signals.search.vector_index import (
    VECTOR_INDEX_TABLE,
    VectorIndex,
    VectorTables,
)
from labor_signals.sources.tables import SEARCH_REQUESTS, read_table
from labor_signals.storage.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    make_headline,
    collect_sorted_rows,
    make_table_df,
    tokenize_words,
    write_data_dir,
)
from tests.test_search import is_eligible, md5_hash_embedding, rank_by_score

SCORER = VectorScorer(WordCountModel)


@pytest.fixture(scope="module")
def searched(spark, small_dir):
    warehouse = Warehouse.scratch(spark)
    return warehouse, queries.indexed_semantic_search(spark, small_dir, warehouse)


def validate_and_compute_recall(hits_df, spark, data_dir):
    """Validate hit counts, filters, scores and ranks, and return recall against exact search."""
    articles = open_inputs(spark, data_dir).classified().collect()
    vectors = np.array(
        [md5_hash_embedding(article.full_text) for article in articles]
    ).reshape(-1, 256)
    text_by_id = {article.article_id: article.full_text for article in articles}
    hit_ids = defaultdict(list)
    expected = []
    in_top_k = []
    for hit in (rows := hits_df.collect()):
        hit_ids[hit.request_id].append(hit.article_id)
    for request in read_table(spark, data_dir, SEARCH_REQUESTS).collect():
        if tokenize_words(request.query_text or ""):
            similarities = zip(
                articles, (vectors @ md5_hash_embedding(request.query_text)).tolist()
            )
            scores = {
                row.article_id: score
                for row, score in similarities
                if is_eligible(request, row)
            }
            top_k, hit_scores = rank_by_score(0, scores), {
                hit_id: scores[hit_id] for hit_id in hit_ids[request.request_id]
            }
            assert len(hit_scores) == len(top_k)
            expected += [
                (*hit, text_by_id[hit[2]])
                for hit in rank_by_score(request.request_id, hit_scores)
            ]
            in_top_k += [score >= top_k[-1][3] - 1e-6 for score in hit_scores.values()]
    assert_rows_equal(map(tuple, rows), expected)
    return np.mean(in_top_k) if in_top_k else 1.0


def test_filtered_search_recall_is_at_least_90_percent(spark, small_dir, searched):
    assert validate_and_compute_recall(searched[1], spark, small_dir) >= 0.9


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_index_handles_empty_initial_build_and_edge_case_rows(
    spark, request, folder, monkeypatch
):
    tiled_search = partial(neighbours.exact_neighbours, block_rows=16)
    monkeypatch.setattr(probing, "exact_neighbours", tiled_search)
    data_dir = request.getfixturevalue(folder)
    hits_df = queries.indexed_semantic_search(
        spark, data_dir, first_built_on=date(2000, 1, 1)
    )
    assert validate_and_compute_recall(hits_df, spark, data_dir) >= 0.9


def test_search_probes_few_inverted_lists(spark, searched, monkeypatch):
    index = VectorIndex(searched[0]).read()
    probed_lists = set()
    read_articles = VectorTables.articles
    monkeypatch.setattr(
        VectorTables,
        "articles",
        lambda self, lists: probed_lists.update(lists) or read_articles(self, lists),
    )
    request_rows = [
        {
            "request_id": 1,
            "query_text": "Machine learning lifts productivity of engineers",
        }
    ]
    hits_df = probing.approx_semantic_hits(
        index, make_table_df(spark, SEARCH_REQUESTS, request_rows), SCORER
    )
    list_sizes = dict(collect_sorted_rows(index.lists, "list", "size"))
    assert (
        hits_df.count() == 20
        and sum(map(list_sizes.get, probed_lists)) < sum(list_sizes.values()) / 5
    )


def test_index_is_idempotent_and_rejects_model_mismatch(spark, small_dir, searched):
    warehouse = searched[0]
    articles_df = open_inputs(spark, small_dir).classified()
    index = VectorIndex(warehouse)
    assert index.add_unseen(articles_df, partial(news.embed, scorer=SCORER)) == 0
    assert warehouse.version(VECTOR_INDEX_TABLE) == 2
    assert_rows_equal(
        index.read().articles().select("article_id"), articles_df.select("article_id")
    )
    with pytest.raises(ModelMismatchError):
        index.add_unseen(articles_df, news.embed)
    with pytest.raises(ModelMismatchError):
        probing.approx_semantic_hits(
            index.read(), read_table(spark, small_dir, SEARCH_REQUESTS), KEYWORD_SCORER
        )


def test_segments_merge_without_recomputing_embeddings(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("labor_signals.storage.warehouse.MERGE_FANOUT", 2)
    rows = [make_headline(i, "same words" * (i % 3)) for i in range(9)]
    data_dir = write_data_dir(tmp_path / "data", raw_news_headlines=rows)
    embedded_df = news.embed(open_inputs(spark, data_dir).classified())
    index = VectorIndex(warehouse)
    assert [
        index.add_unseen(embedded_df.filter(f"article_id < '{n}'")) for n in (1, 9)
    ] == [1, 8]
    assert len(index.read().segments) == 1
    assert_rows_equal(index.read().articles().select(embedded_df.columns), embedded_df)


@pytest.mark.parametrize("width", [3, 30])
def test_quantized_codes_approximate_dense_vectors_of_any_dimension(width):
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(4_000, width)))
    quantizer = Quantizer.fit(vectors[:2_000], 10)
    list_ids, codes = quantizer.encode(vectors)
    assert set(list_ids) == set(range(10)) and codes.shape[1] == -(-width // 4)
    assert (normalize_rows(decode(codes, quantizer.codewords)) * vectors).sum(
        axis=1
    ).mean() > 0.93
