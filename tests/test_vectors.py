from collections import defaultdict

import numpy as np
import pytest

from labor_signals.operators.neighbour_graph import SearchParams, build_neighbour_graph
from labor_signals.operators.neighbours import TopKSearch, exact_neighbours
from labor_signals.search import expected_sql, queries
from labor_signals.sources.tables import SUPPLIED_VECTORS, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    write_data_dir,
)


def make_vectors_df(spark, matrix, id_col="vec_id"):
    return make_df(
        spark, f"{id_col} bigint, embedding array<float>", enumerate(matrix.tolist())
    )


def cosine_similarities(left, right):
    left, right = (matrix.astype(np.float32).astype(float) for matrix in (left, right))
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def validate_and_compute_recall(hits_df, matrix, k):
    """Validate hit scores, ordering and ranks, and return recall@k against brute-force search."""
    exact_scores = cosine_similarities(matrix, matrix)
    np.fill_diagonal(exact_scores, -np.inf)
    hits_by_query = defaultdict(list)
    for hit in hits_df.orderBy("rank").collect():
        assert abs(hit.score - exact_scores[hit.query_id, hit.vec_id]) < 1e-9
        hits_by_query[hit.query_id].append(hit)
    k, true_positives = min(k, len(matrix) - 1), 0
    for query_id, query_hits in hits_by_query.items():
        sort_keys = [(-round(hit.score, 6), hit.vec_id) for hit in query_hits]
        assert sort_keys == sorted(set(sort_keys))
        assert [hit.rank for hit in query_hits] == list(range(1, len(query_hits) + 1))
        assert len(query_hits) <= k
        true_positives += sum(
            hit.score >= np.sort(exact_scores[query_id])[-k] - 1e-6
            for hit in query_hits
        )
    return true_positives / (k * len(matrix))


@pytest.mark.parametrize("block_rows", [1000, 16])
def test_broadcast_and_tiled_exact_search_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    corpus = rng.normal(size=(150, 8))
    query_vectors = rng.normal(size=(40, 8))
    corpus[50:100] = query_vectors[0] * 3
    hits_df = exact_neighbours(
        make_vectors_df(spark, query_vectors, "query_id"),
        make_vectors_df(spark, corpus),
        TopKSearch("query_id", "vec_id", 5),
        block_rows,
    )
    expected = [
        (query_id, vec_id, float(scores[vec_id]), rank)
        for query_id, scores in enumerate(cosine_similarities(query_vectors, corpus))
        for rank, vec_id in enumerate(
            np.argsort(-scores.round(6), kind="stable")[:5].tolist(), start=1
        )
    ]
    assert_rows_equal(hits_df, expected)


def test_label_search_matches_sql(spark, any_dir):
    assert_matches_sql(
        queries.vector_search(spark, any_dir),
        expected_sql.NEAREST_TO_LABEL_MEANS,
        any_dir,
    )


def test_invalid_vectors_and_zero_centroids_are_ignored(spark, tmp_path):
    ones = [1.0] * 63
    invalid_vectors = [
        None,
        [],
        ones,
        [0.0] * 64,
        *([*ones, invalid_value] for invalid_value in (None, np.nan, np.inf, -np.inf)),
    ]
    labelled_vectors = [
        (1, [*ones, 3.0]),
        (2, [*ones, 1.0]),
        (2, [-1.0] * 64),
        (None, [*ones, 0.0]),
    ]
    labelled_vectors += [(1, vector) for vector in invalid_vectors]
    rows = [
        {"vec_id": i, "label": label, "embedding": vector}
        for i, (label, vector) in enumerate(labelled_vectors)
    ]
    data_dir = write_data_dir(tmp_path, embeddings=rows)
    hits_df = queries.vector_search(spark, data_dir)
    assert collect_sorted_rows(hits_df, "query_label", "rank", "vec_id") == [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 3),
        (1, 4, 2),
    ]
    assert queries.approx_vector_search(spark, data_dir).count() == 4 * 3


def test_approximate_search_meets_recall_target(spark, small_dir):
    rows = read_table(spark, small_dir, SUPPLIED_VECTORS).orderBy("vec_id").collect()
    assert [row.vec_id for row in rows] == list(range(len(rows)))
    matrix = np.array([row.embedding for row in rows])
    assert (
        validate_and_compute_recall(
            queries.approx_vector_search(spark, small_dir), matrix, 20
        )
        >= 0.68
    )


@pytest.mark.parametrize("jitter", [0.0, 0.02])
def test_approximate_search_handles_many_duplicate_vectors(spark, jitter):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 16))
    matrix[::3] = matrix[0] + jitter * rng.normal(size=(200, 16))
    graph = build_neighbour_graph(
        make_vectors_df(spark, matrix), "vec_id", 10, SearchParams(0.9, cell_rows=25)
    )
    assert validate_and_compute_recall(graph.hits, matrix, 10) >= 0.85
    assert graph.pairs_scored <= graph.partitions * len(matrix) * 2 * 25


def test_pairs_scored_per_vector_grow_sublinearly_on_clustered_corpus(spark):
    rng = np.random.default_rng(3)
    pairs_per_vector = []
    for size in (1000, 8000):
        matrix = rng.normal(size=(size // 20, 32)).repeat(20, axis=0)
        matrix += 0.2 * rng.normal(size=matrix.shape)
        graph = build_neighbour_graph(
            make_vectors_df(spark, matrix), "vec_id", 5, SearchParams(0.65, 50)
        )
        pairs_per_vector.append(graph.pairs_scored / size)
    assert pairs_per_vector[1] < 3 * pairs_per_vector[0] < 500


@pytest.mark.parametrize("size", [2, 12, 13])
def test_approximate_search_handles_tiny_corpus(spark, size):
    matrix = np.random.default_rng(2).normal(size=(size, 4))
    hits_df = build_neighbour_graph(
        make_vectors_df(spark, matrix), "vec_id", 11, SearchParams(0.75)
    ).hits
    assert validate_and_compute_recall(hits_df, matrix, 11) >= 0.75
