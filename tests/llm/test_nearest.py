from itertools import product

import numpy as np
import pytest

from labor_signals.llm import nearest, queries
from labor_signals.llm.nearest import TuningConfig, exact_neighbours, nearest_neighbours
from labor_signals.llm.stable_hashes import StableHashes
from tests.llm.support import (
    make_embeddings_df,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_search(rows, query_ids, k):
    """Return the exact top-k (query_id, rank, vec_id, score) rows and all cosine scores per query."""
    ids = np.array([row[0] for row in rows])
    unit_vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    hits, scores = [], {}
    for query_id in query_ids:
        query_scores = scores[query_id] = dict(
            zip(
                ids.tolist(), (unit_vectors @ unit_vectors[ids == query_id][0]).tolist()
            )
        )
        top_k = sorted(
            set(query_scores) - {query_id},
            key=lambda vec_id: (-query_scores[vec_id], vec_id),
        )[:k]
        hits += [
            (query_id, rank, vec_id, query_scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return hits, scores


def compute_recall(hits, rows, query_ids, k=5) -> float:
    exact_hits, scores = brute_force_search(rows, query_ids, k)
    assert sorted(hit[:2] for hit in hits) == sorted(hit[:2] for hit in exact_hits)
    assert all(
        hit.score == pytest.approx(scores[hit.query_id][hit.vec_id], 1e-12)
        for hit in hits
    )
    assert sorted(hits) == sorted(
        hits, key=lambda hit: (hit.query_id, -hit.score, hit.vec_id)
    )
    retrieved_pairs = {(hit.query_id, hit.vec_id) for hit in hits}
    return np.mean(
        [(query_id, vec_id) in retrieved_pairs for query_id, _, vec_id, _ in exact_hits]
    )


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    hashes = StableHashes(tables=2, hashes=5, width=1.0)
    point = np.full((1, 16), 0.25)
    (position,), multipliers = hashes._positions(point, 1)
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (
        np.where(perturbations < 0, position % 1, 1 - position % 1) ** 2
        * np.abs(perturbations)
    ).sum(axis=1)
    expected = hashes.buckets(point, 1) + perturbations[np.argsort(costs)] @ multipliers
    assert hashes.probes(point, 1, 40)[0].tolist() == expected[:40].tolist()


def test_recall_holds_on_unsampled_queries_with_and_without_routing(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))[
        np.where(np.arange(1500) % 3, np.arange(1500) % 40, 0)
    ]
    points = centres + rng.normal(0, 0.5, centres.shape)
    rows = [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
    vectors_df = make_embeddings_df(spark, rows)
    tuning = TuningConfig(tables=4, sample_queries=60, shard_rows=200)

    def search(routed: bool) -> list:
        monkeypatch.setattr(nearest, "routing_pays", lambda *sizes: routed)
        return nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 400"), 5, tuning
        ).collect()

    hits = search(routed=True)
    assert 0.9 <= compute_recall(hits, rows, range(400)) < 1
    assert sorted(search(routed=False)) == sorted(hits)


def test_unreachable_recall_target_adds_tables_and_still_prunes(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(200, 32)), 10, axis=0) + rng.normal(
        0, 0.2, (2_000, 32)
    )
    vectors_df = make_embeddings_df(
        spark, [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
    )
    prepared = nearest._prepare_inputs(vectors_df, vectors_df, 5)
    constrained_hashes, _ = nearest.fit_hashes(
        *prepared, 5, TuningConfig(recall=0.99, tables=1, max_probes=1)
    )
    assert constrained_hashes.tables > 1 and constrained_hashes.hashes > 0

    hashes, probes = nearest.fit_hashes(*prepared, 5, TuningConfig())
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert (
        np.mean(
            nearest._required_probes(
                hashes, unit_vectors, rng.permutation(unit_vectors), probes
            )
            <= probes
        )
        < 0.4
    )


@pytest.mark.parametrize(("cluster_rows", "most"), [(1, 0.55), (20, 0.03)])
def test_fitted_index_reranks_bounded_fraction_of_vectors(spark, cluster_rows, most):
    rng = np.random.default_rng(1)
    centres = np.repeat(
        rng.normal(size=(6_000 // cluster_rows, 64)), cluster_rows, axis=0
    )
    points = centres + rng.normal(0, 0.4, centres.shape)
    rows = [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
    vectors_df = make_embeddings_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    tuning = TuningConfig(sample_queries=100)
    hashes, probes = nearest.fit_hashes(
        *nearest._prepare_inputs(vectors_df, queries_df, 5), 5, tuning
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    pairs = np.repeat(unit_vectors[::60], 60, axis=0), rng.permutation(unit_vectors)
    assert np.mean(nearest._required_probes(hashes, *pairs, probes) <= probes) < most
    hits = nearest_neighbours(vectors_df, queries_df, 5, tuning).collect()
    assert compute_recall(hits, rows, range(0, 6_000, 20)) >= 0.9


def test_routes_rows_only_when_both_sides_span_many_shards():
    index_params = {"tables": 12, "probes": 32, "shard_rows": 32_768}
    assert not nearest.routing_pays(10**6, 20_000, **index_params)
    assert not nearest.routing_pays(10**9, 20_000, **index_params)
    assert nearest.routing_pays(10**9, 20_000_000, **index_params)


@pytest.mark.parametrize("shard_rows", [2, 100])
def test_id_with_multiple_vectors_is_ranked_once(spark, shard_rows):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [24.0, 7.0], 0),
        (2, [12.0, 5.0], 0),
        (2, [4.0, 3.0], 0),
    ]
    vectors_df = make_embeddings_df(
        spark, rows + [(3, [3.0, 4.0], 0), (4, [0.0, 1.0], 0)]
    )
    tuning = TuningConfig(shard_rows=shard_rows)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 2, tuning
    )
    assert_rows_equal(neighbours_df, [(1, 1, 2, 0.96), (1, 2, 3, 0.6)])


@pytest.mark.parametrize("search", [nearest_neighbours, exact_neighbours])
def test_search_handles_edge_cases(spark, search):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(20 + i, vector, None) for i, vector in enumerate(invalid_vectors)]
    rows += [(vec_id, [1.0, 0.0], None) for vec_id in (None, 5, 4, 3, 2, 1, 1)]
    rows += [
        (6, [3.0, 4.0], 1),
        (7, [1.0, 2.0, 2.0], 1),
        (8, [-1.0, 0.0, 0.0], 1),
        (9, [1.0], 1),
    ]
    vectors_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    assert_rows_equal(
        search(vectors_df, vectors_df.filter("vec_id NOT BETWEEN 2 AND 4"), 2),
        [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (5, 1, 1, 1.0), (5, 2, 2, 1.0), (6, 1, 1, 0.6)]
        + [(6, 2, 2, 0.6), (7, 1, 8, -1 / 3), (8, 1, 7, -1 / 3)],
    )


def test_query_meets_recall_target(spark, data_root):
    rows = read_stored_rows(f"{data_root}/sf0.1", "embeddings", "vec_id", "embedding")
    result_df = queries.nearest_vectors(spark, f"{data_root}/sf0.1")
    assert result_df.dtypes[:3] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
    ]
    assert (
        compute_recall(
            result_df.collect(),
            rows,
            [vec_id for vec_id, _ in rows if vec_id % 50 == 0],
        )
        >= 0.9
    )
