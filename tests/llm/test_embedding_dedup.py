import numpy as np
import pytest

from labor_signals.llm import queries
from labor_signals.llm.embedding_dedup import (
    candidate_slice_pairs,
    find_near_duplicate_vectors,
    pack_tiles,
)
from labor_signals.llm.intervals import classify_interval_pairs
from tests.llm.support import (
    connected_components,
    make_embeddings_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, write_data_dir


def brute_force_dedup(rows):
    ids = np.array([row[0] for row in rows])
    labels = np.array([row[2] for row in rows])
    unit_vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, int(n), components[vec_id], vec_id == components[vec_id])
        for vec_id, n in zip(components, adjacency.sum(axis=1))
    ]


@pytest.fixture(scope="module")
def clustered():
    """Loose clusters (one large) with cosine similarities near the threshold, plus exact duplicates."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 12))[
        np.where(np.arange(900) % 3, rng.integers(0, 30, 900), 0)
    ]
    points = (centroids + rng.normal(0, 0.17, centroids.shape)) * rng.uniform(
        0.1, 9, (900, 1)
    )
    points = np.vstack([points, points[:40], points[:10]])
    ids = rng.permutation(len(points)).tolist()
    return [(vec_id, points[i].tolist(), i % 5 // 4) for i, vec_id in enumerate(ids)]


def test_matches_brute_force_with_many_blocks(spark, clustered):
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, clustered), sample_rows=50, block_rows=40
    )
    assert_rows_equal(result_df, brute_force_dedup(clustered))


def test_query_matches_brute_force(spark, clustered, tmp_path):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in clustered]
    result_df = queries.embedding_groups(
        spark, write_data_dir(tmp_path, embeddings=records)
    )
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_rows_equal(result_df, brute_force_dedup(clustered))


def test_chained_dense_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(1)
    # Only adjacent clusters are similar enough to link, and the last two are at the threshold.
    angles = np.repeat([0.0, 0.15, 0.3, 0.5], [320, 64, 96, 48])
    clusters = np.column_stack(
        [np.cos(angles), np.sin(angles), rng.normal(0, 0.002, (528, 4))]
    )
    points = np.vstack([clusters, clusters[::9], rng.normal(size=(60, 6))])
    ids = rng.permutation(len(points)).tolist()
    rows = [(vec_id, point.tolist(), 0) for vec_id, point in zip(ids, points)]
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), block_rows=4),
        brute_force_dedup(rows),
    )


def make_block_bounds_df(spark, bounds):
    """Build bounds for blocks of ten vectors each from (low, high, centre, radius) tuples."""
    schema = (
        "kind int, block long, low array<double>, high array<double>, centre array<double>,"
        " radius double, copies long, least long"
    )
    rows = [
        (0, block, *block_bounds, 10, 10 * block)
        for block, block_bounds in enumerate(bounds)
    ]
    return spark.createDataFrame(rows, schema)


def test_prunes_distant_block_pairs(spark):
    bounds = [
        ([float(block), 0.0], [block + 0.9, 1.0], [0.0], 1.0) for block in range(40)
    ]
    pairs_df, linked_df = classify_interval_pairs(
        make_block_bounds_df(spark, bounds), 40, 0.2
    )
    assert_rows_equal(
        pairs_df, [(0, a, b) for a in range(40) for b in (a, a + 1) if b < 40]
    )
    assert linked_df.isEmpty()


def test_resolves_dense_clusters_in_same_bounding_box_without_block_pairs(spark):
    bounds = [([0.0], [0.01], [float(block // 256)], 0.05) for block in range(512)]
    pairs_df, linked_df = classify_interval_pairs(
        make_block_bounds_df(spark, bounds), 512, 0.2
    )
    assert pairs_df.isEmpty()
    result_df = linked_df.selectExpr("shift", "one.least", "one.copies", "one = other")
    assert_rows_equal(result_df, [(8, 0, 2560, True), (8, 2560, 2560, True)])


@pytest.mark.parametrize(
    ("length", "shipments"), [(8, 2), (64, 2), (256, 8), (4_096, 32)]
)
def test_blocks_are_replicated_once_per_tile_and_long_vectors_use_smaller_tiles(
    spark, length, shipments
):
    rows = [((length,), left, right) for left in range(32) for right in range(left, 32)]
    pairs_df = spark.createDataFrame(
        rows, "kind struct<length: int>, left long, right long"
    )
    tiled_df, tile_blocks_df = pack_tiles(pairs_df.coalesce(1))
    assert tiled_df.count() == len(rows)
    assert_rows_equal(
        tile_blocks_df.groupBy("block").count(),
        [(block, shipments) for block in range(32)],
    )


def test_prunes_distant_intervals_within_task():
    full_range = slice(0, 2048)
    pairs = list(
        candidate_slice_pairs(np.arange(2048.0)[:, None], full_range, full_range, 5)
    )
    assert len(pairs) == 16 + 15 and all(
        right.start <= left.stop for left, right in pairs
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    singletons = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [
        (vec_id, [1.0, 0.0], label)
        for vec_id, label in ((7, None), (8, None), (9, 2), (None, 1))
    ]
    duplicates_2d = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (4, [1.0, -0.0], 1),
        (2, [3e38, 1.0], 1),
    ]
    duplicates_3d = [(5, [1.0, 0.0, 0.0], 1), (6, [1e-40, 0.0, 0.0], 1)]
    assert_rows_equal(
        find_near_duplicate_vectors(
            with_conflicting_columns(
                make_embeddings_df(spark, singletons + duplicates_2d + duplicates_3d)
            )
        ),
        [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
        + [(vec_id, 3, 2, vec_id == 2) for vec_id, *_ in duplicates_2d]
        + [(vec_id, 1, 5, vec_id == 5) for vec_id, *_ in duplicates_3d],
    )
