from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from labor_signals.llm import cube, queries
from labor_signals.llm.mixing import (
    apply_mixture,
    cyclic_weights,
    named_weights,
    plan_mixture,
    compute_source_targets,
)
from tests.llm.support import (
    make_documents_df,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def skewed_sizes(count: int) -> np.ndarray:
    return np.sort(
        np.random.default_rng(count).lognormal(4, 1, count).astype(np.int64)
    )[::-1]


@pytest.mark.parametrize(
    "sizes", [skewed_sizes(5000), np.full(700, 9), np.zeros(300, np.int64)]
)
def test_flight_phase_preserves_totals_and_leaves_few_fractional_units(sizes):
    rng = np.random.default_rng(0)
    probabilities = cube.run_flight_phase(np.full(len(sizes), 0.37), sizes, rng)
    assert len(cube.find_fractional_units(probabilities)) <= cube.LANDING_UNITS
    assert probabilities.sum() == pytest.approx(0.37 * len(sizes))
    assert probabilities @ sizes == pytest.approx(0.37 * sizes.sum())
    assert set(cube.run_landing_phase(probabilities, sizes)) == {0, 1}


def test_flight_phase_preserves_inclusion_probabilities():
    sizes = skewed_sizes(400)
    rng = np.random.default_rng(1)
    fast_means = np.mean(
        [cube.run_fast_flight(np.full(400, 0.3), sizes, rng) for _ in range(600)],
        axis=0,
    )
    subset_sizes = sizes[::20]
    greedy_means = np.mean(
        [
            cube.run_greedy_flight(np.full(20, 0.3), subset_sizes, rng)
            for _ in range(600)
        ],
        axis=0,
    )
    assert np.abs(np.append(fast_means, greedy_means) - 0.3).max() < 0.08


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    rows = [("b", 100), (None, 500), ("Z", 10), ("é", 0), ("c", 390)]
    sources_df = cyclic_weights((5, 2, 1))(
        make_df(spark, "source string, source_size bigint", rows)
    )
    assert_rows_equal(
        compute_source_targets(sources_df, 1.5, 2).select("source", "weight", "target"),
        [("Z", 5.0, 20.0), ("b", 2.0, 200.0), ("é", 5.0, 0.0)]
        + [("c", 1.0, 1280 / 3), (None, 2.0, 2560 / 3)],
    )


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(2).permutation(skewed_sizes(3000)).tolist()
    rows = [
        (doc_id, "w " * size, None, "hot" if doc_id % 10 else "cold")
        for doc_id, size in enumerate(sizes)
    ]
    weights = named_weights({"hot": 3}, default=1)
    docs_df = make_documents_df(spark, rows)
    columns = ("doc_id", "source", "size", "target", "copies")
    plan, repartitioned_plan = (
        collect_sorted_rows(plan_mixture(df, weights, 0.5, block_docs=100), *columns)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert plan == repartitioned_plan
    for source, share in (("hot", 0.375), ("cold", 0.125)):
        size, target, copies = np.array([row[2:] for row in plan if row[1] == source]).T
        assert target[0] == pytest.approx(share * sum(sizes))
        assert abs(size @ copies - target[0]) <= 10
        assert abs(copies.sum() - len(size) * target[0] / size.sum()) <= 3


def test_mixture_handles_edge_cases(spark):
    rows = [
        (1, None, None, "wordless"),
        (2, " ", None, "wordless"),
        (None, "a b c", None, None),
        (3, "twice over", None, "full"),
        (3, "twice over", None, "full"),
        (3, "twice over", None, "unwanted"),
        (4, "w " * 300_000, None, "unwanted"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    plan_df = plan_mixture(docs_df, named_weights({"unwanted": 0}, default=1))
    assert_rows_equal(
        plan_df.select("doc_id", "size", "source_size", "target", "copies"),
        [
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            (None, 3, 3, 6.0, 2),
            (3, 2, 4, 8.0, 2),
            (3, 2, 4, 8.0, 2),
            (3, 2, 300_002, 0.0, 0),
            (4, 300_000, 300_002, 0.0, 0),
        ],
    )
    mixed_df = apply_mixture(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected = [(None, None, "mine")] * 2 + [(3, "full", "mine")] * 4
    assert_rows_equal(mixed_df.select("doc_id", "source", "size"), expected)


def test_query_meets_source_targets(spark, small_dir):
    result_df = queries.source_mixture(spark, small_dir)
    rows = result_df.withColumn("legal", F.col("copies").isin(0, 1, 2)).collect()
    texts = read_stored_rows(small_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert all(row.legal and row.taken == row.copies * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += sizes[row.doc_id]
    weights, expected = dict(zip(sorted(source_sizes), cycle((5, 2, 1)))), {}
    while weights:
        size_per_weight = (1.5 * source_sizes.total() - sum(expected.values())) / sum(
            weights.values()
        )
        shares = {
            source: weight * size_per_weight for source, weight in weights.items()
        }
        capped = {
            name: 2 * source_sizes[name]
            for name in shares
            if shares[name] > 2 * source_sizes[name]
        }
        expected |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in expected
        }
    assert targets == pytest.approx(expected)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)
