from itertools import combinations

import numpy as np
import pytest
import xxhash

from labor_signals.llm import bk_trees, queries, simhash
from labor_signals.llm.bk_trees import BkTrees, hamming
from labor_signals.llm.components import UnionFind
from labor_signals.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from labor_signals.storage import folders
from labor_signals.storage.folders import materialize
from tests.llm.support import (
    connected_components,
    make_documents_df,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, each within three bits of one of six cluster centres."""
    rng = np.random.default_rng(count)
    flip_masks = np.bitwise_or.reduce(
        np.int64(1) << rng.integers(0, 64, (count, 3)), axis=1
    )
    return np.unique(rng.choice(rng.integers(-(2**63), 2**63, 6), count) ^ flip_masks)


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_trees_find_exactly_the_same_bucket_pairs_within_radius(radius):
    fingerprints = make_clustered_fingerprints(900)
    buckets = fingerprints % 3
    trees = BkTrees.from_arrow(
        BkTrees.grow(np.arange(len(fingerprints)), fingerprints, buckets).to_arrow()[0]
    )
    actual_pairs = [
        pair
        for probes, nodes in trees.within(fingerprints, buckets, radius)
        for pair in zip(probes, trees.ids[nodes])
    ]
    is_match = (hamming(fingerprints[:, None], fingerprints) <= radius) & (
        buckets[:, None] == buckets
    )
    assert sorted(actual_pairs) == list(zip(*np.nonzero(is_match)))
    assert (trees.buckets() == buckets[trees.ids]).all()


@pytest.mark.parametrize(("bucket_rows", "broadcast_rows"), [(256, 10**6), (0.001, 0)])
def test_splitting_buckets_preserves_connected_components(
    spark, monkeypatch, bucket_rows, broadcast_rows
):
    monkeypatch.setattr(folders, "BROADCAST_MAX_ROWS", broadcast_rows)
    fingerprints = make_clustered_fingerprints(200)
    fingerprints_df = make_df(
        spark, "node bigint, fingerprint bigint", enumerate(fingerprints.tolist())
    )
    edges = link_similar_fingerprints(
        materialize(fingerprints_df, "prints"), 4, 12, bucket_rows
    ).collect()
    pairs = zip(*np.nonzero(hamming(fingerprints[:, None], fingerprints) <= 4))
    expected = connected_components(range(len(fingerprints)), pairs)
    assert connected_components(range(len(fingerprints)), edges) == expected
    assert 6 < len(set(expected.values())) < 100


def test_dense_cluster_is_connected_without_comparing_all_pairs(monkeypatch):
    flipped_bits = np.random.default_rng(0).random((3000, 40)) < 0.07
    fingerprints = np.unique(flipped_bits @ (1 << np.arange(40)))
    comparison_counts = []
    trees = BkTrees.grow(
        np.arange(len(fingerprints)), fingerprints, np.zeros_like(fingerprints)
    )
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    parents = simhash._merge_components([trees], trees.ids, 4)
    union_find = UnionFind(trees.ids)
    union_find.connect(*np.nonzero(hamming(trees.prints[:, None], trees.prints) <= 4))
    assert (parents == union_find.smallest()).all() and sum(comparison_counts) < len(
        fingerprints
    ) ** 2 / 50


@pytest.fixture(scope="module")
def odd_rows():
    long_text = random_text(1, 150_000)
    return [
        (9, None),
        (3, ""),
        (4, " \n"),
        (None, "One two"),
        (5, "ONE\ttwo"),
        (5, "ONE\ttwo"),
        (6, "one  two"),
        (7, "É"),
        (8, "é"),
        (11, long_text),
        (10, f"{long_text} and more"),
    ]


def test_near_duplicate_groups_handles_edge_cases(spark, odd_rows):
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, odd_rows))
    ).collect()
    component_ids = [3, 3, 3, None, 5, 5, 5, 7, 8, 10, 10]
    assert_rows_equal(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups],
        [
            (doc_id, reference_simhash(text), component_id)
            for (doc_id, text), component_id in zip(odd_rows, component_ids)
        ],
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark, odd_rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, odd_rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "copies"),
        [(doc_id, "mine") for doc_id in (3, None, 5, 7, 8, 10)],
    )


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    }
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in pairs)
    component_ids = connected_components(fingerprints, pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(queries.simhash_groups(spark, small_dir), expected)
