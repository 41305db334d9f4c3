import random

import numpy as np
import pytest

from labor_signals.llm import deep_nodes, expected_sql, queries, substring_dedup
from labor_signals.llm.substring_dedup import (
    maximal_repeats,
    remove_repeated_passages,
    partition_by_prefix,
)
from labor_signals.llm.suffix_trees import Subtrees, suffix_labels
from labor_signals.storage import folders
from tests.llm.support import (
    make_documents_df,
    random_text,
    run_duckdb_query,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def reference_dedup(rows, window):
    """Remove word windows seen in an earlier document; return (doc_id, words, n_removed) rows."""
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        results.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_positions],
                len(removed_positions),
            )
        )
    return results


def reference_maximal_repeats(rows, window):
    """Find maximal repeats by extending each window word by word against its first occurrence."""
    words_by_doc, first_seen, repeats = (
        {doc_id: split_words(text) for doc_id, text in rows},
        {},
        [],
    )
    for doc_id, words in sorted(words_by_doc.items()):
        stop = 0
        for pos in range(len(words) - window + 1):
            source_id, source_pos = first_seen.setdefault(
                tuple(words[pos : pos + window]), (doc_id, pos)
            )
            if source_id < doc_id and pos + window > stop:
                aligned_source = dict(
                    enumerate(words_by_doc[source_id], start=pos - source_pos)
                )
                mismatches = [
                    i for i, word in enumerate(words) if aligned_source.get(i) != word
                ]
                start = max((i + 1 for i in mismatches if i < pos), default=0)
                stop = min((i for i in mismatches if i > pos), default=len(words))
                repeats = [repeat for repeat in repeats if repeat[:2] < (doc_id, start)]
                repeats.append(
                    (doc_id, start, stop, source_id, source_pos - pos + start)
                )
    return repeats


def compute_suffix_labels(symbols, depth):
    hashes = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)[list(symbols)]
    return suffix_labels(hashes, np.arange(len(hashes) - depth + 1), depth)


def test_deep_nodes_correspond_to_repeated_substrings():
    text = b"mississippi$missis"
    subtrees = Subtrees.build(compute_suffix_labels(text, 4), 4)

    def get_leaf_groups(depth):
        ranges = zip(*subtrees.deep_nodes(depth))
        return sorted(
            sorted(subtrees.leaves[start:stop].tolist()) for start, stop in ranges
        )

    assert get_leaf_groups(4) == [[0, 12], [1, 4, 13], [2, 14]]
    assert get_leaf_groups(2) == [[0, 12], [1, 4, 13], [2, 5, 14], [3, 6]]


def test_partition_by_prefix_extends_prefixes_until_groups_fit_size_limit(spark):
    symbols = [
        *random.Random(3).choices(range(4), weights=(20, 5, 1, 1), k=1500),
        *[9] * 200,
    ]
    labels = [(label,) for label in compute_suffix_labels(symbols, 16).to_pylist()]
    grouped_df, unsplittable_df = partition_by_prefix(
        spark.createDataFrame(labels, "label binary"), 16, 100
    )
    sizes = {
        bytes(prefix): size
        for prefix, size in grouped_df.groupBy("prefix").count().collect()
    }
    assert max(sizes.values()) <= 100 and len(set(map(len, sizes))) >= 4
    assert unsplittable_df.count() == 185 == len(labels) - sum(sizes.values())


@pytest.mark.parametrize(("window", "group_suffixes"), [(1, 10_000), (7, 40)])
def test_remove_repeated_passages_matches_reference(spark, window, group_suffixes):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("aabC", k=rng.randint(0, 60))))
        for doc_id in range(-5, 40)
    ]
    rows += [
        (doc_id, f"{random_text(doc_id, 5)} {'la ' * 30}{random_text(doc_id + 1, 9)}")
        for doc_id in range(40, 48)
    ]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, group_suffixes
    )
    actual = [
        (row.doc_id, split_words(row.text), row.n_removed)
        for row in cleaned_df.collect()
    ]
    assert sorted(actual) == reference_dedup(rows, window)


def test_repeat_extends_in_both_directions_and_reports_source(spark):
    passage = random_text(0, 80)
    rows = [
        (1, f"{random_text(1, 10)} {passage} end"),
        (2, f"{random_text(2, 33)} {passage} {random_text(3, 70)}"),
        (3, " ".join(split_words(passage)[:49])),
        (4, " ".join(split_words(passage)[30:])),
    ]
    repeats_df = maximal_repeats(make_documents_df(spark, rows)).drop("version")
    assert_rows_equal(repeats_df, [(2, 33, 113, 1, 10), (4, 0, 50, 1, 40)])


def test_duplicate_document_is_one_repeat_despite_earlier_substring_or_periodic_text(
    spark,
):
    text = random_text(0, 200)
    periodic_text = "la " * 20_000
    middle = " ".join(split_words(text)[70:130])
    rows = [(1, middle), (2, text), (3, text), (4, periodic_text), (5, periodic_text)]
    repeats_df = maximal_repeats(make_documents_df(spark, rows)).drop("version")
    assert_rows_equal(
        repeats_df, [(2, 70, 130, 1, 0), (3, 0, 200, 2, 0), (5, 0, 20_000, 4, 0)]
    )


@pytest.mark.parametrize(("window", "group_suffixes"), [(2, 200), (6, 10_000)])
def test_maximal_repeats_matches_reference(spark, window, group_suffixes):
    rng, texts = random.Random(window), [["a"]]
    for _ in range(60):
        excerpt = rng.choice(texts)[rng.randint(0, 9) :][:70]
        prefix, suffix = (rng.choices("aabc", k=rng.randint(0, 20)) for _ in range(2))
        texts.append(prefix + excerpt + suffix)
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(rng.sample(texts, len(texts)))
    ]
    repeats_df = maximal_repeats(make_documents_df(spark, rows), window, group_suffixes)
    assert_rows_equal(
        repeats_df.drop("version"), reference_maximal_repeats(rows, window)
    )


def test_duplicate_documents_report_repeats_without_adding_suffixes(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = folders.materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(substring_dedup, "materialize", materialize_spy)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aabc", k=120)) for _ in range(8)]
    rows = list(enumerate(rng.sample(texts * 5, 40)))
    assert_rows_equal(
        maximal_repeats(make_documents_df(spark, rows), 5).drop("version"),
        reference_maximal_repeats(rows, 5),
    )
    assert materialized["stretches"].count == len(texts)
    assert 0 < materialized["sampled-suffixes"].count < 20


def test_collects_no_adjacent_edges_from_sources_that_diverge_immediately(spark):
    multi_source_edges = [(999, 0, i, i + 1, i, 0, -i) for i in range(50)]
    source_edges = [
        (doc_id, 0, i, i + 1, -i, 0, 0) for doc_id in range(50) for i in range(1, 50)
    ]
    columns = ["doc_id", "version", *deep_nodes.Edge._fields]
    assert deep_nodes._collect_adjacent_edges(
        spark.createDataFrame(multi_source_edges + source_edges, columns)
    ).isEmpty()


def test_remove_repeated_passages_handles_edge_cases(spark):
    passage = random_text(0, 50)
    long_text = random_text(1, 400_000)
    rows = [
        (1, f"{passage} {passage}"),
        (2, f"\tKept  too\n{passage.replace(' ', ' \r\n')}  last\n"),
        (3, None),
        (4, " "),
        (None, passage),
        (5, long_text),
        (5, long_text),
        (6, f"{long_text} tail"),
        (7, passage),
        (7, passage.upper()),
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_words", "n_removed", "spans"),
        [
            (1, f"{passage} {passage}", 100, 0, "mine"),
            (2, "\tKept  too\nlast\n", 53, 50, "mine"),
            (3, None, 0, 0, "mine"),
            (4, " ", 0, 0, "mine"),
            (None, passage, 50, 0, "mine"),
            (5, long_text, 400_000, 0, "mine"),
            (5, long_text, 400_000, 0, "mine"),
            (6, "tail", 400_001, 400_000, "mine"),
            (7, "", 50, 50, "mine"),
            (7, passage.upper(), 50, 0, "mine"),
        ],
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(expected_sql.SUBSTRING_DEDUP_SQL, small_dir)
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_rows_equal(queries.deduplicated_passages(spark, small_dir), expected)
