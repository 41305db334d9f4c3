from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from labor_signals.llm import queries
from labor_signals.llm.documents import DOCUMENTS
from labor_signals.llm.pieces import PieceModel
from labor_signals.sources.tables import read_table
from labor_signals.storage.folders import materialize
from tests.llm.support import (
    make_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import write_data_dir


def collect_stage_results(spark, docs_df) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == list(DOCUMENTS.types.items())
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), "unused"), name
        ).read()
        results.append(docs_df.collect())
    return results


def test_stage_outputs_propagate_downstream(spark, small_dir):
    docs_df = read_table(spark, small_dir, DOCUMENTS)
    identified, line_deduped, doc_deduped, mixed, encoded = collect_stage_results(
        spark, docs_df
    )
    assert 0.95 * docs_df.count() < len(identified) <= docs_df.count()

    line_counts = Counter(
        line for row in line_deduped for line in row.text.split("\n") if line.strip()
    )
    assert set(line_counts.values()) == {1} and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert (
        0.85 * len(identified) < len(doc_deduped) <= len(line_deduped) < len(identified)
    )
    assert set(mixed) < set(doc_deduped) <= set(line_deduped) and set(
        Counter(mixed).values()
    ) == {1, 2}

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (doc_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    decode = PieceModel.load().processor().decode
    decoded_texts = [
        (row.doc_id, decode(np.frombuffer(row.packed_ids, "<u4").tolist()))
        for row in encoded
    ]
    assert sorted(decoded_texts) == sorted((row.doc_id, row.text) for row in mixed)
    assert all(row.round_trips for row in encoded)


def test_pipeline_handles_edge_cases(spark):
    long_text = random_text(0, 60_000)
    rows = [
        (1, long_text, "xx", "web"),
        (2, f"{long_text} and a tail", None, "web"),
        (3, None, "xx", "web"),
        (4, "1234", None, None),
        (None, random_text(1, 40), None, None),
        (5, random_text(2, 40), "xx", "books"),
        (5, random_text(2, 40), "xx", "books"),
        (6, random_text(2, 40) + "!", "xx", "books"),
    ]
    results = collect_stage_results(spark, make_documents_df(spark, rows))
    id_counts = [Counter(row.doc_id for row in stage_rows) for stage_rows in results]
    assert id_counts[0] == Counter([1, 2, None, 5, 5, 6])
    assert id_counts[1] == Counter([1, 2, None, 5, 5])
    assert id_counts[2] == Counter([1, None, 5])
    assert id_counts[3] == id_counts[4] == Counter([1, None, None, 5, 5])


def test_downstream_stages_handle_null_and_empty_text_independently(spark):
    rows = [(1, None), (2, ""), (None, " \n"), (3, "a b"), (3, "a b")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    line_deduped, doc_deduped, mixed, encoded = (
        Counter(row.doc_id for row in stage(spark, docs_df, "unused").collect())
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert line_deduped == encoded == Counter([1, 2, None, 3, 3])
    assert doc_deduped == Counter([1, None, 3]) and mixed[3] == 3


def test_run_leaves_session_config_unchanged(spark, empty_corpus):
    spark.conf.unset(corpus_pipeline._BATCH_SETTING)
    original_conf = spark.conf.getAll
    assert (
        corpus_pipeline.run(spark, empty_corpus).isEmpty()
        and spark.conf.getAll == original_conf
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = write_data_dir(tmp_path_factory.mktemp("empty-corpus"))
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.deduplicated_passages,
        queries.source_mixture,
        queries.simhash_groups,
        queries.token_totals,
        queries.nearest_vectors,
        queries.piece_digests,
        queries.predicted_languages,
        queries.embedding_groups,
        queries.token_alignments,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
