from collections import Counter

import pytest
from pyspark.sql import functions as F

from labor_signals.llm import expected_sql, queries, token_counts
from labor_signals.llm.pieces import PieceModel
from labor_signals.llm.token_counts import WORD_TOKENIZER, Tokenizer, TokenLedger
from tests.llm.support import (
    make_documents_df,
    run_duckdb_query,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, settings

CHAR_TOKENIZER = Tokenizer(
    "chars-1", lambda text: F.coalesce(F.length(text), F.lit(0)).cast("long")
)
INITIAL_DOCS = [
    (1, "a b c", "en", "web"),
    (2, "d e", "en", "web"),
    (3, "f", "fr", "books"),
]


@pytest.fixture
def ledger(spark, warehouse):
    ledger = TokenLedger(warehouse)
    assert ledger.commit("first", make_documents_df(spark, INITIAL_DOCS))
    return ledger


def test_incremental_totals_match_full_recount_and_replays_are_idempotent(
    spark, ledger
):
    upserts = make_documents_df(
        spark, [(2, "d e f g", "de", "web"), (4, "h", "en", "web")]
    )
    deletes = make_documents_df(spark, [(3,), (3,), (4,), (99,)])
    expected = [("web", "en", "words-1", 2, 4), ("web", "de", "words-1", 1, 4)]
    assert ledger.commit("second", upserts, deletes)
    assert not ledger.commit("first", make_documents_df(spark, INITIAL_DOCS))
    assert_rows_equal(ledger.totals(), expected)

    ledger.compact()
    assert not ledger.commit("second", upserts, deletes)
    assert ledger.commit("same content again", upserts, deletes)
    assert_rows_equal(ledger.totals(), expected)
    assert_rows_equal(
        ledger.counts().select("doc_id", "n_tokens"), [(1, 3), (2, 4), (4, 1)]
    )


def test_old_tokenizer_counts_are_retained_until_document_changes(spark, ledger):
    char_ledger = TokenLedger(ledger.warehouse, [CHAR_TOKENIZER])
    char_ledger.commit(
        "recount",
        make_documents_df(spark, [INITIAL_DOCS[0], (2, "revised", "en", "web")]),
    )
    assert_rows_equal(
        char_ledger.totals().drop("lang"),
        [
            ("web", "words-1", 1, 3),
            ("books", "words-1", 1, 1),
            ("web", "chars-1", 2, 12),
        ],
    )


def test_failed_commit_leaves_no_partial_state(spark, ledger, monkeypatch):
    write_folder = token_counts.write_folder

    def fail_on_totals(df, path):
        if path.endswith("totals"):
            raise OSError("stopped")
        return write_folder(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(token_counts, "write_folder", fail_on_totals)
        ledger.commit("second", deletes=make_documents_df(spark, [(1,)]))
    assert ledger.commit("second", deletes=make_documents_df(spark, [(1,)]))
    assert_rows_equal(
        ledger.totals().select("source", "n_tokens"), [("web", 2), ("books", 1)]
    )


def test_small_batch_scans_few_rows_and_compaction_preserves_batch_ids(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("labor_signals.storage.warehouse.MERGE_FANOUT", 2)
    columns = ("id as doc_id", "'a b' as text", "'en' as lang", "'web' as source")
    docs = spark.range(0, 400_000, 1, 2).selectExpr(*columns)
    ledger = TokenLedger(warehouse)
    ledger.commit("all", docs)
    ledger.commit("fewer", deletes=docs.filter("doc_id < 10"))
    assert len(warehouse.folders(ledger.table)) == 1 and ledger.batches() == [
        "all",
        "fewer",
    ]
    assert_rows_equal(ledger.totals(), [("web", "en", "words-1", 399_990, 799_980)])

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        retractions = ledger._retractions(
            ledger._count(docs.filter("doc_id between 5 and 50")), None
        )
        assert len(retractions.collect()) == 41
    scans = retractions._jdf.queryExecution().executedPlan().collectLeaves()
    assert 0 < scans.head().metrics().apply("numOutputRows").value() <= 40_000


def test_id_range_filter_skips_parquet_pages_between_sparse_ids(spark, tmp_path):
    path = str(tmp_path / "entries")
    num_rows = 2_000_000
    spark.range(num_rows, numPartitions=2).toDF("doc_id").write.parquet(path)
    id_rows = [(0,), (700_001,), (1_300_000,), (num_rows - 1,)]
    range_filter = token_counts.build_id_range_filter(
        make_documents_df(spark, id_rows).select("doc_id"), "doc_id"
    )
    filtered_df = spark.read.parquet(path).filter(range_filter)
    assert sorted(filtered_df.collect()) == id_rows
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < num_rows / 20


@pytest.mark.parametrize(
    "ids",
    [[], [None], [-(2**63), -1, 0, None, 2**63 - 1], [i**3 for i in range(-400, 400)]],
)
def test_id_range_filter_matches_every_id_in_batch(spark, ids):
    batch = make_documents_df(spark, [(doc_id,) for doc_id in ids]).select("doc_id")
    assert batch.filter(
        token_counts.build_id_range_filter(batch, "doc_id")
    ).count() == len(ids)


def test_ledger_handles_edge_case_rows(spark, warehouse):
    ledger = TokenLedger(warehouse)
    assert ledger.totals().isEmpty() and ledger.commit("nothing")
    rows = [
        (None, "x y"),
        (1, None),
        (2, ""),
        (3, "w " * 300_000),
        (4, "twice"),
        (4, "twice"),
    ]
    ledger.commit("odd", with_conflicting_columns(make_documents_df(spark, rows)))
    assert_rows_equal(ledger.totals(), [(None, None, "words-1", 6, 300_004)])
    ledger.commit("fewer", deletes=make_documents_df(spark, [(None,), (4,)]))
    assert_rows_equal(ledger.totals(), [(None, None, "words-1", 3, 300_000)])


def test_token_totals_match_sql_word_counts_and_library_subword_counts(
    spark, small_dir
):
    totals = queries.token_totals(spark, small_dir)
    model = PieceModel.load()
    word_totals = totals.filter(F.col("tokenizer") == WORD_TOKENIZER.version).drop(
        "tokenizer"
    )
    assert_rows_equal(
        word_totals, run_duckdb_query(expected_sql.WORD_TOTALS_SQL, small_dir)
    )
    processor, expected = model.processor(), Counter()
    for source, lang, text in read_stored_rows(
        small_dir, "documents", "source", "lang", "text"
    ):
        expected[source, lang] += len(processor.encode(text))
    subword_totals = totals.filter(F.col("tokenizer") == model.version)
    assert {
        (row.source, row.lang): row.n_tokens for row in subword_totals.collect()
    } == expected
