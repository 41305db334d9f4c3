import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from labor_signals.llm import pieces, queries
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\r",
        "\t",
        "\x00",
        "the",
        "é",
        "語",
        "😀",
        "<s>",
        "12",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)
    ]
    texts = [None, "", "ﬁ Ａ", "x" * 20_000, random_text(1, 100_000), *fuzzed_texts]
    return [*enumerate(texts), (None, "no id"), (1, "same row"), (1, "same row")]


@pytest.mark.parametrize(
    ("table_chunks", "framed"), [(0, True), (30, False), (10**6, True)]
)
def test_encode_and_decode_match_sentencepiece(
    spark, library, odd_rows, table_chunks, framed
):
    model = pieces.PieceModel.load()
    encoded_df = pieces.encode(
        with_conflicting_columns(make_documents_df(spark, odd_rows)),
        model,
        table_chunks,
        framed,
    )
    expected_ids = library.encode(
        [text or "" for _, text in odd_rows], add_bos=framed, add_eos=framed
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", pieces.decode("ids", model), "decoded"),
        [
            (doc_id, ids, library.decode(ids), "mine")
            for (doc_id, _), ids in zip(odd_rows, expected_ids)
        ],
    )


def test_round_trip_matches_sentencepiece_on_edge_cases(spark, library, odd_rows):
    result_df = pieces.round_trip(
        with_conflicting_columns(make_documents_df(spark, odd_rows)),
        pieces.PieceModel.load(),
    )
    expected_ids = library.encode(
        [text or "" for _, text in odd_rows], add_bos=True, add_eos=True
    )
    expected = [
        (np.array(ids, "<u4").tobytes(), library.decode(ids), "mine")
        for ids in expected_ids
    ]
    assert_rows_equal(
        [(bytes(row.packed_ids), row.decoded, row.ids) for row in result_df.collect()],
        expected,
    )


def test_chunk_table_keeps_most_frequent_chunks_up_to_size_limit(spark, library):
    docs_df = make_documents_df(
        spark, [(1, "often " * 40 + "seldom " * 4 + "once"), (2, f"{'y' * 60} " * 90)]
    )
    table = pieces.build_chunk_table(docs_df, pieces.PieceModel.load(), size=1)
    assert table.to_pylist() == [
        {"chunk": "▁often".encode(), "ids": library.encode("often")}
    ]


def test_decode_skips_null_ids(spark, library):
    rows = [([None, *library.encode("so far")],), (None,), ([],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded_df = ids_df.select(pieces.decode(F.col("ids"), pieces.PieceModel.load()))
    assert_rows_equal(decoded_df, [("so far",), (None,), ("",)])


def test_load_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        pieces.PieceModel.load()


def test_query_digests_match_sentencepiece(spark, library, small_dir):
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(queries.piece_digests(spark, small_dir), expected)
