import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labor_signals.llm import queries
from labor_signals.llm.documents import DOCUMENTS
from labor_signals.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_models,
)
from labor_signals.llm.suffix_automata import Blocks, CrossParser, build_automaton_edges
from labor_signals.llm.texts import flatten_to_bytes
from labor_signals.sources.tables import read_table
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ENGLISH = (
    "the weather is fine and the children are playing in the garden with their friends "
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden im garten "
FINNISH = "sää on kaunis ja lapset leikkivät puutarhassa ystäviensä kanssa koko päivän "
RUSSIAN = "погода хорошая и дети играют в саду со своими друзьями "


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


@settings(deadline=None, database=None)
@given(
    st.text("abé", min_size=1, max_size=200),
    st.lists(
        st.text("abéz", max_size=15) | st.text("ab").map(lambda unit: unit * 40),
        min_size=1,
    ),
    st.sampled_from([1, 4, 7, 256]),
)
def test_phrase_counts_match_greedy_longest_match_parse(reference, texts, block_bytes):
    blocks = Blocks.of(*flatten_to_bytes(pa.array(texts)), block_bytes)
    phrase_counts = CrossParser.of(
        build_automaton_edges(reference.encode())
    ).count_phrases(blocks)
    expected = [
        count_greedy_phrases(text.encode(), reference.encode()) for text in texts
    ]
    assert blocks.per_text(phrase_counts).tolist() == expected


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(1, ENGLISH * 50, "en"), (2, GERMAN, "de"), (None, RUSSIAN, "ru")]
    invalid_rows = [(3, None, "xx"), (4, "123", "yy"), (5, ENGLISH, None)]
    return train_language_models(
        with_conflicting_columns(make_documents_df(spark, rows + invalid_rows))
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "42 … 😀"),
        (None, "THE FRIENDS ARE PLAYING!"),
        (4, "Die Kinder spielen", "xx"),
        (4, "Die Kinder spielen", "xx"),
        (5, "ДЕТИ В САДУ"),
        (6, ENGLISH * 3_000 + GERMAN * 30_000),
        (7, ENGLISH * 50 + GERMAN * 50 + RUSSIAN * 50),
    ]
    return with_conflicting_columns(make_documents_df(spark, rows))


def test_predictions_for_edge_case_rows(languages, odd_docs):
    assert sorted(model.lang for model in languages.read().collect()) == [
        "de",
        "en",
        "ru",
    ]
    predictions = (
        identify_languages(odd_docs, languages)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert_rows_equal(
        [(doc_id, lang, round(score, 1)) for doc_id, lang, score in predictions],
        [
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (None, "en", 1.0),
            (4, "de", 1.0),
        ]
        + [(4, "de", 1.0), (5, "ru", 1.0), (6, "de", 0.9), (7, "de", 0.3)],
    )


def test_filter_keeps_only_documents_mostly_in_a_target_language(languages, odd_docs):
    filtered_df = filter_by_language(odd_docs, languages, wanted=["en", "de"])
    assert filtered_df.columns == odd_docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "lang"),
        [(None, "en"), (4, "xx"), (4, "xx"), (6, "de")],
    )


def test_without_labels_predicts_undetermined_and_filters_nothing(spark):
    docs_df = make_documents_df(spark, [(1, ENGLISH)])
    result_df = identify_languages(docs_df, train_language_models(docs_df))
    assert_rows_equal(result_df.select("lang_pred", "score"), [("und", 0.0)])
    assert_rows_equal(
        filter_by_language(docs_df, train_language_models(docs_df)), docs_df
    )


def test_predictions_match_greedy_parse_with_many_labels(spark):
    references = {f"l{i:03}": f"{random_text(min(i, 298), 12)} " for i in range(300)}
    training_df = make_documents_df(
        spark, [(0, text, lang) for lang, text in references.items()]
    )
    texts = [
        references["l299"],
        *(f"{random_text(seed, 150)} " for seed in (5, 170, 1_000, 1_001)),
    ]

    def encoding_cost_bits(text, lang):
        reference = references[lang].encode()
        return count_greedy_phrases(text.encode(), reference) * np.log2(
            len(reference) + 256
        )

    models = train_language_models(training_df)
    docs_df = make_documents_df(spark, enumerate(texts))
    assert models.read().groupBy().sum("bytes").first()[0] > 2 * 250_000
    result_df = identify_languages(docs_df, models, group_bytes=250_000).select(
        "text", "lang_pred"
    )
    expected = [
        (text, min(references, key=lambda lang: encoding_cost_bits(text, lang)))
        for text in texts
    ]
    assert expected[0][1] == "l298"
    assert_rows_equal(result_df, expected)


def test_rejects_other_scripts_unknown_languages_and_gibberish(spark, small_dir):
    corpus_df = read_table(spark, small_dir, DOCUMENTS)
    gibberish = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz    ", k=600)
    )
    texts = [
        RUSSIAN * 5,
        "天气很好，孩子们在花园里和朋友们一起玩。" * 5,
        FINNISH * 5,
        gibberish,
    ]
    unknown_lang_df = make_documents_df(spark, enumerate(texts)).union(
        corpus_df.filter("lang = 'es'")
    )
    models = train_language_models(corpus_df.filter("lang != 'es'"))
    accepted_rows = filter_by_language(unknown_lang_df, models).collect()
    assert len(accepted_rows) <= 0.05 * unknown_lang_df.count() and not {
        row.text for row in accepted_rows
    } & set(texts)


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels = dict(read_stored_rows(small_dir, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = queries.predicted_languages(spark, small_dir).collect()
    assert (
        len(rows) == len(labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)

    table = pq.read_table(f"{small_dir}/documents.parquet")
    corrupted_labels = pa.array(
        ["zz" if doc_id in held_out_ids else lang for doc_id, lang in labels.items()]
    )
    pq.write_table(
        table.drop("lang").append_column("lang", corrupted_labels),
        tmp_path / "documents.parquet",
    )
    assert_rows_equal(
        queries.predicted_languages(spark, str(tmp_path)), map(tuple, rows)
    )
