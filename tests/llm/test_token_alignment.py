import hashlib
import os
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from labor_signals.llm import queries
from labor_signals.llm.pieces import PieceModel
from labor_signals.llm.token_alignment import (
    align_tokens,
    compute_link_agreement,
    count_token_pairs,
)
from labor_signals.llm.token_windows import WindowAligner
from labor_signals.llm.vocabularies import DEFAULT_BYTE_LEVEL, Vocabulary
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   three  spaces \t tabs\n\n and ends  ",
    "it's <|endoftext|> <s> </s> <0x41> <unk>",
    "naïve 📉 рынок 市场 a\xa0 b\u2003 c\x85 d\x00",
    "the marker ▁ comes back as a space",
    "x" * 3_000,
    "the same words",
    "the same words",
]


@pytest.fixture(scope="module")
def vocabularies():
    return Vocabulary.byte_level(), Vocabulary.of_pieces(PieceModel.load())


@pytest.fixture(scope="module")
def plain():
    """Return a reference aligner that maps a text to (a_ids, b_ids, groups, links).

    It encodes the text with both tokenizer libraries and compares the tokens' byte ranges.
    """
    tokenizer_a = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_BYTE_LEVEL}"
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = PieceModel.load().processor()

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def compute_spans(ids, lengths):
        ends = list(accumulate(lengths))
        return list(zip(ids, [0, *ends], ends))

    def align(text):
        a_ids = (
            tokenizer_a.encode(f" {text}", add_special_tokens=False).ids if text else []
        )
        b_ids = tokenizer_b.encode(text or "")
        b_bytes = [piece_to_bytes(tokenizer_b.id_to_piece(token)) for token in b_ids]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return [], [], [], []
        a_spans = compute_spans(
            a_ids, (len(tokenizer_a.id_to_token(token)) for token in a_ids)
        )
        b_spans = compute_spans(b_ids, map(len, b_bytes))
        shared_boundaries = sorted(
            {end for *_, end in a_spans} & {end for *_, end in b_spans}
        )
        group_members = [([], []) for _ in shared_boundaries]
        for side, tokens in enumerate((a_spans, b_spans)):
            for token, group in zip(
                tokens, np.searchsorted(shared_boundaries, [end for *_, end in tokens])
            ):
                group_members[group][side].append(token)
        groups = [
            "|".join(",".join(str(t[0]) for t in side) for side in members)
            for members in group_members
        ]
        links = [
            (a_token[0], b_token[0])
            for a_tokens, b_tokens in group_members
            for a_token in a_tokens
            for b_token in b_tokens
            if max(a_token[1], b_token[1]) < min(a_token[2], b_token[2])
        ]
        return a_ids, b_ids, groups, links

    return align


def expected_rows(reference_align, docs):
    aligned = [(doc_id, *reference_align(text)) for doc_id, text in docs]
    link_counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *map(len, (a_ids, b_ids, groups, links)),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
            ";".join(groups),
        )
        for doc_id, a_ids, b_ids, groups, links in aligned
    ]


def test_query_matches_reference_alignment(spark, tiny_dir, plain):
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in expected_rows(
            plain, read_stored_rows(tiny_dir, "documents", "doc_id", "text")
        )
    ]
    assert_rows_equal(queries.token_alignments(spark, tiny_dir), expected)


@pytest.mark.parametrize("table_pairs", [0, 20, 10_000])
def test_edge_cases_match_reference_regardless_of_pair_table_size(
    spark, vocabularies, plain, table_pairs
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 300)),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    aligned_df = align_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), *vocabularies
    )
    scored_df = compute_link_agreement(aligned_df, table_pairs)
    columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    assert_rows_equal(scored_df.select(*columns), expected_rows(plain, rows))
    assert set(scored_df.select(CONFLICTING_COLUMNS).first()) == {"mine"}


def test_arbitrary_text_matches_reference_with_warm_cache(vocabularies, plain):
    aligner = WindowAligner(*vocabularies)
    fragments = st.sampled_from([*" \n\t\r\xa0\u3000\x1céя語7!😀", "  ", "'s", "ab"])

    @settings(max_examples=150, deadline=None)
    @given(
        st.lists(
            st.lists(fragments, max_size=12).map("".join) | st.text(max_size=8),
            min_size=1,
        )
    )
    def check_alignment(texts):
        for text, actual in zip(
            texts, aligner.align(pa.array(texts, pa.string())).to_pylist()
        ):
            a_ids, b_ids, groups, links = plain(text)
            assert np.frombuffer(actual["a_ids"], "<u2").tolist() == a_ids
            assert np.frombuffer(actual["b_ids"], "<u2").tolist() == b_ids
            assert (actual["groups"], len(actual["steps"])) == (
                ";".join(groups),
                len(links),
            )

    check_alignment()


def test_repeated_window_is_aligned_once_per_task(vocabularies, monkeypatch):
    aligner = WindowAligner(*vocabularies)
    batch_sizes = []
    align_windows = aligner._align_windows
    monkeypatch.setattr(
        aligner,
        "_align_windows",
        lambda keys: batch_sizes.append(len(keys)) or align_windows(keys),
    )
    aligner.align(pa.array(["unemployment rose " * 500 + "unemployment"]))
    aligner.align(pa.array(["rose unemployment again"]))
    assert batch_sizes == [2, 1]


def test_text_longer_than_one_slice_is_fully_aligned(spark, vocabularies, plain):
    text = random_text(2, 200_000)
    row = align_tokens(make_documents_df(spark, [(1, text)]), *vocabularies).first()
    assert row.groups == ";".join(plain(text)[2])


def test_tied_pairs_are_all_marked_best(spark, vocabularies, plain):
    *_, links = plain("рынок")
    counts_df = count_token_pairs(
        align_tokens(make_documents_df(spark, [(1, "рынок")]), *vocabularies)
    )
    assert len({b_id for _, b_id in links}) < len(set(links)) == len(links)
    assert_rows_equal(counts_df, [(*link, 1, True) for link in links])


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert (
        compute_link_agreement(
            align_tokens(make_documents_df(spark, []), *vocabularies)
        ).count()
        == 0
    )


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="each word on their own"):
        Vocabulary.byte_level(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
