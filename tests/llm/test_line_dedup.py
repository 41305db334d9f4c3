import random

import pytest

from labor_signals.llm import queries
from labor_signals.llm.line_dedup import remove_repeated_lines, find_repeated_lines
from tests.llm.support import (
    make_documents_df,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def within(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits or (left != right and max_edits == 0):
        return False
    first_diff = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if first_diff is None:
        return True
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        within(left[first_diff + a :], right[first_diff + b :], max_edits - 1)
        for a, b in edit_offsets
    )


def brute_force_duplicate_lines(rows, max_edits):
    """Return (doc_id, line number) for each line within `max_edits` edits of an earlier line."""
    seen_by_length, duplicates = {}, []
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            if split_words(line):
                lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
                if any(
                    within(line, earlier, max_edits)
                    for n in lengths
                    for earlier in seen_by_length.get(n, ())
                ):
                    duplicates.append((doc_id, line_number))
                seen_by_length.setdefault(len(line), set()).add(line)
    return duplicates


def add_typos(line: str, num_edits: int, rng: random.Random) -> str:
    """Return the line with up to `num_edits` random insertions, deletions or substitutions."""
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), len(line) // 3, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_find_repeated_lines_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    lines = [
        random_text(length, 60)[:length]
        for length in (1, 2, 3, 9, 23, 24, 25, 26, 49, 73, 160)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                add_typos(rng.choice(lines), rng.randint(0, 4), rng) for _ in range(8)
            ),
        )
        for doc_id in range(-10, 50)
    ]
    duplicates_df = find_repeated_lines(make_documents_df(spark, rows), edits).select(
        "doc_id", "number"
    )
    assert_rows_equal(duplicates_df, brute_force_duplicate_lines(rows, edits))


def test_remove_repeated_lines_handles_edge_cases(spark):
    long_text = random_text(1, 50_000)
    rows = [
        (1, "first line\n\nab swapped\nfirst line"),
        (2, "first lines\n \nba swapped\nfirst liners"),
        (3, None),
        (4, ""),
        (None, "first line"),
        (5, "own line\nfirst lime"),
        (5, "own line\nfirst lime"),
        (6, "tied here\nfirst line"),
        (6, "tied hare\nsomething else"),
        (7, long_text),
        (8, f"{long_text[:200_000]}x{long_text[200_000:]}"),
        (2**63 - 1, "first line"),
    ]
    cleaned_df = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed", "lines"),
        [
            (1, "first line\n\nab swapped", 4, 1, "mine"),
            (2, " \nba swapped", 4, 2, "mine"),
            (3, None, 0, 0, "mine"),
            (4, "", 1, 0, "mine"),
            (None, "first line", 1, 0, "mine"),
            (5, "own line", 2, 1, "mine"),
            (5, "own line", 2, 1, "mine"),
            (6, "tied here", 2, 1, "mine"),
            (6, "tied hare\nsomething else", 2, 0, "mine"),
            (7, long_text, 1, 0, "mine"),
            (8, "", 1, 1, "mine"),
            (2**63 - 1, "", 1, 1, "mine"),
        ],
    )


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    docs_df = make_documents_df(spark, [(1, "again\nagain" + "\n" * 200_000)])
    cleaned_df = remove_repeated_lines(docs_df, max_edits=0).filter(
        "text LIKE 'again%'"
    )
    assert get_physical_plan(cleaned_df).count("split(") == 1
    assert_rows_equal(cleaned_df.select("text"), [("again" + "\n" * 200_000,)])


def test_query_deduplicates_full_table_without_python_udfs(spark, tiny_dir):
    rows = read_stored_rows(tiny_dir, "documents", "doc_id", "text")
    duplicates = set(brute_force_duplicate_lines(rows, 1))
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (doc_id, n) not in duplicates
            ),
        )
        for doc_id, text in rows
    ]
    result_df = queries.deduplicated_lines(spark, tiny_dir)
    assert (
        duplicates
        and "Python" not in get_physical_plan(result_df)
        and "Arrow" not in get_physical_plan(result_df)
    )
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_rejects_unsupported_max_edits(spark):
    with pytest.raises(ValueError, match="max_edits"):
        find_repeated_lines(make_documents_df(spark, []), 4)
