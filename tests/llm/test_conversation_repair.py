"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from labor_signals.llm import hirschberg, queries
from labor_signals.llm.conversation_repair import (
    CONVERSATIONS,
    repair_conversations,
    build_repair_report,
)
from tests.llm.support import read_stored_rows, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def reference_report(rows):
    """Build the expected report with a search that stores full audits and checks roles by regex."""
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [
        (conv_id, *reference_repair(turns)) for conv_id, turns in conversations.items()
    ]


def reference_repair(turns):
    turns = sorted(turns, key=lambda row: [(value is not None, value) for value in row])
    defects = []
    for i, (_, role, text) in enumerate(turns):
        stripped = (text or "").rstrip(" \t\n\v\f\r")
        is_duplicate = any((role, text) == tuple(row[1:]) for row in turns[:i])
        truncated = "truncated" if stripped[-1:] not in tuple(".!?") else None
        defects.append(
            "blank" if not stripped else "duplicate" if is_duplicate else truncated
        )

    def best_by_last_role(paths):
        valid_paths = (path for path in paths if re.fullmatch("s?(ua)*u?", path[2]))
        return list(
            {path[2][-1:]: path for path in sorted(valid_paths, reverse=True)}.values()
        )

    def extend_paths(paths, edits):
        return [
            (
                cost + edit_cost,
                audit + edit,
                initials + (role or "?")[0],
                [*lines, f"{role}:{text}"],
            )
            for cost, audit, initials, lines in paths
            for edit, edit_cost, role, text in edits
        ]

    def with_insertions(paths):
        inserted_once = extend_paths(
            paths, insertions := [("I", 2, role, "") for role in ("user", "assistant")]
        )
        return [*paths, *inserted_once, *extend_paths(inserted_once, insertions)]

    paths = [(0, "", "", [])]
    for (_, role, text), defect in zip(turns, defects):
        paths, penalty = with_insertions(paths), defect == "truncated"
        edits = [
            ("R", 2 + penalty, new_role, text) for new_role in ("user", "assistant")
        ]
        edits = (
            [("K", penalty, role, text), *edits]
            if defect in (None, "truncated")
            else []
        )
        deletion_paths = [
            (cost + 3, audit + "D", *rest) for cost, audit, *rest in paths
        ]
        paths = best_by_last_role([*deletion_paths, *extend_paths(paths, edits)])
    complete_paths = (
        path for path in with_insertions(paths) if re.fullmatch("(s?(ua)+)?", path[2])
    )
    cost, audit, _, lines = min(complete_paths)

    turn_numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = pairwise((role or "?")[0] for _, role, _ in turns)
    num_invalid_transitions = sum(
        "".join(pair) not in ("su", "ua", "au") for pair in transitions
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return gaps, *defect_counts, num_invalid_transitions, cost, audit, digest


def make_malformed_rows(seed, conv_id, num_rows):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "agent", "User", "", None]

    def random_message():
        text = f"line {rng.randrange(2 * num_rows)}"
        return rng.choice(
            [f"{text}.", f"{text}? \n", f"{text}!", text, "é\xa0", " \t", "", None]
        )

    turn_numbers = [None, *range(-2, num_rows)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), random_message())
        for _ in range(num_rows)
    ]


def make_turns_df(spark, rows):
    return make_df(spark, CONVERSATIONS.schema, rows)


def test_short_sequences_get_lexicographically_first_min_cost_audit():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    for sequence in (
        "".join(row) for size in range(5) for row in product("suaoUAx", repeat=size)
    ):
        turns = [
            (
                i,
                roles[letter.lower()],
                "" if letter == "x" else f"{i}{'.' * letter.islower()}",
            )
            for i, letter in enumerate(sequence)
        ]
        moves = hirschberg.find_min_cost_path(
            hirschberg.build_row_steps(sequence), hirschberg.START, None
        )
        actual = sum(move.cost for move in moves), "".join(move.audit for move in moves)
        assert actual == reference_repair(turns)[5:7], sequence


def test_repairs_example_conversation(spark):
    rows = [
        (7, 0, "system", "Be brief"),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Anyone there?"),
        (7, 5, "user", "Bye!"),
    ]
    parts_df = repair_conversations(make_turns_df(spark, rows))
    assert [tuple(message) for message in parts_df.first().messages] == [
        (0, "system", "Be brief"),
        (1, "user", "Hello?"),
        (None, "assistant", ""),
        (2, "user", "Anyone there?"),
        (5, "assistant", "Bye!"),
    ]
    # KKDRKI has the same cost but loses the lexicographic tie-break.
    assert collect_sorted_rows(build_repair_report(parts_df))[0][:8] == (
        7,
        2,
        0,
        1,
        1,
        3,
        8,
        "KKDIKR",
    )


def test_malformed_conversations_match_reference(spark):
    rows = [
        row for i in range(300) for row in make_malformed_rows(i, i or None, 1 + i % 11)
    ]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).withColumn(
        "part", F.lit("mine")
    )
    assert_rows_equal(
        build_repair_report(repair_conversations(turns_df)), reference_report(rows)
    )


def test_splitting_conversations_into_parts_does_not_change_repair(spark):
    rows = [row for i in range(40) for row in make_malformed_rows(i, i, 1 + i % 17)]
    rows += (
        make_malformed_rows(1, None, 30)
        + make_malformed_rows(2, 100, 400)
        + [(101, 3, "user", "Again.")] * 50
    )
    rows += [(102, turn, "user", f"{turn} " * 400) for turn in range(3)]
    parts_df = repair_conversations(
        make_turns_df(spark, rows), part_rows=6, part_bytes=1_000
    )
    assert_rows_equal(build_repair_report(parts_df), reference_report(rows))
    sizes_df = parts_df.groupBy("conv_id").agg(
        F.count("*"), F.max(F.length(F.replace("audit", F.lit("I"))))
    )
    counts = {
        conv_id: (num_parts, max_rows)
        for conv_id, num_parts, max_rows in sizes_df.collect()
    }
    assert max(max_rows for _, max_rows in counts.values()) == 6 and counts[102] == (
        3,
        1,
    )


def test_query_matches_reference(spark, small_dir):
    rows = read_stored_rows(small_dir, "conversations", *CONVERSATIONS.types)
    assert_rows_equal(
        queries.conversation_audits(spark, small_dir), reference_report(rows)
    )


def test_empty_conversation_is_reported_only_if_listed(spark):
    parts_df = repair_conversations(make_turns_df(spark, []))
    assert build_repair_report(parts_df).count() == 0
    conv_ids_df = make_df(spark, "conv_id bigint", [(4,), (4,)])
    assert_rows_equal(
        build_repair_report(parts_df, conv_ids_df), [(4, *reference_repair([]))]
    )


def test_rejects_part_rows_below_two(spark):
    with pytest.raises(ValueError, match="two rows"):
        repair_conversations(make_turns_df(spark, []), part_rows=1)
