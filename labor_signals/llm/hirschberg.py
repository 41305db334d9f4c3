"""Minimum-cost repair of a conversation's role sequence in linear space (Hirschberg, 1975).

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant exchanges. A four-state automaton recognises this grammar. Each row is a *step*: the
state transitions that its edits allow. Costs are propagated forward and backward to the midpoint,
the best midpoint state is selected, and both halves are solved recursively.

Ties are broken by the lexicographically smallest edit script (`audit`), so the forward pass also
ranks the scripts of its four states. They all end with an edit of the same row, so none is a prefix
of another and appending further edits preserves their order.

Consecutive steps compose into a single step, so one conversation can be split across many tasks.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)

# Costs of Keep, Reassign role, Insert and Delete, and the penalty for retaining a truncated row.
EDIT_COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
TRUNCATION_COST = 1

# A *shape* encodes each row as one letter: s (system), u (user), a (assistant) or o (other), in
# upper case if the row is truncated. Rows that must be deleted use this code instead.
INVALID_ROW_CODE = "x"


class Transition(NamedTuple):
    """A state transition. `audit` is its edit script, or that script's rank for its `source`."""

    source: int
    target: int
    cost: int
    audit: str | int


Step = Sequence[Transition]

# After the last row, insert any turns needed to complete the exchange and return to START.
_CLOSING_STEP = tuple(
    Transition(state, START, EDIT_COSTS["I"] * missing, "I" * missing)
    for state, missing in {START: 0, PROMPTED: 2, ASKED: 1, ANSWERED: 0}.items()
)


def next_speaker(state: int) -> tuple[str, int]:
    """Return the role for a row inserted or reassigned in `state`, and the resulting state."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def build_row_steps(shape: str) -> list[Step]:
    """Return one step for each row code in `shape`."""
    return list(map(cache(_build_row_step), shape))


def find_min_cost_path(
    steps: Sequence[Step], start: int, end: int | None
) -> list[Transition]:
    """Return the minimum-cost path from `start` to `end`, with one transition per step.

    If `end` is None, an extra transition is appended to close the conversation.
    """
    if end is None:
        steps, end = [*steps, _CLOSING_STEP], START
    return list(_solve(steps, start, end))


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into a single step with at most 16 transitions."""
    return [
        Transition(source, target, cost, rank)
        for source in STATES
        for target, (cost, rank) in _forward_costs(steps, source).items()
    ]


def _build_row_step(row_code: str) -> Step:
    """Build a row's transitions, allowing at most one insertion before it and none if it is deleted.

    Two insertions return to the same speaker, and 'DI' costs the same as 'ID' but sorts first.
    """
    transitions = [Transition(state, state, EDIT_COSTS["D"], "D") for state in STATES]
    if row_code == INVALID_ROW_CODE:
        return transitions
    penalty = TRUNCATION_COST * row_code.isupper()
    role_code = row_code.lower()
    if role_code == "s":
        transitions.append(Transition(START, PROMPTED, EDIT_COSTS["K"] + penalty, "K"))
    for source in STATES:
        for insertion, state in (("", source), ("I", next_speaker(source)[1])):
            role, target = next_speaker(state)
            edits = insertion + ("K" if role.startswith(role_code) else "R")
            transitions.append(
                Transition(
                    source, target, sum(map(EDIT_COSTS.get, edits)) + penalty, edits
                )
            )
    return transitions


def _solve(steps: Sequence[Step], start: int, end: int) -> Iterator[Transition]:
    if len(steps) == 1:
        yield min(
            transition
            for transition in steps[0]
            if (transition.source, transition.target) == (start, end)
        )
        return
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    forward = _forward_costs(left, start)
    backward = _backward_costs(right, end)
    candidates = [
        (cost + backward[state], rank, state)
        for state, (cost, rank) in forward.items()
        if state in backward
    ]
    *_, mid_state = min(candidates)
    yield from _solve(left, start, mid_state)
    yield from _solve(right, mid_state, end)


def _forward_costs(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """Return each reachable state's minimum cost and the rank of its smallest optimal edit script."""
    reachable = {start: (0, 0)}
    for transitions in steps:
        best = {}
        for source, target, cost, edits in transitions:
            if source in reachable:
                path_cost, rank = reachable[source]
                candidate = (path_cost + cost, rank, edits)
                if target not in best or candidate < best[target]:
                    best[target] = candidate
        ranked_states = sorted(best, key=lambda state: best[state][1:])
        reachable = {
            state: (best[state][0], rank) for rank, state in enumerate(ranked_states)
        }
    return reachable


def _backward_costs(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Return the minimum cost to `end` from each state that can reach it."""
    cost_to_end = {end: 0}
    for transitions in reversed(steps):
        best = {}
        for source, target, cost, _ in transitions:
            if target in cost_to_end:
                total = cost + cost_to_end[target]
                best[source] = min(total, best.get(source, total))
        cost_to_end = best
    return cost_to_end
