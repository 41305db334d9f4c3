"""Suffix automata (Blumer et al., 1985) and vectorized parsing of many texts against one."""

from dataclasses import dataclass

import numpy as np

from labor_signals.llm.arrays import expand_ranges, lengths_to_offsets

# Pads blocks to a fixed length. This byte must not appear in any text or reference.
_PADDING = 0
_BLOCK_BYTES = 256


def build_automaton_edges(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of `reference` and return its (state, byte, next state) rows.

    State 0 is the initial state. There are fewer than two states and three edges per input byte.
    """
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


@dataclass(frozen=True)
class Blocks:
    """Texts split into fixed-size blocks for vectorized parsing, one byte column per block."""

    columns: np.ndarray
    lengths: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, block_size: int = _BLOCK_BYTES
    ) -> "Blocks":
        """Split the texts delimited by `offsets`. `continues` flags all but each first block."""
        block_offsets = lengths_to_offsets(
            np.maximum(-(-np.diff(offsets) // block_size), 1)
        )
        starts = block_offsets[:-1] * block_size
        n_blocks = block_offsets[-1]
        padded = np.full(n_blocks * block_size, _PADDING, np.uint8)
        continues = np.ones(n_blocks, bool)
        padded[expand_ranges(starts, starts + np.diff(offsets))] = data
        continues[block_offsets[:-1]] = False
        columns = np.ascontiguousarray(padded.reshape(n_blocks, block_size).T)
        return cls(columns, (columns != _PADDING).sum(axis=0), continues)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-block values into one total per text."""
        return np.add.reduceat(values, np.flatnonzero(~self.continues))


@dataclass(frozen=True)
class CrossParser:
    """Greedily parses texts into the longest phrases found in a reference (Ziv-Merhav, 1993).

    A match ends when the automaton has no edge for the next byte. `table` then moves to a
    *phrase-start* state (`first_opening` or above), a copy of the initial state's successor for
    that byte, so counting visits to these states counts phrases. A byte that is missing from the
    reference forms its own phrase.
    """

    symbols: np.ndarray
    table: np.ndarray
    first_opening: int

    @classmethod
    def of(cls, edges: np.ndarray) -> "CrossParser":
        """Convert `build_automaton_edges` output to a dense table with a column per byte used."""
        padding, unknown = 0, 1
        alphabet = np.unique(edges[:, 1])
        symbols = np.full(256, unknown, np.uint8)
        symbols[alphabet], symbols[_PADDING] = np.arange(len(alphabet)) + 2, padding
        n_states = int(edges[:, 2].max()) + 1
        n_symbols = len(alphabet) + 2

        table = np.empty(
            (n_states + n_symbols, n_symbols), np.min_scalar_type(n_states + n_symbols)
        )
        table[:] = n_states + np.arange(n_symbols)
        table[:, padding] = 0
        inner_edges = edges[edges[:, 0] > 0]
        root_edges = edges[edges[:, 0] == 0]
        table[inner_edges[:, 0], symbols[inner_edges[:, 1]]] = inner_edges[:, 2]
        table[n_states + symbols[root_edges[:, 1]].astype(int)] = table[
            root_edges[:, 2]
        ]
        return cls(symbols, table, n_states)

    def count_phrases(self, blocks: Blocks) -> np.ndarray:
        """Count the phrases that start in each block when each text is parsed as a whole.

        A block starts in the end state of the previous block. Greedy parses converge quickly, so
        that state is predicted from only the last quarter of the previous block. The few
        mispredicted blocks are then reparsed sequentially.
        """
        columns = blocks.columns
        initial_states = np.zeros(len(blocks.lengths), self.table.dtype)
        _, predicted_states = self._run(
            columns[len(columns) * 3 // 4 :], initial_states
        )
        start_states = np.where(
            blocks.continues, np.roll(predicted_states, 1), initial_states
        )
        phrase_counts, end_states = self._run(columns, start_states)
        continues = np.append(blocks.continues, False)
        for i in np.flatnonzero(
            blocks.continues & (start_states != np.roll(end_states, 1))
        ):
            while continues[i] and start_states[i] != end_states[i - 1]:
                start_states[i] = end_states[i - 1]
                phrase_counts[i], end_states[i] = self._run_one(
                    columns[:, i], int(start_states[i])
                )
                i += 1
        return phrase_counts

    def _run(
        self, columns: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        flat_table = self.table.ravel()
        n_symbols = np.intp(self.table.shape[1])
        phrase_counts = np.zeros(len(states), np.int32)
        for row in columns:
            states = flat_table.take(states * n_symbols + self.symbols.take(row))
            phrase_counts += states >= self.first_opening
        return phrase_counts, states

    def _run_one(self, block: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self.table), 0
        for symbol in self.symbols[block].tolist():
            state = table[state, symbol]
            phrase_count += state >= self.first_opening
        return phrase_count, state
