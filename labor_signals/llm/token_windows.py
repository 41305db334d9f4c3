"""Window-based alignment of two tokenizations of the same bytes.

An *anchor* is a byte offset at which both tokenizations start a space-prefixed token. No token
crosses an anchor, so the ids between two anchors, a *window*, can be aligned independently. Most
windows are single words and the same pair of id tuples recurs often, so each one is aligned once
and cached.

An alignment is a path with one *step* per pair of overlapping tokens. The step records which token
ends first: `A_ENDS`, `B_ENDS`, or `BOTH_END`, which also ends a group.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labor_signals.llm.arrays import lengths_to_offsets
from labor_signals.llm.texts import to_binary_array, flatten_to_bytes, text_slices
from labor_signals.llm.vocabularies import Vocabulary, with_leading_space

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

ALIGNMENT_FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_ids": "binary",
    "b_ids": "binary",
    "steps": "binary",
    "groups": "string",
}

# Per-task memory limit for the cache of recurring windows.
CACHE_BYTES = 2**23

# Separators between ids on the same side, between the two sides of a group, and between groups.
_SEPARATORS = ",|;"


@dataclass(frozen=True)
class _Tokenization:
    """The concatenated tokens of a batch of texts, from one tokenizer.

    Token i spans bytes `starts[i]` to `starts[i + 1]`, and text t starts at token `first[t]`.
    """

    ids: np.ndarray
    starts: np.ndarray
    first: np.ndarray


class WindowAligner:
    """Aligns the output of two tokenizers within a task, caching the aligned windows."""

    def __init__(self, a: Vocabulary, b: Vocabulary, cache_bytes: int = CACHE_BYTES):
        self._vocabularies = (a, b)
        self._encoders = (a.open(), b.open())
        self._lengths = (a.lengths, b.lengths)
        self._marked = (a.space_marked, b.space_marked)
        # The first unused id is the sentinel that terminates both id tuples in a window key.
        self._end = max(len(a.spellings), len(b.spellings))
        self._id_type = np.dtype("<u2" if self._end < 2**16 else "<u4")
        id_strings = pa.array(np.arange(self._end)).cast(pa.string())
        self._id_texts = pa.concat_arrays(
            [
                pc.binary_join_element_wise(id_strings, "", separator)
                for separator in _SEPARATORS
            ]
        )
        self._memo = self._align_windows(pa.array([], pa.large_binary()))
        self._memo_bytes = cache_bytes

    def align(self, texts: pa.Array) -> pa.ChunkedArray:
        """Return the `ALIGNMENT_FIELDS` of each text, aligning in slices to limit peak memory."""
        encoded = [encode(texts) for encode in self._encoders]
        return pa.chunked_array(
            self._align_sides(
                *self._verified(texts[chunk], [ids[chunk] for ids in encoded])
            )
            for chunk in text_slices(texts)
        )

    def _align_sides(self, a: _Tokenization, b: _Tokenization) -> pa.StructArray:
        a_anchors, b_anchors = self._anchors(a, b)
        window_keys = self._keys(
            self._packed(a.ids, a_anchors), self._packed(b.ids, b_anchors)
        )
        aligned = self._recall(window_keys.dictionary_encode())
        window_offsets = np.searchsorted(a_anchors, a.first)

        steps, window_step_offsets = flatten_to_bytes(aligned["steps"])
        text_step_offsets = window_step_offsets[window_offsets]
        group_bytes, group_offsets = flatten_to_bytes(aligned["groups"])
        groups = to_binary_array(group_bytes, group_offsets[window_offsets]).cast(
            pa.string()
        )
        columns = [
            np.diff(a.first),
            np.diff(b.first),
            np.diff(lengths_to_offsets(steps == BOTH_END)[text_step_offsets]),
            np.diff(text_step_offsets),
            self._packed(a.ids, a.first).cast(pa.binary()),
            self._packed(b.ids, b.first).cast(pa.binary()),
            to_binary_array(steps, text_step_offsets).cast(pa.binary()),
            pc.ascii_rtrim(groups, _SEPARATORS),
        ]
        return pa.StructArray.from_arrays(columns, list(ALIGNMENT_FIELDS))

    def _verified(
        self, texts: pa.Array, encoded: list[pa.ListArray]
    ) -> list[_Tokenization]:
        """Return both tokenizations. Texts that are empty or fail a round trip get no tokens."""
        expected = with_leading_space(texts)
        is_valid = pc.greater(pc.binary_length(expected), 1)
        for vocabulary, ids in zip(self._vocabularies, encoded):
            is_valid = pc.and_(is_valid, pc.equal(vocabulary.spell(ids), expected))
        sides = []
        for lengths, ids in zip(self._lengths, encoded):
            counts = pc.if_else(is_valid, pc.list_value_length(ids), 0).to_numpy()
            valid_ids = ids.filter(is_valid).flatten().to_numpy()
            sides.append(
                _Tokenization(
                    valid_ids,
                    lengths_to_offsets(lengths[valid_ids]),
                    lengths_to_offsets(counts),
                )
            )
        return sides

    def _anchors(self, *sides: _Tokenization) -> list[np.ndarray]:
        """For each side, return the indices of tokens that start a window, then the token count."""
        candidates = [
            np.flatnonzero(flags[side.ids]) for flags, side in zip(self._marked, sides)
        ]
        byte_offsets = [side.starts[tokens] for side, tokens in zip(sides, candidates)]
        side_counts = np.zeros(sides[0].starts[-1], np.uint8)
        for starts in byte_offsets:
            side_counts[starts] += 1
        return [
            np.append(tokens[side_counts[starts] == len(sides)], len(side.ids))
            for side, tokens, starts in zip(sides, candidates, byte_offsets)
        ]

    def _packed(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data = ids.astype(self._id_type).view(np.uint8)
        return to_binary_array(data, offsets * self._id_type.itemsize)

    def _keys(self, a_tuples: pa.Array, b_tuples: pa.Array) -> pa.Array:
        sentinel = pa.scalar(
            np.array(self._end, self._id_type).tobytes(), a_tuples.type
        )
        return pc.binary_join_element_wise(
            a_tuples, b_tuples, pa.scalar(b"", sentinel.type), sentinel
        )

    def _recall(self, windows: pa.DictionaryArray) -> pa.RecordBatch:
        """Return the `steps` and `groups` of every window, aligning only the cache misses."""
        cache_indices = pc.index_in(windows.dictionary, self._memo["key"])
        rows = np.array(cache_indices.fill_null(-1))
        indices = windows.indices.to_numpy()
        is_miss = rows < 0
        computed = self._align_windows(windows.dictionary.filter(is_miss))
        rows[is_miss] = len(self._memo) + np.arange(len(computed))
        alignments = pa.concat_batches([self._memo, computed])
        recurring = computed.filter(
            np.bincount(indices, minlength=len(rows))[is_miss] > 1
        )
        if self._memo.nbytes + recurring.nbytes <= self._memo_bytes:
            self._memo = pa.concat_batches([self._memo, recurring])
        return alignments.select(["steps", "groups"]).take(rows[indices])

    def _align_windows(self, keys: pa.Array) -> pa.RecordBatch:
        """Align windows using only their keys, by merging the token end offsets of both sides."""
        ids = flatten_to_bytes(keys)[0].view(self._id_type)
        is_sentinel = ids == self._end
        is_b_side = np.logical_xor.accumulate(is_sentinel)
        a_ids = ids[~is_b_side & ~is_sentinel]
        b_ids = ids[is_b_side & ~is_sentinel]
        sizes = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
        a_offsets = lengths_to_offsets(sizes[::2])
        b_offsets = lengths_to_offsets(sizes[1::2])

        a_starts, b_starts = (
            lengths_to_offsets(lengths[side_ids])
            for lengths, side_ids in zip(self._lengths, (a_ids, b_ids))
        )
        end_flags = np.zeros(a_starts[-1] + 1, np.uint8)
        end_flags[a_starts[1:]] = A_ENDS
        end_flags[b_starts[1:]] |= B_ENDS
        boundaries = np.flatnonzero(end_flags)
        steps = to_binary_array(
            end_flags[boundaries],
            np.searchsorted(boundaries, a_starts[a_offsets], "right"),
        )

        a_ends_group = end_flags[a_starts[1:]] == BOTH_END
        b_ends_group = end_flags[b_starts[1:]] == BOTH_END
        group_bytes, offsets = flatten_to_bytes(
            self._notation(a_ids, a_ends_group, b_ids, b_ends_group)
        )
        groups = to_binary_array(group_bytes, offsets[a_offsets + b_offsets])
        return pa.record_batch({"key": keys, "steps": steps, "groups": groups})

    def _notation(
        self,
        a_ids: np.ndarray,
        a_ends_group: np.ndarray,
        b_ids: np.ndarray,
        b_ends_group: np.ndarray,
    ) -> pa.Array:
        """Format each id with its trailing separator, ordered by group and then A before B."""
        n_b_before = np.append(0, np.flatnonzero(b_ends_group) + 1)[
            lengths_to_offsets(a_ends_group)[:-1]
        ]
        n_a_before = (np.flatnonzero(a_ends_group) + 1)[
            lengths_to_offsets(b_ends_group)[:-1]
        ]
        indices = np.empty(len(a_ids) + len(b_ids), np.int64)
        indices[np.arange(len(a_ids)) + n_b_before] = a_ids + a_ends_group * self._end
        indices[np.arange(len(b_ids)) + n_a_before] = (
            b_ids + b_ends_group * 2 * self._end
        )
        return self._id_texts.take(indices)


def linked_ids(packed_ids: pa.Array, steps: np.ndarray, end_flag: int) -> np.ndarray:
    """Return one side's token id at each step of the concatenated alignments."""
    token_indices = lengths_to_offsets((steps & end_flag) != 0)
    data = flatten_to_bytes(packed_ids)[0]
    id_width = len(data) // token_indices[-1] if len(data) else 1
    return data.view(f"<u{id_width}")[token_indices[:-1]]
