"""Tokenization and feature extraction (shape, context and file-level) for the secret tagger."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labor_signals.llm.texts import (
    SPACE_BYTE,
    to_binary_array,
    flatten_to_bytes,
    translate,
)

# A token is either a run of bytes from these classes or any other single visible character.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"_+",
    bytes(range(128, 256)),
)
_CLASS_BITS = bytes(
    sum(1 << bit for bit, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
_IS_HEX = bytes(byte in string.hexdigits.encode() for byte in range(256))
_LENGTH_BINS = (2, 4, 6, 8, 12, 16, 20, 24, 32)
# Random strings switch between lowercase, uppercase and digits far more often than words do.
_CLASS_CHANGE_BINS = (1, 2, 3, 5, 8, 12)

# Patterns matched against the whole text to indicate the file type.
FILE_FEATURE_PATTERNS = (
    r"(?i)passw|secret|token|api.?key|credential|authoriz",
    r"[{}=]|://",
    r"-----BEGIN ",
)

_NUM_CLASS_COMBINATIONS = 2 ** (len(_BYTE_CLASSES) + 1)
_LENGTHS = len(_LENGTH_BINS) + 1
_CHANGES = len(_CLASS_CHANGE_BINS) + 1
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: token values and their start offsets in a flat byte buffer.

    Text t starts at byte `offsets[t]` and at token `first[t]`.
    """

    texts: pa.Array
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    values: pa.DictionaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize the texts without truncation."""
        data, offsets = flatten_to_bytes(texts, b" ")
        is_visible = data > SPACE_BYTE
        in_word = translate(data, _CLASS_BITS) > 0
        is_token_start = is_visible & ~(in_word & np.append(False, in_word[:-1]))
        token_offsets = np.flatnonzero(np.append(is_token_start[is_visible], True))
        values = to_binary_array(data[is_visible], token_offsets).dictionary_encode()
        starts = np.flatnonzero(is_token_start)
        return cls(
            texts, data, offsets, starts, np.searchsorted(starts, offsets), values
        )

    def words(self) -> pa.Array:
        """Return the distinct tokens with ASCII letters lowercased."""
        return pc.ascii_lower(self.values.dictionary.view(pa.large_string()))

    def char_spans(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert inclusive token ranges to (text index, start, end), with code point offsets."""
        text_idx = np.searchsorted(self.first, first_tokens, "right") - 1
        lengths = pc.binary_length(
            self.values.take(last_tokens).dictionary_decode()
        ).to_numpy()
        continuation_positions = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts, starts, ends = (
            byte_pos - np.searchsorted(continuation_positions, byte_pos)
            for byte_pos in (
                self.offsets[text_idx],
                self.starts[first_tokens],
                self.starts[last_tokens] + lengths,
            )
        )
        return text_idx, starts - text_starts, ends - text_starts

    def features(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the per-token values and the cardinality of each feature template."""
        dict_idx = self.values.indices.to_numpy()
        class_mask, length_bin, change_bin = (
            values[dict_idx] for values in self._shapes()
        )
        word_ids = (pc.index_in(self.words(), vocabulary).fill_null(-1).to_numpy() + 1)[
            dict_idx
        ]
        no_space_before = (self.data[self.starts - 1] > SPACE_BYTE).astype(np.int32)
        spacing = 2 * no_space_before + self._neighbour(no_space_before, 1)
        randomness = length_bin * _CHANGES + change_bin

        yield class_mask * _LENGTHS + length_bin, _NUM_CLASS_COMBINATIONS * _LENGTHS
        yield randomness, _LENGTHS * _CHANGES
        yield class_mask * 4 + spacing, _NUM_CLASS_COMBINATIONS * 4
        for offset in _WORD_OFFSETS:
            yield self._neighbour(word_ids, offset), len(vocabulary) + 1
        for offset in (-1, 1):
            yield self._neighbour(
                randomness, offset
            ) * 4 + spacing, _LENGTHS * _CHANGES * 4
        file_flags = np.repeat(self._file_kinds(), np.diff(self.first))
        yield file_flags * _CHANGES + change_bin, 2 ** len(
            FILE_FEATURE_PATTERNS
        ) * _CHANGES

    def _shapes(self) -> list[np.ndarray]:
        """Return the byte class bitmask, length bin and class change bin of each distinct token."""
        data, offsets = flatten_to_bytes(self.values.dictionary)
        classes = translate(data, _CLASS_BITS)
        starts = offsets[:-1]
        is_hex = np.minimum.reduceat(translate(data, _IS_HEX), starts)
        class_changed = classes != np.roll(classes, 1)
        class_changed[starts] = False
        shapes = (
            2 * np.bitwise_or.reduceat(classes, starts) + is_hex,
            np.digitize(np.diff(offsets), _LENGTH_BINS),
            np.digitize(
                np.add.reduceat(class_changed, starts, dtype=np.int32),
                _CLASS_CHANGE_BINS,
            ),
        )
        return [values.astype(np.int32) for values in shapes]

    def _neighbour(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value of the token `offset` positions away, or 0 across a text boundary."""
        shifted = np.roll(values, -offset)
        boundary_idx = (
            self.first[:, None] + np.arange(min(-offset, 0), max(-offset, 0))
        ).ravel()
        shifted[boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(shifted))]] = 0
        return shifted

    def _file_kinds(self) -> np.ndarray:
        flags = np.zeros(len(self.texts), np.int32)
        for pattern in FILE_FEATURE_PATTERNS:
            has_match = pc.match_substring_regex(self.texts, pattern).fill_null(False)
            flags = 2 * flags + has_match.to_numpy(zero_copy_only=False)
        return flags
