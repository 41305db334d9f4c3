"""Depth-limited word-level suffix trees, in a form that tasks can shuffle and build.

Each suffix is shuffled as a *label* instead of its words: short fingerprints of its first 1, 2,
4, ... words, followed by a full 64-bit fingerprint of its words up to the depth limit. Suffixes
with a common word prefix therefore have a common label prefix, and sorting the labels gives the
leaves of a subtree from left to right.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labor_signals.llm.arrays import splitmix64_mix
from labor_signals.llm.texts import to_binary_array, flatten_to_bytes

_SYMBOL_BYTES = 2
_FINGERPRINT_BYTES = 8


def label_depths(depth: int) -> list[int]:
    """Return the prefix lengths, in words, that a label of the given depth distinguishes."""
    return [*(2**power for power in range((depth - 1).bit_length())), depth]


def label_widths(depth: int) -> list[int]:
    """Return the length in bytes of the label prefix for each of the `label_depths`."""
    offsets = [_SYMBOL_BYTES * level for level in range(len(label_depths(depth)))]
    return [*offsets[1:], offsets[-1] + _FINGERPRINT_BYTES]


def suffix_labels(word_hashes: np.ndarray, starts: np.ndarray, depth: int) -> pa.Array:
    """Build the labels of the suffixes at `starts`. Each must have at least `depth` words."""
    levels = [
        level[starts]
        for level in _prefix_doubling(word_hashes, depth, _combine_fingerprints)
    ]
    parts = [level.astype(">u8").view(np.uint8).reshape(-1, 8) for level in levels]
    labels = np.hstack([*(part[:, :_SYMBOL_BYTES] for part in parts[:-1]), parts[-1]])
    offsets = np.arange(len(starts) + 1) * labels.shape[1]
    return to_binary_array(labels.ravel(), offsets).cast(pa.binary())


def window_anchors(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor: the minimum fingerprint of its half-window word n-grams.

    Identical windows have the same anchor, and adjacent windows usually do too (winnowing;
    Schleimer et al., 2003).
    """
    ngram_size = (window_size + 1) // 2
    *_, fingerprints = _prefix_doubling(word_hashes, ngram_size, _combine_fingerprints)
    *_, anchors = _prefix_doubling(
        fingerprints, window_size - ngram_size + 1, np.minimum
    )
    return anchors.view(np.int64)


@dataclass(frozen=True)
class Subtrees:
    """The subtrees under a set of prefixes, as an enhanced suffix array (Abouelhoda et al., 2004).

    `leaves` lists the suffixes from left to right. `fork_depths` is the LCP array: the depth, in
    words, of the lowest common ancestor of each leaf and the previous one. An internal node of
    depth d or more is therefore a contiguous range of leaves with no LCP value below d inside it.
    """

    leaves: np.ndarray
    fork_depths: np.ndarray

    @classmethod
    def build(cls, labels: pa.Array, depth: int) -> "Subtrees":
        """Build the subtrees from suffix labels. Leaves with equal labels keep their order."""
        leaves = pc.array_sort_indices(labels).to_numpy()
        widths = label_widths(depth)
        sorted_labels = flatten_to_bytes(labels)[0].reshape(-1, widths[-1])[leaves]
        mismatches = sorted_labels[1:] != sorted_labels[:-1]
        lcp_bytes = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), widths[-1]
        )
        depths = np.array([0, *label_depths(depth)])
        return cls(
            leaves, np.append(0, depths[np.searchsorted(widths, lcp_bytes, "right")])
        )

    def deep_nodes(self, min_depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `leaves` ranges under the topmost internal nodes at `min_depth` or deeper."""
        starts = np.flatnonzero(self.fork_depths < min_depth)
        stops = np.append(starts[1:], len(self.leaves))
        is_internal = stops - starts > 1
        return starts[is_internal], stops[is_internal]


def _combine_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64_mix(left) + right


def _prefix_doubling(
    values: np.ndarray, length: int, combine: Callable
) -> Iterator[np.ndarray]:
    """Yield the sliding-window aggregate of `values` for each window size in `label_depths`."""
    yield values
    for prev_size, size in pairwise(label_depths(length)):
        values = combine(values[: prev_size - size], values[size - prev_size :])
        yield values
