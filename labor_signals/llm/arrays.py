"""Index arithmetic on NumPy arrays, for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the equally long columns takes a new value."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for values in columns:
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def find_true_runs(
    flags: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs of set flags; a run ends where its owner does."""
    starts = find_run_starts(flags, owners)
    stops = np.append(starts, len(flags))[1:]
    return starts[flags[starts]], stops[flags[starts]]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each piece starts if they are laid end to end, and then where the last one stops."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers of all the half-open ranges, one range after the other."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in any of the half-open ranges, which may overlap."""
    opened = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(opened[:size]) > 0


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes add up to at most `limit` plus one item."""
    starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers: the output function of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
