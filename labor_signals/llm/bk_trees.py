"""Burkhard-Keller (BK) trees over 64-bit fingerprints, built and searched level by level."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from labor_signals.llm.arrays import expand_ranges, find_run_starts

TREES_TYPE = "struct<ids: array<long>, prints: array<long>, roots: array<long>, edges: array<long>>"

# Edges are encoded as `parent * _EDGE_SPAN + distance`. The span fits any distance plus a radius.
_EDGE_SPAN = 256
# Maximum number of (probe, node) pairs expanded per batch.
_VISITS = 2**16


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BkTrees:
    """One BK-tree per bucket, with each child keyed by its Hamming distance to its parent.

    Nodes are numbered in level order, roots first. `roots` holds the sorted bucket of each root.
    `edges` holds the incoming edge of every other node and is also sorted, so a node's children
    within a distance range are contiguous.
    """

    ids: np.ndarray
    prints: np.ndarray
    roots: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, fingerprints: np.ndarray, buckets: np.ndarray
    ) -> "BkTrees":
        """Build trees from fingerprints unique per bucket, inserting those nearest its centroid first."""
        pending = np.lexsort(
            (
                ids,
                hamming(fingerprints, _compute_majority_bits(fingerprints, buckets)),
                buckets,
            )
        )
        slots = buckets[pending]
        level_nodes = []
        level_slots = []
        num_inserted = 0
        while len(pending):
            is_first = np.zeros(len(pending), bool)
            is_first[find_run_starts(slots)] = True
            level_nodes.append(pending[is_first])
            level_slots.append(slots[is_first])
            parents = (np.cumsum(is_first) - 1)[~is_first]
            pending = pending[~is_first]
            distances = hamming(
                fingerprints[pending], fingerprints[level_nodes[-1][parents]]
            )
            slots = (num_inserted + parents) * _EDGE_SPAN + distances
            order = np.argsort(slots, kind="stable")
            pending = pending[order]
            slots = slots[order]
            num_inserted = num_inserted + len(level_nodes[-1])
        order = np.concatenate(level_nodes)
        roots = level_slots[0]
        return cls(
            ids[order],
            fingerprints[order],
            roots,
            np.concatenate(level_slots)[len(roots) :],
        )

    @classmethod
    def from_arrow(cls, value: pa.StructScalar) -> "BkTrees":
        """Deserialize the trees from one value of a `TREES_TYPE` column."""
        return cls(*(value[field.name].values.to_numpy() for field in fields(cls)))

    def to_arrow(self) -> pa.StructArray:
        """Serialize the trees to a single-row `TREES_TYPE` column."""
        names = [field.name for field in fields(self)]
        arrays = [getattr(self, name) for name in names]
        list_arrays = [
            pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, names)

    def buckets(self) -> np.ndarray:
        """Return the bucket of each node."""
        ancestors = np.append(np.arange(len(self.roots)), self.edges // _EDGE_SPAN)
        while (ancestors >= len(self.roots)).any():
            ancestors = ancestors[ancestors]
        return self.roots[ancestors]

    def within(
        self,
        fingerprints: np.ndarray,
        buckets: np.ndarray,
        radius: int,
        should_stop: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, node) indices that share a bucket and are within `radius`.

        By the triangle inequality, only edges from d - radius to d + radius need to be followed
        from a node at distance d. A probe's search ends early once `should_stop` is true for it.
        """
        probes = np.flatnonzero(np.isin(buckets, self.roots))
        stack = [(probes, np.searchsorted(self.roots, buckets[probes]))]
        while stack:
            probes, nodes = stack.pop()
            if should_stop is not None:
                is_active = ~should_stop(probes)
                probes = probes[is_active]
                nodes = nodes[is_active]
            distances = hamming(fingerprints[probes], self.prints[nodes])
            yield probes[distances <= radius], nodes[distances <= radius]
            edge_keys = nodes * _EDGE_SPAN + distances
            starts = np.searchsorted(self.edges, edge_keys - radius)
            stops = np.searchsorted(self.edges, edge_keys + radius, "right")
            probes = np.repeat(probes, stops - starts)
            nodes = len(self.roots) + expand_ranges(starts, stops)
            for offset in range(0, len(nodes), _VISITS):
                stack.append(
                    (
                        probes[offset : offset + _VISITS],
                        nodes[offset : offset + _VISITS],
                    )
                )


def _compute_majority_bits(fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the centroid (bitwise majority) of each fingerprint's bucket."""
    _, bucket_indices, bucket_sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    centroids = np.zeros(len(bucket_sizes), np.int64)
    for bit in range(64):
        centroids |= (
            2 * np.bincount(bucket_indices, (fingerprints >> bit) & 1) > bucket_sizes
        ).astype(np.int64) << bit
    return centroids[bucket_indices]
