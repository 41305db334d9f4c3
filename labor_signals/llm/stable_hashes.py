"""LSH with 2-stable projections (Datar et al., 2004) and multi-probe search (Lv et al., 2007)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class StableHashes:
    """An LSH family that maps each vector to one bucket key in each of `tables` hash tables.

    A key combines `hashes` slots, each computed as floor((dot(a, v) + b) / `width`) with Gaussian a.

    For unit vectors, Euclidean distance gives the same ranking as cosine distance. With `hashes=0`,
    all vectors share one bucket and the search is exact. Projections are derived from the seed, so
    only these four fields are serialized to executors.
    """

    tables: int
    hashes: int
    width: float = 3.0
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's bucket key in `table`. Keys are distinct across tables."""
        positions, multipliers = self._positions(vectors, table)
        return np.floor(positions).astype(np.int64) @ multipliers + table

    def probes(self, vectors: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return the `num_probes` bucket keys most likely to hold each unit vector's neighbours.

        A probe perturbs some of the vector's slots by one. Its success probability decreases with
        the sum of squared distances to the slot boundaries it crosses, so probes are ranked by that
        cost. Because the cost is additive across hashes, keeping the best `num_probes` after each
        hash gives the best probes overall.
        """
        positions, multipliers = self._positions(vectors, table)
        keys = self.buckets(vectors, table)[:, None]
        costs = np.zeros((len(vectors), 1))
        for slot_offset, multiplier in zip((positions % 1).T[:, :, None], multipliers):
            keys = np.hstack([keys, keys - multiplier, keys + multiplier])
            costs = np.hstack(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2]
            )
            top_idx = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            keys = np.take_along_axis(keys, top_idx, 1)
            costs = np.take_along_axis(costs, top_idx, 1)
        return keys

    def _positions(
        self, vectors: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return projections in slot units and odd multipliers that combine slots into a key."""
        projection_rng, offset_rng, multiplier_rng = np.random.default_rng(
            [self.seed, table]
        ).spawn(3)
        projected = (
            vectors @ projection_rng.standard_normal((self.hashes, vectors.shape[1])).T
        )
        multipliers = multiplier_rng.integers(0, 2**63, self.hashes) | 1
        return projected / self.width + offset_rng.random(self.hashes), multipliers


EXACT_SEARCH = StableHashes(tables=1, hashes=0)
