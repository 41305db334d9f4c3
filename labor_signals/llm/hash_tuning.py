"""Jointly tune an LSH index's bucket width, hashes, tables and probes (Dong et al., 2008).

Gaussian projections are isotropic, so the probability that a query's probes hit a vector depends
only on their distance in bucket widths. Distances to true neighbours therefore predict the recall
of each configuration, and distances to random vectors predict its candidate count, without building
an index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from labor_signals.llm.stable_hashes import StableHashes

BUCKET_WIDTHS = (0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0)
MAX_HASHES = 24
# Cost of storing or looking up a key, relative to reranking one candidate.
KEY_COST = 0.1

_SCALED_DISTANCES = np.geomspace(1e-3, 2 / min(BUCKET_WIDTHS), 160)
_SIMULATED_QUERIES = 48
_QUANTILES = (np.arange(100) + 0.5) / 100


@dataclass(frozen=True)
class Workload:
    """Vector and query counts for a search, with sampled distances from queries to unit vectors."""

    vectors: int
    queries: int
    to_neighbours: np.ndarray
    to_others: np.ndarray


def select_hash_params(
    workload: Workload,
    target_recall: float,
    max_tables: int,
    max_probes: int,
    seed: int,
) -> StableHashes | None:
    """Return the cheapest hash configuration expected to reach `target_recall`, or None.

    The cost combines the number of candidates to rerank and the number of keys to store or look up.
    """
    neighbour_distances, other_distances = (
        np.quantile(distances, _QUANTILES)
        for distances in (workload.to_neighbours, workload.to_others)
    )
    table_counts = np.unique(np.geomspace(1, max_tables, 12).round().astype(int))
    options = []
    for num_hashes, probs in enumerate(collision_probabilities(max_probes), start=1):
        keys_per_query = np.outer(
            table_counts,
            np.arange(1, len(probs) + 1) + workload.vectors / workload.queries,
        )
        for width in BUCKET_WIDTHS:
            recall, selectivity = (
                _expected_hit_rate(probs, distances / width, table_counts)
                for distances in (neighbour_distances, other_distances)
            )
            costs = np.where(
                recall >= target_recall,
                selectivity * workload.vectors + KEY_COST * keys_per_query,
                np.inf,
            )
            num_tables = int(table_counts[costs.min(axis=1).argmin()])
            options.append(
                (costs.min(), StableHashes(num_tables, num_hashes, width, seed))
            )
    min_cost, best_params = min(options, key=lambda option: option[0])
    return best_params if min_cost < np.inf else None


def collision_probabilities(max_probes: int) -> Iterator[np.ndarray]:
    """Yield single-table collision probabilities by probe count and distance, for 1, 2, ... hashes."""
    shape = (MAX_HASHES, _SIMULATED_QUERIES, 1)
    uniform_offsets = np.broadcast_to(
        (np.arange(shape[1])[:, None] + 0.5) / shape[1], shape
    )
    costs = np.zeros(shape[1:])
    probs = np.ones((*shape[1:], len(_SCALED_DISTANCES)))
    for offsets in np.random.default_rng(0).permuted(uniform_offsets, axis=1):
        boundaries = (np.arange(-1, 3) - offsets)[:, :, None] / (
            _SCALED_DISTANCES * math.sqrt(2)
        )
        p_below, p_same, p_above = np.split(
            np.diff(np.vectorize(math.erf)(boundaries), axis=1) / 2, 3, 1
        )
        costs = np.hstack([costs, costs + offsets**2, costs + (1 - offsets) ** 2])
        probs = np.hstack([probs * p_same, probs * p_below, probs * p_above])
        top_probes = (
            np.arange(len(costs))[:, None],
            np.argsort(costs, axis=1)[:, :max_probes],
        )
        costs = costs[top_probes]
        probs = probs[top_probes]
        yield probs.mean(axis=0).cumsum(axis=0)


def _expected_hit_rate(
    probs: np.ndarray, distances: np.ndarray, table_counts: np.ndarray
) -> np.ndarray:
    """Return the expected hit rate by table and probe count, for `distances` in bucket widths."""
    miss_probs = 1 - np.array(
        [np.interp(distances, _SCALED_DISTANCES, row) for row in probs]
    )
    return 1 - (miss_probs ** table_counts[:, None, None]).mean(axis=2)
