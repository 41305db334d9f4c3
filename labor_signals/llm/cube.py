"""The cube method of balanced sampling (Deville and Tillé, 2004), balanced on unit count and size.

The inclusion probabilities form a point in a hypercube whose vertices are the possible samples. The
*flight phase* is a random walk towards a vertex that preserves the expected unit count and expected
total size, and in which each unit's probability is a martingale. The *landing phase* rounds the few
probabilities that are still fractional.
"""

import numpy as np

# Switch from the fast flight to the greedy flight once at most this many units are fractional.
FAST_FLIGHT_UNITS = 128
LANDING_UNITS = 6

_EPSILON = 1e-9


def find_fractional_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def draw_balanced_sample(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a 0/1 inclusion indicator per unit. Units must be sorted by descending size."""
    return run_landing_phase(run_flight_phase(probs, sizes, rng), sizes)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but `LANDING_UNITS` units to 0 or 1. Units must be sorted by descending size."""
    return run_greedy_flight(run_fast_flight(probs, sizes, rng), sizes, rng)


def run_fast_flight(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but `FAST_FLIGHT_UNITS` units using vectorised updates of disjoint triples.

    The cross product of (1, 1, 1) and a triple's sizes spans the null space of its two constraints.
    """
    probs = probs.copy()
    while len(units := find_fractional_units(probs)) > FAST_FLIGHT_UNITS:
        # A step can resolve a whole triple, so update fewer near the end to leave units for landing.
        num_triples = min(len(units), len(units) - FAST_FLIGHT_UNITS // 2) // 3
        triples = units[: 3 * num_triples].reshape(-1, 3)
        directions = np.cross(np.ones(3), sizes[triples])
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _take_random_step(probs[triples], directions, rng)
    return probs


def run_greedy_flight(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but `LANDING_UNITS` units, greedily targeting the largest fractional unit.

    This keeps the units left for rounding as small as the constraints allow.
    """
    probs = probs.copy()
    while len(units := find_fractional_units(probs)) > LANDING_UNITS:
        constraints = np.column_stack(
            [np.ones(len(units)), sizes[units] / max(sizes[units[0]], 1)]
        )
        basis = np.linalg.qr(constraints)[0]
        projections = np.eye(len(units)) - basis @ basis.T
        pivot = np.argmax(projections.diagonal() > 1e-6)
        probs[units] = _take_random_step(
            probs[units][None], projections[pivot][None], rng
        )[0]
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining units to minimise the error in total size, then in unit count."""
    probs, units = probs.copy(), find_fractional_units(probs)
    vertices = (np.arange(2 ** len(units))[:, None] >> np.arange(len(units))) & 1
    deltas = vertices - probs[units]
    errors = [
        np.abs(deltas).sum(axis=1),
        np.abs(deltas.sum(axis=1)),
        np.abs(deltas @ sizes[units]),
    ]
    probs[units] = vertices[np.lexsort(np.round(errors, 6))[0]]
    return probs


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row to a face of its cube with a zero-mean step along or against its direction."""
    magnitudes = np.abs(directions)

    def max_step(slack: np.ndarray) -> np.ndarray:
        limits = np.divide(
            slack, magnitudes, out=np.full_like(slack, np.inf), where=magnitudes > 0
        )
        return limits.min(axis=1, keepdims=True)

    forward_slack = np.where(directions > 0, 1 - probs, probs)
    forward = max_step(forward_slack)
    backward = max_step(1 - forward_slack)
    step_sizes = np.where(
        rng.random(backward.shape) < backward / (forward + backward), forward, -backward
    )
    updated = probs + step_sizes * directions
    return np.where(np.abs(updated - 0.5) > 0.5 - _EPSILON, updated > 0.5, updated)
