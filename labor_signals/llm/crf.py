"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO tagging.

Sequences are concatenated into flat arrays and processed as a batch, one time step at a time. Each
sequence is implicitly padded with an `OUTSIDE` tag at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from labor_signals.llm.arrays import offsets_to_segment_ids, find_true_runs

OUTSIDE, BEGIN, INSIDE = range(3)


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights per (feature, tag) and transition scores per (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: list[np.ndarray],
        feature_count: int,
        tags: np.ndarray,
        offsets: np.ndarray,
        epochs: int = 60,
        l2_penalty: float = 1.0,
    ) -> "Crf":
        """Maximise the L2-regularised log-likelihood using AdaGrad with a decaying learning rate.

        Each array in `features` holds one feature id per token, less than `feature_count`.
        """
        model = cls(np.zeros((feature_count, 3)), np.zeros((3, 3)))
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        stops = offsets[1:][non_empty]
        padded_tags = np.insert(tags, np.append(starts, len(tags)), OUTSIDE)
        observed_counts = np.bincount(
            3 * padded_tags[:-1] + padded_tags[1:], minlength=9
        ).reshape(3, 3)
        parameters = (model.weights, model.transitions)
        accumulators = [np.full_like(param, 1e-8) for param in parameters]
        steps = _steps(starts, stops)
        for learning_rate in np.linspace(0.7, 0, epochs, endpoint=False):
            marginals, expected_counts = model._marginals(
                model.emissions(features), steps, stops - 1
            )
            errors = np.eye(3)[tags] - marginals
            tag_gradients = [
                sum(
                    np.bincount(feature_ids, error, feature_count)
                    for feature_ids in features
                )
                for error in np.ascontiguousarray(errors.T)
            ]
            gradients = (
                np.column_stack(tag_gradients),
                observed_counts - expected_counts,
            )
            for param, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient = gradient - l2_penalty * param
                accumulator += gradient**2 - 0.2 * accumulator
                param += learning_rate * gradient / np.sqrt(accumulator)
        return model

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence using Viterbi decoding.

        If a token's emission favours `OUTSIDE` by more than any transitions could offset, the best
        path must use that tag. Such tokens split the sequence into independent segments, so only
        the ambiguous tokens between them are searched.
        """
        transitions = self.transitions
        max_incoming_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
        upper_bound = (
            emissions
            + max_incoming_gain
            + (transitions - transitions[OUTSIDE]).max(axis=1)
        )
        ambiguous = (
            np.maximum(upper_bound[:, BEGIN], upper_bound[:, INSIDE])
            >= emissions[:, OUTSIDE]
        )
        steps = _steps(*find_true_runs(ambiguous, offsets_to_segment_ids(offsets)))

        trellis, scores = [], transitions[[OUTSIDE]]
        for tokens in steps:
            trellis.append(scores[: len(tokens)] + emissions[tokens])
            scores = (trellis[-1][:, :, None] + transitions).max(axis=1)
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        next_tags = np.full(len(steps[0]) if steps else 0, OUTSIDE)
        for tokens, scores in zip(reversed(steps), reversed(trellis)):
            best_tags = (scores + transitions.T[next_tags[: len(tokens)]]).argmax(
                axis=1
            )
            tags[tokens] = next_tags[: len(tokens)] = best_tags
        return tags

    def _marginals(
        self, emissions: np.ndarray, steps: list[np.ndarray], last_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts by forward-backward."""
        exp_emissions = np.exp(emissions - emissions[:, [OUTSIDE]])
        exp_transitions = np.exp(self.transitions)
        forward = np.empty_like(exp_emissions)
        backward = np.empty_like(exp_emissions)
        incoming = exp_transitions[[OUTSIDE]]
        for tokens in steps:
            forward[tokens] = alpha = _normalize_rows(
                incoming[: len(tokens)] * exp_emissions[tokens]
            )
            incoming = alpha @ exp_transitions
        backward[last_tokens], expected_counts = exp_transitions[:, OUTSIDE], np.zeros(
            (3, 3)
        )
        for tokens in reversed(steps[1:]):
            weighted_beta = _normalize_rows(exp_emissions[tokens] * backward[tokens])
            prev_alpha = forward[tokens - 1]
            backward[tokens - 1] = prev_beta = weighted_beta @ exp_transitions.T
            expected_counts += exp_transitions * (
                (prev_alpha / ((prev_alpha * prev_beta) @ np.ones((3, 1)))).T
                @ weighted_beta
            )
        marginals = _normalize_rows(forward * backward)
        expected_counts[OUTSIDE] += marginals[steps[0]].sum(axis=0)
        expected_counts[:, OUTSIDE] += marginals[last_tokens].sum(axis=0)
        return marginals, expected_counts


def _steps(starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step, ordered by descending sequence length."""
    order = np.argsort(starts - stops, kind="stable")
    starts, lengths = starts[order], (stops - starts)[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + position for position, count in enumerate(batch_sizes)]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((3, 1)))
