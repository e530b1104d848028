"""Batched forward-backward algorithm for hidden Markov models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_INITIAL_PERSISTENCE = 0.98
_PRIOR_TRANSITIONS = 0.01
_PRIOR_EMISSIONS = 100.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: `start[state]`, `transition[state, next]` and `emission[symbol, state]`.

    Sequences are passed as a flat `symbols` array with `bounds` and must be non-empty.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, unigram_probs: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise with high self-transition probabilities and noisy unigram emissions."""
        noise = np.random.default_rng(seed).gamma(
            2.0, size=(len(unigram_probs), n_states)
        )
        emission = unigram_probs[:, None] * noise
        transition = (
            _INITIAL_PERSISTENCE * np.eye(n_states)
            + (1 - _INITIAL_PERSISTENCE) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, unigram_probs: np.ndarray
    ) -> HiddenMarkovModel:
        """Fit a model to expected counts (M-step), smoothing emissions towards `unigram_probs`."""
        transitions, emission = np.split(counts, [1 + counts.shape[1]])
        transitions = transitions + _PRIOR_TRANSITIONS
        transitions /= transitions.sum(axis=1, keepdims=True)
        emission = emission + _PRIOR_EMISSIONS * unigram_probs[:, None]
        return cls(transitions[0], transitions[1:], emission / emission.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        scales = np.empty(len(symbols))
        for positions, _, scale in self._forward(symbols, bounds):
            scales[positions] = scale
        return np.add.reduceat(np.log10(scales), bounds[:-1])

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return expected start, transition and emission counts, stacked row-wise (E-step)."""
        n_states = len(self.start)
        posteriors = np.empty((n_states, len(symbols)))
        transition_weights = np.zeros((n_states, n_states))
        weighted_beta = np.zeros((0, n_states))
        for positions, alpha, scale in reversed(list(self._forward(symbols, bounds))):
            beta = np.ones_like(alpha)
            np.dot(weighted_beta, self.transition.T, out=beta[: len(weighted_beta)])
            transition_weights += alpha[: len(weighted_beta)].T @ weighted_beta
            posteriors[:, positions] = (alpha * beta).T
            weighted_beta = (
                self.emission.take(symbols[positions], axis=0) * beta / scale[:, None]
            )
        indices = symbols.astype(np.intp)
        emission_counts = [
            np.bincount(indices, weights, len(self.emission)) for weights in posteriors
        ]
        start_counts = posteriors[:, bounds[:-1]].sum(axis=1)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transition,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield active sequence positions, scaled forward probabilities and scale factors per step.

        Sequences are sorted longest first, so finished ones can be dropped by slicing.
        """
        lengths = np.diff(bounds)
        starts = bounds[np.argsort(-lengths)]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        predicted = np.tile(self.start, (len(starts), 1))
        ones = np.ones(len(self.start))
        for step, n_active in enumerate(active_counts):
            positions = starts[:n_active] + step
            alpha = self.emission.take(symbols[positions], axis=0)
            alpha *= predicted[:n_active]
            scale = alpha.dot(ones)
            alpha /= scale[:, None]
            predicted = alpha.dot(self.transition)
            yield positions, alpha, scale
