"""Interpolated Kneser-Ney n-gram models over 64-bit symbols."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from examlake.llm.hashing import mix64
from examlake.llm.ragged import find_in_sorted


@dataclass(frozen=True)
class _NgramTable:
    """Lookup table from n-grams (rows of symbols) to numeric values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, ngrams: np.ndarray, values: np.ndarray) -> _NgramTable:
        keys, inverse = np.unique(hash_ngrams(ngrams), return_inverse=True)
        return cls(keys, np.bincount(inverse, values, len(keys) + 1))

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        """Look up each n-gram. Missing n-grams map to the extra zero at the end of `values`."""
        return self.values[find_in_sorted(self.keys, hash_ngrams(ngrams))]


@dataclass(frozen=True)
class NgramOrder:
    """N-gram counts for one order, with the total count and distinct follower count per context."""

    width: int
    counts: _NgramTable
    totals: _NgramTable
    followers: _NgramTable

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> NgramOrder:
        """Build the lookup tables from distinct n-grams and their counts."""
        contexts = ngrams[:, :-1]
        context_tables = (
            _NgramTable.of_sums(contexts, values)
            for values in (counts, np.ones(len(ngrams)))
        )
        return cls(
            ngrams.shape[1], _NgramTable.of_sums(ngrams, counts), *context_tables
        )

    def interpolate(
        self, ngrams: np.ndarray, backoff_probs: np.ndarray, discount: float
    ) -> np.ndarray:
        """Apply absolute discounting and interpolate with the lower-order probabilities."""
        ngrams = ngrams[:, -self.width :]
        total = self.totals[ngrams[:, :-1]]
        discounted = np.maximum(self.counts[ngrams] - discount, 0)
        backoff_mass = discount * self.followers[ngrams[:, :-1]]
        return np.where(
            total > 0,
            (discounted + backoff_mass * backoff_probs) / np.maximum(total, 1),
            backoff_probs,
        )


@dataclass(frozen=True)
class KneserNey:
    """Kneser-Ney model with ascending `orders` and a uniform base distribution over `symbols`."""

    orders: list[NgramOrder]
    symbols: int
    discount: float

    @classmethod
    def fit(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        shared_order: NgramOrder,
        vocab_size: int,
        discount: float,
    ) -> KneserNey:
        """Fit a model to distinct n-grams and their counts, with `shared_order` as the lowest order.

        Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
        """
        orders = [NgramOrder.of(ngrams, counts)]
        while ngrams.shape[1] > 1:
            ngrams, counts = continuation_counts(ngrams)
            orders.append(NgramOrder.of(ngrams, counts))
        return cls([shared_order, *reversed(orders)], vocab_size, discount)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probs = np.full(len(ngrams), 1 / self.symbols)
        for order in self.orders:
            probs = order.interpolate(ngrams, probs, self.discount)
        return probs


def continuation_counts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-1)-gram suffixes and the number of symbols that precede each."""
    return np.unique(ngrams[:, 1:], axis=0, return_counts=True)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of symbols."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes = mix64(hashes + symbols.view(np.uint64))
    return hashes
