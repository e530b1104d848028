"""Single-pass means and covariances, with PCA and least squares derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Correlation matrix eigenvalues below this are treated as zero, to allow for rounding error.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Means and covariance matrix of numeric columns. `varies` is false for constant columns."""

    means: np.ndarray
    covariance: np.ndarray
    varies: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute the moments of `columns`, which must not contain nulls."""
        covariance = (
            F.array(*(F.covar_pop(*sorted((a, b))) for b in columns)) for a in columns
        )
        means, covariance, ranges = df.agg(
            F.array(*map(F.avg, columns)),
            F.array(*covariance),
            F.array(*(F.max(name) - F.min(name) for name in columns)),
        ).collect()[0]
        covariance = np.array(covariance, dtype=float)
        varies = (np.array(ranges, dtype=float) > 0) & np.isfinite(np.diag(covariance))
        return cls(np.array(means, dtype=float), covariance, varies)

    def principal_components(self) -> list[tuple[float, np.ndarray]]:
        """Return the eigenvalues and unit eigenvectors of the correlation matrix, largest first.

        Each vector's largest-magnitude entry is positive. Returns [] if any column is constant.
        """
        if not self.varies.all():
            return []
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._correlation(list(range(len(self.means))))
        )
        return [
            (max(float(value), 0.0), vector * np.sign(vector[np.abs(vector).argmax()]))
            for value, vector in zip(eigenvalues[::-1], eigenvectors.T[::-1])
        ]

    def least_squares(self, target: int, predictors: list[int]) -> list[float] | None:
        """Regress `target` on `predictors`, returning None if the solution is not unique.

        Returns the intercept followed by one slope per column, with zero for non-predictors.
        """
        if not self.varies[predictors].all():
            return None
        if (
            np.linalg.eigvalsh(self._correlation(predictors))[0]
            < _COLLINEARITY_TOLERANCE
        ):
            return None
        slopes = np.zeros(len(self.means))
        slopes[predictors] = np.linalg.solve(
            self.covariance[np.ix_(predictors, predictors)],
            self.covariance[predictors, target],
        )
        return [float(self.means[target] - slopes @ self.means), *slopes.tolist()]

    def _correlation(self, columns: list[int]) -> np.ndarray:
        covariance = self.covariance[np.ix_(columns, columns)]
        stddevs = np.sqrt(np.diag(covariance))
        return covariance / np.outer(stddevs, stddevs)
