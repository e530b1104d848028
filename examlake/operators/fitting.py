"""Iterative fitting helpers that keep the data in Spark and the parameter vector on the driver."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 1000

_LBFGS_HISTORY_SIZE = 50


class ConvergenceError(RuntimeError):
    """Raised when a fit fails to converge to its tolerance."""


def steps(fit_name: str) -> Iterator[int]:
    """Yield iteration numbers, raising `ConvergenceError` once `MOST_STEPS` are exhausted."""
    yield from range(MOST_STEPS)
    raise ConvergenceError(f"{fit_name} did not converge in {MOST_STEPS} steps")


def index_distinct_values(
    rows: DataFrame, column: str, index_col: str
) -> tuple[DataFrame, int]:
    """Return a column's distinct values with 0-based parameter indices, and the distinct count."""
    values = rows.select(column).distinct().toArrow().sort_by(column)
    indexed = values.append_column(index_col, [np.arange(len(values), dtype=np.int32)])
    return rows.sparkSession.createDataFrame(indexed), len(values)


def constant_vector(values: np.ndarray) -> Column:
    """Convert a parameter vector to a constant array column for lookup by index."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def sum_by_index(
    rows: DataFrame, index_col: str, amount: Column | str, size: int
) -> np.ndarray:
    """Sum `amount` for each index from 0 to `size` - 1."""
    totals = rows.groupBy(index_col).agg(F.sum(amount).cast("double")).toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size).astype(float)


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    scale: np.ndarray,
    tolerance: float,
    name: str,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS, usually evaluating the gradient once per step.

    `scale` approximates the curvature for each parameter. The fit has converged when no component
    of the gradient divided by `scale` exceeds `tolerance` in magnitude.
    """
    params = np.zeros(len(scale))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    gradient = gradient_fn(params)
    step = -gradient / scale
    if not np.isfinite(step).all():
        raise ConvergenceError(f"{name} cannot be fitted to values that are not finite")
    for _ in steps(name):
        if np.abs(gradient / scale).max(initial=0) <= tolerance:
            return params
        next_gradient = gradient_fn(params + step)
        descent = -gradient @ step
        curvature = (next_gradient - gradient) @ step
        if curvature > 1.5 * descent:
            step *= max(descent / curvature, 0.1)
            continue
        if curvature > 0:
            history.append((step, next_gradient - gradient))
        params, gradient = params + step, next_gradient
        step = -_apply_inverse_hessian(gradient, history, scale)


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, scale: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the history of (step, gradient delta) pairs."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    result = gradient / scale
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
