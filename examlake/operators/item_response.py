"""Three-parameter logistic (3PL) item response model, fitted by marginal maximum likelihood.

See Bock and Aitkin, "Marginal maximum likelihood estimation of item parameters", Psychometrika,
1981. In each EM iteration, tasks reduce their answer sheets to expected counts per item and ability
level, Spark sums the counts, and the item characteristic curves are refitted to the totals.

A sheet has a `form` and a `right_bits` bitmask, where bit p is set if the item at position p was
answered correctly. A form's `layout` lists the position `pos` and index `item` of each item.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.fitting import steps

# Pickle this module's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ABILITY_GRID = np.linspace(-4.5, 4.5, 46)
# Normal priors on log discrimination, difficulty and the log odds of guessing one option in five.
_PRIOR_MEANS = np.array([0.0, 0.0, -1.4])
_PRIOR_PRECISIONS = np.array([2.0, 0.25, 4.0])
_PACK_SIZE_BITS = 13
_SCORING_STEPS = 25
_TOLERANCE = 1e-3


class ItemCurves(NamedTuple):
    """3PL parameters for all items, on a standard normal ability scale."""

    discrimination: np.ndarray
    difficulty: np.ndarray
    guessing: np.ndarray

    @classmethod
    def from_unbounded(cls, params: np.ndarray) -> ItemCurves:
        """Build curves from one (log discrimination, difficulty, logit guessing) row per item."""
        return cls(np.exp(params[:, 0]), params[:, 1], _sigmoid(params[:, 2]))

    def chances(self, abilities: np.ndarray) -> np.ndarray:
        """Return the probability of a correct answer for each item and ability."""
        slope, difficulty, guess = (values[:, None] for values in self)
        return np.minimum(
            guess + (1 - guess) * _sigmoid(slope * (abilities - difficulty)), 1 - 1e-9
        )


def pack_sheets(sheets: DataFrame) -> DataFrame:
    """Batch answer bitmasks by `form` into `sheets` arrays of a few thousand for fast rescans.

    The input must be materialized so that a retried task produces the same batches.
    """
    pack_id = F.shiftright(F.monotonically_increasing_id(), _PACK_SIZE_BITS)
    grouped = sheets.withColumn("pack", pack_id).groupBy("form", "pack")
    return grouped.agg(F.collect_list("right_bits").alias("sheets")).drop("pack")


def fit_curves(packed_sheets: DataFrame, num_items: int) -> ItemCurves:
    """Fit item curves by EM, reading the packed sheets and their layouts once per iteration."""
    params = np.tile(_PRIOR_MEANS, (num_items, 1))
    for _ in steps("the item curves"):
        old_probs = ItemCurves.from_unbounded(params).chances(ABILITY_GRID)
        responses, correct = _expected_counts(packed_sheets, old_probs)
        if not responses.any():
            break
        # Restandardise the scale to remove the drift that takes up most iterations of plain EM.
        centred = ABILITY_GRID - np.average(ABILITY_GRID, weights=responses.sum(axis=0))
        abilities = centred / np.sqrt(
            np.average(centred**2, weights=responses.sum(axis=0))
        )
        params = _refit_items(params, abilities, responses, correct)
        new_probs = ItemCurves.from_unbounded(params).chances(ABILITY_GRID)
        if np.average(np.abs(new_probs - old_probs), weights=responses) < _TOLERANCE:
            break
    return ItemCurves.from_unbounded(params)


def estimate_abilities(sheets: DataFrame, curves: ItemCurves) -> DataFrame:
    """Add the posterior mean `ability` and its `ability_error` to sheets that have a `layout`."""
    probs = curves.chances(ABILITY_GRID)

    @F.arrow_udf("ability double, ability_error double")
    def estimate(forms: pa.Array, layouts: pa.Array, right_bits: pa.Array) -> pa.Array:
        form_ids = forms.dictionary_encode().indices.to_numpy()
        bits = right_bits.to_numpy()
        posterior = np.zeros((len(bits), len(ABILITY_GRID)))
        for rows in (
            np.flatnonzero(form_ids == form_id) for form_id in np.unique(form_ids)
        ):
            *_, posterior[rows] = _posteriors(
                layouts[rows[0]].as_py() or [], bits[rows], probs
            )
        mean = posterior @ ABILITY_GRID
        stddev = np.sqrt(np.maximum(posterior @ ABILITY_GRID**2 - mean**2, 0))
        return pa.StructArray.from_arrays([mean, stddev], ["ability", "ability_error"])

    estimated = sheets.withColumn("estimate", estimate("form", "layout", "right_bits"))
    return estimated.select(*sheets.columns, "estimate.*")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _posteriors(
    layout: list[dict], right_bits: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item indices, scored answers and ability posteriors for sheets of one form."""
    positions, items = (
        np.array([entry[key] for entry in layout], int) for key in ("pos", "item")
    )
    answers = (right_bits[:, None] >> positions & 1).astype(float)
    log_correct = np.log(probs[items])
    log_wrong = np.log1p(-probs[items])
    log_joint = (
        answers @ (log_correct - log_wrong)
        + log_wrong.sum(axis=0)
        - ABILITY_GRID**2 / 2
    )
    joint = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return items, answers, joint / joint.sum(axis=1, keepdims=True)


def _expected_counts(packed_sheets: DataFrame, probs: np.ndarray) -> np.ndarray:
    """Compute the expected total and correct response counts by item and ability (E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses, correct = np.zeros((2, *probs.shape))
        for batch in batches:
            for layout, sheets in zip(batch["layout"].to_pylist(), batch["sheets"]):
                items, answers, posterior = _posteriors(
                    layout, sheets.values.to_numpy(), probs
                )
                np.add.at(responses, items, posterior.sum(axis=0))
                np.add.at(correct, items, answers.T @ posterior)
        cells = np.flatnonzero(responses)
        yield pa.record_batch(
            {"cell": cells, "seen": responses.flat[cells], "right": correct.flat[cells]}
        )

    sums = (
        packed_sheets.select("layout", "sheets")
        .mapInArrow(count_partition, "cell bigint, seen double, right double")
        .groupBy("cell")
        .agg(F.sum("seen").alias("seen"), F.sum("right").alias("right"))
        .toArrow()
        .to_pandas()
    )
    counts = np.zeros((2, probs.size))
    counts[:, sums["cell"]] = sums[["seen", "right"]].to_numpy().T
    return counts.reshape(2, *probs.shape)


def _refit_items(
    params: np.ndarray,
    abilities: np.ndarray,
    responses: np.ndarray,
    correct: np.ndarray,
) -> np.ndarray:
    """Update the item parameters towards their MAP estimates by Fisher scoring (M-step)."""
    for _ in range(_SCORING_STEPS):
        curves = ItemCurves.from_unbounded(params)
        probs = curves.chances(abilities)
        slope, difficulty, guess = (values[:, None] for values in curves)
        deriv = slope * (probs - guess) * (1 - probs) / (1 - guess)
        jacobian = np.stack(
            [deriv * (abilities - difficulty), -deriv, guess * (1 - probs)], axis=1
        )
        weighted_jacobian = jacobian / (probs * (1 - probs))[:, None]
        gradient = np.einsum(
            "ipk,ik->ip", weighted_jacobian, correct - responses * probs
        )
        gradient -= _PRIOR_PRECISIONS * (params - _PRIOR_MEANS)
        information = np.einsum(
            "ipk,iqk,ik->ipq", weighted_jacobian, jacobian, responses
        )
        information += np.diag(_PRIOR_PRECISIONS)
        step = np.linalg.solve(information, gradient[..., None])[..., 0]
        params = params + step / (1 + 2 * np.abs(step).max(axis=1, keepdims=True))
    return params
