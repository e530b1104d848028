"""Raking (iterative proportional fitting) of a contingency table."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.operators.fitting import (
    constant_vector,
    index_distinct_values,
    sum_by_index,
)
from examlake.operators.skew import lookup_join
from examlake.sources.scratch import materialize


def rake(cells: DataFrame, margins: Sequence[str], num_iterations: int) -> DataFrame:
    """Add a `weight` that calibrates the `observed` counts to the `population` marginal totals.

    `cells` has one row per combination of the margin columns. Each iteration rescales the weights
    to match the population totals of each margin in turn. Cells with no observed rows are dropped.

    A cell's weight is the product of one factor per margin. The cells are therefore materialized
    once and never rewritten: each step is a single aggregation that updates one margin's factors.
    """
    indexed = materialized = materialize(cells)
    factors = {}
    for margin in margins:
        lookup, count = index_distinct_values(materialized, margin, f"_{margin}")
        indexed, factors[f"_{margin}"] = lookup_join(
            indexed, lookup, [margin]
        ), np.ones(count)
    indexed = materialize(indexed)

    def compute_weight() -> Column:
        return math.prod(
            constant_vector(values)[F.col(name)] for name, values in factors.items()
        )

    def sum_by_margin(index_col: str, amount: Column) -> np.ndarray:
        return sum_by_index(indexed, index_col, amount, len(factors[index_col]))

    targets = {
        index_col: sum_by_margin(index_col, F.col("population"))
        for index_col in factors
    }
    for index_col in list(factors) * num_iterations:
        totals = sum_by_margin(index_col, compute_weight() * F.col("observed"))
        factors[index_col][totals > 0] *= (
            targets[index_col][totals > 0] / totals[totals > 0]
        )
    return (
        indexed.filter(F.col("observed") > 0)
        .withColumn("weight", compute_weight())
        .drop(*factors)
    )
