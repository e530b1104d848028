"""Group means adjusted for categorical covariates and shrunk towards the overall mean."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.exact import sum_columns
from examlake.operators.fitting import (
    constant_vector,
    minimise,
    index_distinct_values,
    sum_by_index,
)
from examlake.operators.skew import lookup_join
from examlake.sources.scratch import materialize

# Relative to the largest absolute cell mean, so rounding error cannot prevent convergence.
_TOLERANCE = 1e-12


def fit_group_effects(
    df: DataFrame,
    group_col: str,
    covariates: Sequence[str],
    value_col: str,
    penalty: float,
) -> DataFrame:
    """Return `rows`, `raw_mean` and `adjusted_mean` (overall mean plus group effect) per group.

    Each value is modelled as the sum of a group effect and one level effect per covariate. The
    effects minimise the squared errors plus `penalty` times the squared group effects.
    Null is treated as its own level.

    Given the level effects, each group effect has a closed form over that group's cells. Only the
    level effects are therefore optimised, and the groups are never collected to the driver.
    """
    cells, num_levels = _aggregate_cells(df, group_col, covariates, value_col)
    mean_aggs = (F.sum("total") / F.sum("rows"), F.max(F.abs("total") / F.col("rows")))
    overall_mean, max_abs_mean = cells.agg(*map(F.zeroifnull, mean_aggs)).first()

    def compute_residual(effects: np.ndarray) -> Column:
        terms = (
            constant_vector(effects)[F.col("levels")[i]] for i in range(len(covariates))
        )
        return F.col("total") - F.col("rows") * (overall_mean + sum_columns(terms))

    def sum_by_level(amount: Column) -> np.ndarray:
        exploded = cells.withColumn("amount", amount).withColumn(
            "level", F.explode("levels")
        )
        return sum_by_index(exploded, "level", "amount", num_levels)

    def gradient(effects: np.ndarray) -> np.ndarray:
        residual = compute_residual(effects)
        window = Window.partitionBy(group_col)
        group_effect = F.sum(residual).over(window) / (
            F.sum("rows").over(window) + penalty
        )
        return sum_by_level(F.col("rows") * group_effect - residual)

    fitted = minimise(
        gradient,
        sum_by_level(F.col("rows")),
        _TOLERANCE * max_abs_mean,
        "the level effects",
    )
    return cells.groupBy(group_col).agg(
        F.sum("rows").alias("rows"),
        (F.sum("total") / F.sum("rows")).alias("raw_mean"),
        (
            F.sum(compute_residual(fitted)) / (F.sum("rows") + penalty) + overall_mean
        ).alias("adjusted_mean"),
    )


def _aggregate_cells(
    df: DataFrame, group_col: str, covariates: Sequence[str], value_col: str
) -> tuple[DataFrame, int]:
    """Return `rows` and `total` per group and `levels` index array, and the number of levels."""
    aggs = (F.count("*").alias("rows"), F.sum(value_col).alias("total"))
    indexed = aggregated = materialize(df.groupBy(group_col, *covariates).agg(*aggs))
    levels, num_levels = [], 0
    for covariate in covariates:
        level_lookup, cardinality = index_distinct_values(
            aggregated, covariate, f"_{covariate}"
        )
        indexed = lookup_join(indexed, level_lookup, [covariate])
        levels.append(F.col(f"_{covariate}") + num_levels)
        num_levels += cardinality
    cells = indexed.select(group_col, "rows", "total", F.array(*levels).alias("levels"))
    return materialize(cells), num_levels
