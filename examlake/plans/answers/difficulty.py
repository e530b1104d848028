"""Item difficulty calibration on a common scale using the Rasch model.

Under this model, sheets with the same booklet and raw score have the same ability. Spark therefore
aggregates the sheets to one row per booklet and raw score, and the fit reads only those rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.positions import collect_positions_mask
from examlake.operators.cleaning import empty_to_null, with_computed
from examlake.operators.fitting import (
    constant_vector,
    minimise,
    index_distinct_values,
    sum_by_index,
)
from examlake.operators.skew import lookup_join
from examlake.plans.answers.marking import (
    grade_sheets,
    questions,
    count_graded_responses,
)
from examlake.schema import CURRENT_YEAR, yearly_table
from examlake.sources.dataset import read_source
from examlake.sources.scratch import materialize

# The exam's reporting scale.
SCALE_CENTRE, SCALE_UNIT = 500, 100

_TOLERANCE = 1e-10
# Bisection bounds: a non-extreme sheet's ability is within this margin of its item difficulties.
_ABILITY_MARGIN = 5
_BISECTION_STEPS = 55


def calibrate_questions(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Estimate each item's `difficulty` by joint maximum likelihood, with the `responses` used.

    Extreme sheets and items (all correct or all incorrect) have no finite estimate. They are
    excluded iteratively, since removing one can make another extreme. If there is still no finite
    solution, the fit stops once spreading the difficulties further changes no expected count.
    """
    sheets = materialize(
        grade_sheets(records, booklet_keys).select("co_prova_mt", "right_bits")
    )
    included_questions = questions(booklet_keys)
    while True:
        counts = materialize(_count_non_extreme_responses(sheets, included_questions))
        item_totals = counts.groupBy("co_item").agg(
            *(F.sum(name).alias(name) for name in ("responses", "right"))
        )
        is_non_extreme = F.col("right").between(1, F.col("responses") - 1)
        if item_totals.filter(~is_non_extreme).isEmpty():
            break
        included_questions = materialize(
            included_questions.join(
                item_totals.filter(is_non_extreme), "co_item", "left_semi"
            )
        )

    item_indices, num_items = index_distinct_values(counts, "co_item", "item")
    difficulties = _estimate_item_difficulties(
        lookup_join(counts, item_indices, ["co_item"]), num_items
    )
    scaled_difficulty = (
        SCALE_CENTRE + SCALE_UNIT * constant_vector(difficulties)[F.col("item")]
    )
    return item_totals.join(item_indices, "co_item").select(
        "co_item", "responses", scaled_difficulty.alias("difficulty")
    )


def _count_non_extreme_responses(
    sheets: DataFrame, included_questions: DataFrame
) -> DataFrame:
    """Rescore sheets on `included_questions` only and count responses from non-extreme sheets."""
    masks = included_questions.groupBy("co_prova_mt").agg(
        collect_positions_mask(F.col("pos")).alias("asked")
    )
    correct_mask = F.col("right_bits").bitwiseAND(F.col("asked"))
    rescored = lookup_join(sheets, masks, ["co_prova_mt"], "inner").select(
        "co_prova_mt",
        correct_mask.alias("right_bits"),
        F.bit_count(correct_mask).alias("right_count"),
        F.bit_count("asked").alias("question_count"),
    )
    is_non_extreme = F.col("right_count").between(1, F.col("question_count") - 1)
    return count_graded_responses(rescored.filter(is_non_extreme), included_questions)


def _estimate_item_difficulties(counts: DataFrame, num_items: int) -> np.ndarray:
    """Solve for the zero-mean difficulties at which expected and observed correct counts match."""
    # A booklet has one item per position, which bounds the size of each collected list.
    score_groups = materialize(
        counts.groupBy("co_prova_mt", "right_count", "responses").agg(
            F.collect_list("item").alias("items")
        )
    )
    observed = sum_by_index(counts, "item", "right", num_items)

    def compute_gradient(difficulties: np.ndarray) -> np.ndarray:
        difficulty_vector = constant_vector(difficulties)
        group_items = (
            with_computed(
                score_groups,
                "levels",
                F.transform("items", lambda item: difficulty_vector[item]),
            )
            .transform(with_computed, "ability", _estimate_ability())
            .withColumn("item", F.explode("items"))
        )
        probability = _correct_probability(
            F.col("ability"), difficulty_vector[F.col("item")]
        )
        return observed - sum_by_index(
            group_items, "item", F.col("responses") * probability, num_items
        )

    responses = sum_by_index(counts, "item", "responses", num_items)
    variance = observed * (1 - observed / responses)
    difficulties = minimise(
        compute_gradient, variance, _TOLERANCE, "the item difficulties"
    )
    return difficulties - difficulties.sum() / max(num_items, 1)


def _correct_probability(ability: Column, difficulty: Column) -> Column:
    return 1 / (1 + F.exp(difficulty - ability))


def _estimate_ability() -> Column:
    """Find the ability whose expected score is `right_count`, given difficulties in `levels`."""

    def bisect(bounds: Column, step: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        expected_score = F.aggregate(
            "levels",
            F.lit(0.0),
            lambda acc, difficulty: acc + _correct_probability(midpoint, difficulty),
        )
        is_too_low = expected_score < F.col("right_count")
        return F.when(is_too_low, F.array(midpoint, bounds[1])).otherwise(
            F.array(bounds[0], midpoint)
        )

    min_difficulty = F.array_min("levels")
    max_difficulty = F.array_max("levels")
    initial_bounds = F.array(
        min_difficulty - _ABILITY_MARGIN, max_difficulty + _ABILITY_MARGIN
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), initial_bounds, bisect
    )[0]


def question_difficulty_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate this year's item difficulties on one scale, adjusting for candidate ability."""
    raw_records = read_source(spark, data_dir, yearly_table(CURRENT_YEAR))
    records = empty_to_null(raw_records.filter(F.col("nu_ano") == str(CURRENT_YEAR)))
    return calibrate_questions(records, read_source(spark, data_dir, "booklet_keys"))
