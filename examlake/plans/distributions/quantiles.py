"""Exact quantiles, histograms and outliers.

Scores are pre-aggregated into frequencies, and order statistics are derived from cumulative counts.
This avoids shuffling or sorting individual records, however large a state or city is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from examlake.functions.exact import exact_sum, integer_divide
from examlake.functions.logic import first_true_label
from examlake.operators.aggregates import count_by
from examlake.operators.cleaning import drop_incomplete
from examlake.operators.ordered import running_totals
from examlake.operators.skew import lookup_join
from examlake.plans.records import unpivot_subject_scores, with_report_state
from examlake.sources.dataset import read_all_years, read_year
from examlake.sources.scratch import materialize

REPORTED_PERCENTS = (10, 25, 50, 75, 90)
BAND_WIDTH = 20
MIN_SCORES_FOR_OUTLIERS = 30


def _group_cumulative_counts(scores: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Compute cumulative counts per distinct score, grouped by `keys` for use with `_score_at`."""
    frequencies = materialize(count_by(scores, [*keys, "score"], "scores"))
    return running_totals(frequencies, keys, ["score"], ["scores"]).groupBy(*keys)


def _score_at(position: Column) -> Column:
    """Return an aggregate expression for the score at a 1-based position in ascending order."""
    return F.min(F.when(F.col("scores_through") >= position, F.col("score")))


def exact_quantiles(
    scores: DataFrame, keys: Sequence[str], percents: Sequence[int] = REPORTED_PERCENTS
) -> DataFrame:
    """Compute `score_count` and linearly interpolated score quantiles (`p<percent>`) per group."""

    def quantile(percent: int) -> Column:
        scaled_index = percent * (F.col("scores_total") - 1)
        position = integer_divide(scaled_index, 100) + 1
        lower = _score_at(position)
        upper = _score_at(position + 1)
        fraction = F.max(scaled_index % 100) / 100
        interpolated = F.when(
            (fraction > 0) & (upper > lower), lower + fraction * (upper - lower)
        )
        return interpolated.otherwise(lower).alias(f"p{percent}")

    count = F.sum("scores").alias("score_count")
    return _group_cumulative_counts(scores, keys).agg(count, *map(quantile, percents))


def histogram(
    scores: DataFrame, keys: Sequence[str], width: int = BAND_WIDTH
) -> DataFrame:
    """Count scores per group and band, with the share of scores in that band or above."""
    band_start = F.try_multiply(F.floor(F.col("score") / width), F.lit(width)).alias(
        "band_start"
    )
    group_window = Window.partitionBy(*keys)
    count_at_or_above = F.sum("score_count").over(
        group_window.orderBy(F.desc("band_start"))
    )
    return count_by(scores, [*keys, band_start], "score_count").withColumn(
        "share_reaching", count_at_or_above / F.sum("score_count").over(group_window)
    )


def find_extreme_outliers(
    scores: DataFrame, keys: Sequence[str], min_scores: int = MIN_SCORES_FOR_OUTLIERS
) -> DataFrame:
    """Return scores more than 3 * IQR below their group's Q1 or above its Q3."""
    count = F.col("scores_total")
    quartiles = _group_cumulative_counts(scores, keys).agg(
        F.sum("scores").alias("score_count"),
        _score_at(integer_divide(count + 3, 4)).alias("q1"),
        _score_at(integer_divide(3 * count + 3, 4)).alias("q3"),
    )
    q1 = F.col("q1")
    q3 = F.col("q3")
    score = F.col("score")
    bounds = quartiles.filter(F.col("score_count") >= min_scores).withColumns(
        {
            "floor": exact_sum([q1] * 4 + [-q3] * 3),
            "ceiling": exact_sum([q3] * 4 + [-q1] * 3),
        }
    )
    side = first_true_label(
        {"low": score < F.col("floor"), "high": score > F.col("ceiling")}
    )
    return (
        lookup_join(scores, materialize(bounds), keys, "inner")
        .select(*scores.columns, q1, q3, side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def state_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p10, p25, p50, p75 and p90 scores per year, state and subject."""
    records = with_report_state(read_all_years(spark, data_dir))
    scores = unpivot_subject_scores(records, "file_year", "uf_prova")
    return exact_quantiles(scores, ["file_year", "uf_prova", "subject"])


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores in 20-point bands per year and subject."""
    scores = unpivot_subject_scores(read_all_years(spark, data_dir), "file_year")
    return histogram(scores, ["file_year", "subject"])


def city_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag extreme score outliers within each exam city and subject for audit."""
    records = drop_incomplete(read_year(spark, data_dir), ["co_municipio_prova"])
    scores = unpivot_subject_scores(records, "nu_inscricao", "co_municipio_prova")
    return find_extreme_outliers(scores, ["co_municipio_prova", "subject"])
