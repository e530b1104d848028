"""Multivariate analysis of the five scores: clustering, PCA and missing-value imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.exact import sum_columns
from examlake.functions.logic import count_true
from examlake.operators.cleaning import drop_incomplete
from examlake.operators.clustering import k_means
from examlake.operators.moments import Moments
from examlake.plans.records import filter_complete_records, with_numeric_scores
from examlake.schema import SCORE_COLUMNS, SUBJECTS
from examlake.sources.dataset import read_year
from examlake.sources.scratch import materialize
from examlake.sources.summaries import summary_frame


def cluster_profiles(records: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Run k-means on complete records' scores. `cluster_no` 1 is the lowest-scoring cluster."""
    points = materialize(
        filter_complete_records(records).select("nu_inscricao", *SCORE_COLUMNS)
    )
    return points.withColumn("cluster_no", k_means(points, SCORE_COLUMNS, num_clusters))


def principal_components(records: DataFrame) -> DataFrame:
    """Return PCA loadings and explained variance ratios from the score correlation matrix."""
    components = Moments.of(
        filter_complete_records(records), SCORE_COLUMNS
    ).principal_components()
    return summary_frame(
        records.sparkSession,
        (
            (component_no, subject, loading, variance / len(SUBJECTS))
            for component_no, (variance, loadings) in enumerate(components, 1)
            for subject, loading in zip(SUBJECTS, loadings)
        ),
        "component_no int, subject string, loading double, variance_share double",
    )


def impute_scores(records: DataFrame) -> DataFrame:
    """Return partially scored records that have a registration number, with missing scores imputed.

    A regression for every missingness pattern is derived from the moments of the complete records,
    so one pass fits all the models and one pass applies them.
    """
    models = _fit_imputation_models(records)
    observed_mask = sum_columns(
        F.col(name).isNotNull().cast("int") * 2**bit
        for bit, name in enumerate(SCORE_COLUMNS)
    )

    def impute_column(name: str) -> Column:
        coefs = F.col(f"fit_{name}")
        terms = (
            coefs[i] * F.zeroifnull(predictor)
            for i, predictor in enumerate(SCORE_COLUMNS, 1)
        )
        return F.coalesce(name, coefs[0] + sum_columns(terms)).alias(name)

    num_missing = count_true(F.col(name).isNull() for name in SCORE_COLUMNS)
    return (
        with_numeric_scores(drop_incomplete(records, ["nu_inscricao"]))
        .join(F.broadcast(models), observed_mask == F.col("known"))
        .select(
            "nu_inscricao",
            *map(impute_column, SCORE_COLUMNS),
            num_missing.alias("missing_count"),
        )
    )


def _fit_imputation_models(records: DataFrame) -> DataFrame:
    """Fit five regressions, one per score, for each non-empty proper subset of the scores.

    Returns 30 rows, keyed by `known`, a bitmask of the scores used as predictors.
    """
    moments = Moments.of(filter_complete_records(records), SCORE_COLUMNS)
    score_indices = range(len(SCORE_COLUMNS))

    def fit_models(mask: int) -> list[list[float] | None]:
        predictors = [i for i in score_indices if mask >> i & 1]
        return [moments.least_squares(target, predictors) for target in score_indices]

    return summary_frame(
        records.sparkSession,
        ((mask, *fit_models(mask)) for mask in range(1, 2 ** len(score_indices) - 1)),
        ", ".join(
            ["known int", *(f"fit_{name} array<double>" for name in SCORE_COLUMNS)]
        ),
    )


def score_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candidates into five performance profiles by their five scores."""
    return cluster_profiles(read_year(spark, data_dir))


def score_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the five scores."""
    return principal_components(read_year(spark, data_dir))


def missing_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing scores for candidates who took only some of the tests."""
    return impute_scores(read_year(spark, data_dir))
