"""Predictive models trained on one year's records and applied to another year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.parsing import parse_score
from examlake.operators.regression import fit_linear, fit_logistic
from examlake.schema import MAX_SCORE, PREVIOUS_YEAR, PRIVATE_SCHOOL, PUBLIC_SCHOOL
from examlake.sources.dataset import read_year

HOUSEHOLD_FEATURES = ("sg_uf_prova", "q002", "q006")
REGISTRATION_FEATURES = (
    "tp_faixa_etaria",
    "tp_sexo",
    "tp_st_conclusao",
    "tp_escola",
    *HOUSEHOLD_FEATURES,
)


def predict_mathematics(training: DataFrame, records: DataFrame) -> DataFrame:
    """Return each record's mathematics score and the score predicted from registration features."""
    score = parse_score("nu_nota_mt")
    # Clip labels to the valid range so a single data entry error cannot dominate the fit.
    label = F.when(score < 0, 0).when(score > MAX_SCORE, MAX_SCORE).otherwise(score)
    predict = fit_linear(
        training, REGISTRATION_FEATURES, label, without_data=MAX_SCORE / 2
    )
    inputs = records.select(
        "nu_inscricao", *REGISTRATION_FEATURES, score.alias("nu_nota_mt")
    )
    return predict(inputs, "predicted_score")


def predict_absence(training: DataFrame, records: DataFrame) -> DataFrame:
    """Return each record's absence flag (no essay score) and predicted probability of absence."""
    is_absent = F.col("nu_nota_redacao").isNull()
    predict = fit_logistic(training, REGISTRATION_FEATURES, is_absent)
    inputs = records.select(
        "nu_inscricao", *REGISTRATION_FEATURES, is_absent.alias("absent")
    )
    return predict(inputs, "risk")


def predict_private_school(training: DataFrame, records: DataFrame) -> DataFrame:
    """Predict each record's private school probability, training on known school types."""
    school_type = F.col("tp_escola")
    labelled = training.filter(school_type.isin(PUBLIC_SCHOOL, PRIVATE_SCHOOL))
    predict = fit_logistic(labelled, HOUSEHOLD_FEATURES, school_type == PRIVATE_SCHOOL)
    inputs = records.select("nu_inscricao", school_type, *HOUSEHOLD_FEATURES)
    return predict(inputs, "private_chance")


def _read_previous_and_current_year(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_year(spark, data_dir, PREVIOUS_YEAR), read_year(spark, data_dir)


def math_score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the current year's mathematics scores with a model trained on the previous year."""
    return predict_mathematics(*_read_previous_and_current_year(spark, data_dir))


def absence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from registration data who will have no essay score, to plan seats and outreach."""
    return predict_absence(*_read_previous_and_current_year(spark, data_dir))


def school_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every candidate's private school probability, since most omit their school type."""
    return predict_private_school(*_read_previous_and_current_year(spark, data_dir))
