"""Candidate demographics by age, sex, school type and family background."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.labels import AGE_BAND_LABELS
from examlake.functions.logic import first_true_label
from examlake.functions.parsing import parse_digits, parse_score
from examlake.operators.aggregates import count_by
from examlake.plans.records import (
    filter_complete_records,
    overall_score,
    filter_with_essay_score,
    with_report_state,
)
from examlake.sources.dataset import read_source, read_year

CUBE_DIMENSIONS = ("sg_uf_prova", "tp_faixa_etaria", "tp_sexo", "tp_escola")
BACKGROUND_FIELDS = ("q002", "q006", "q025", "tp_cor_raca")


def essay_cube(
    records: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute the candidate count and mean essay score for every subset of the dimensions.

    `rolled_up` is a bitmask of the rolled-up dimensions, with the first as the most significant
    bit. Records are pre-aggregated at the finest grain to avoid replicating each one for every
    grouping set.
    """
    pre_aggregated = (
        records.withColumn("score", parse_score("nu_nota_redacao"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("rows"),
            F.count("score").alias("scores"),
            F.sum("score").alias("points"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("candidates"),
        F.try_divide(F.sum("points"), F.sum("scores")).alias("media_redacao"),
    )
    return cube.select("rolled_up", *dimensions, "candidates", "media_redacao")


def age_pyramids(records: DataFrame) -> DataFrame:
    """Compute candidate counts by sex and the cumulative share for each state and age band."""
    max_band = len(AGE_BAND_LABELS)
    sex_conditions = {
        "female": F.col("tp_sexo") == "F",
        "male": F.col("tp_sexo") == "M",
    }
    candidates = with_report_state(records).select(
        "uf_prova",
        parse_digits("tp_faixa_etaria").alias("own_band"),
        first_true_label(sex_conditions, "unknown_sex").alias("sex"),
    )
    source_band = F.col("own_band")
    target_band = F.col("age_band")
    counts = count_by(
        candidates.filter(source_band.between(1, max_band)), candidates.columns
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Explode the counts across all bands to get empty bands and cumulative shares in one step.
    return (
        counts.withColumn("age_band", F.explode(F.sequence(F.lit(1), F.lit(max_band))))
        .groupBy("uf_prova", "age_band")
        .agg(
            *(
                count_where((source_band == target_band) & (F.col("sex") == sex)).alias(
                    sex
                )
                for sex in (*sex_conditions, "unknown_sex")
            ),
            (count_where(source_band <= target_band) / F.sum("count")).alias(
                "cumulative_share"
            ),
        )
    )


def scores_by_background(
    records: DataFrame,
    code_labels: DataFrame,
    fields: Sequence[str] = BACKGROUND_FIELDS,
) -> DataFrame:
    """Compute the overall score's mean and standard deviation per field and code, with labels."""
    score_stats = (
        filter_complete_records(records)
        .withColumn("overall", overall_score())
        .unpivot(["overall"], list(fields), "field_name", "code")
        .groupBy("field_name", "code")
        .agg(
            F.count("*").alias("candidates"),
            F.avg("overall").alias("mean_score"),
            F.stddev_samp("overall").alias("stddev_score"),
        )
    )
    return score_stats.join(code_labels, ["field_name", "code"], "left").select(
        "field_name", "code", "code_label", "candidates", "mean_score", "stddev_score"
    )


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates and average essay scores by state, age, sex and school, with subtotals."""
    return essay_cube(filter_with_essay_score(read_year(spark, data_dir)))


def age_sex_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the age-sex pyramid for each state."""
    return age_pyramids(filter_with_essay_score(read_year(spark, data_dir)))


def background_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores by income, parental education, home internet access and ethnic group."""
    code_labels = read_source(spark, data_dir, "code_labels")
    return scores_by_background(read_year(spark, data_dir), code_labels)
