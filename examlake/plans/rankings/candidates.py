"""Ranking candidates by the total of their five scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.operators.ordered import rank_from_top
from examlake.plans.records import (
    filter_complete_records,
    total_score,
    with_report_state,
)
from examlake.sources.dataset import read_year
from examlake.sources.scratch import materialize

# For N up to 1000, Spark's window group limit keeps each task's top N per state before the shuffle.
TOP_N_PER_STATE = 100


def _compute_total_scores(records: DataFrame, location_col: str) -> DataFrame:
    return filter_complete_records(records).select(
        F.col("nu_inscricao").alias("inscricao"),
        location_col,
        total_score().alias("total_score"),
    )


def get_top_candidates_per_state(
    records: DataFrame, top_n: int = TOP_N_PER_STATE
) -> DataFrame:
    """Return the top N candidates per state, deduplicated to each candidate's highest total."""
    rank_window = Window.partitionBy("uf_prova").orderBy(
        F.desc("total_score"), "inscricao"
    )
    return (
        _compute_total_scores(with_report_state(records), "uf_prova")
        .groupBy("uf_prova", "inscricao")
        .agg(F.max("total_score").alias("total_score"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("uf_prova", "place", "inscricao", "total_score")
    )


def rank_candidates(records: DataFrame) -> DataFrame:
    """Compute the national rank, exam city rank and percentile of each complete record."""
    totals = materialize(_compute_total_scores(records, "co_municipio_prova"))
    count_at_or_below = F.col("overall_rows") - F.col("overall_rank") + 1
    return rank_from_top(totals, "total_score", "co_municipio_prova").select(
        *totals.columns,
        F.col("overall_rank").alias("national_rank"),
        F.col("group_rank").alias("city_rank"),
        (100 * count_at_or_below / F.col("overall_rows")).alias("percentile"),
    )


def top_candidates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 candidates in each state by total score."""
    return get_top_candidates_per_state(read_year(spark, data_dir))


def candidate_national_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's national rank, percentile and rank within their exam city."""
    return rank_candidates(read_year(spark, data_dir))
