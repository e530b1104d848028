"""Score history per registration and point-in-time essay score aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.functions.parsing import parse_score
from examlake.operators.cleaning import union_all
from examlake.operators.ordered import number_in_order
from examlake.operators.skew import lookup_join
from examlake.plans.corrections.feed import DECISION_ORDER, is_applicable, is_update
from examlake.plans.records import filter_with_essay_score, with_numeric_scores
from examlake.schema import SCORE_COLUMNS
from examlake.sources.dataset import read_corrections, read_year
from examlake.sources.lake import Lake
from examlake.sources.scratch import materialize


def build_score_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each update's scores, version number and validity period."""
    changes = (
        corrections.filter(is_applicable())
        .select("nu_inscricao", "change_type", *DECISION_ORDER, *SCORE_COLUMNS)
        .distinct()
    )
    numbered = number_in_order(materialize(changes), "nu_inscricao", DECISION_ORDER)
    return with_numeric_scores(numbered.filter(is_update())).select(
        "correction_id",
        "nu_inscricao",
        F.col("position").cast("int").alias("version_no"),
        F.col("changed_at").alias("valid_from"),
        F.col("successor.changed_at").alias("valid_to"),
        *SCORE_COLUMNS,
    )


def essay_means_by_month(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute state mean essay scores as of the end of each month with a published correction.

    Each original record and each change is valid for one range of months. Records are scanned
    once and pre-aggregated by state and range, so only the aggregates are exploded by month.
    """
    # Safe to collect: at most one row per calendar month.
    months = [
        month
        for (month,) in corrections.select(_month_published()).distinct().collect()
    ]
    versions = materialize(_build_monthly_versions(corrections))
    first_changes = versions.filter("is_first").select(
        "nu_inscricao", F.col("since").alias("until")
    )
    original_scores = filter_with_essay_score(records).select(
        "nu_inscricao", "sg_uf_prova", parse_score("nu_nota_redacao").alias("score")
    )
    period_totals = (
        union_all(
            [lookup_join(original_scores, first_changes, ["nu_inscricao"]), versions]
        )
        .groupBy(F.col("sg_uf_prova").alias("uf_prova"), "since", "until")
        .agg(F.count("score").alias("scores"), F.sum("score").alias("points"))
        .filter(F.col("scores") > 0)
    )
    month = F.col("month")
    since = F.col("since")
    until = F.col("until")
    return (
        period_totals.withColumn("month", F.explode(F.lit(months).cast("array<int>")))
        .filter(
            (since.isNull() | (since <= month)) & (until.isNull() | (month < until))
        )
        .groupBy(F.date_from_unix_date(month).alias("month_start"), "uf_prova")
        .agg(
            F.sum("scores").alias("candidates"),
            (F.sum("points") / F.sum("scores")).alias("media_redacao"),
        )
    )


def _month_published() -> Column:
    return F.unix_date(F.trunc(F.col("published_at").cast("date"), "month"))


def _build_monthly_versions(corrections: DataFrame) -> DataFrame:
    """Version each registration's state and essay score by publication month, as [since, until).

    Changes are first reduced to one per month, which bounds each registration's window partition.
    """
    score = F.when(is_update(), parse_score("nu_nota_redacao")).alias("score")
    monthly_changes = (
        corrections.filter(is_applicable())
        .groupBy("nu_inscricao", _month_published().alias("since"))
        .agg(F.max(F.struct(*DECISION_ORDER, "sg_uf_prova", score)).alias("latest"))
    )
    month_window = Window.partitionBy("nu_inscricao").orderBy("since")
    return monthly_changes.withColumns(
        {
            "latest": F.max("latest").over(month_window),
            "until": F.lead("since").over(month_window),
            "is_first": F.row_number().over(month_window) == 1,
        }
    ).select(
        "nu_inscricao",
        "since",
        "until",
        "is_first",
        "latest.sg_uf_prova",
        "latest.score",
    )


def correction_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish every corrected version of a registration's scores with its validity period."""
    lake = lake or Lake.scratch(spark)
    versions = build_score_history(read_corrections(spark, data_dir))
    return lake.table(lake.gold, "correction_history").publish(versions)


def state_essay_means_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's mean essay score as of each month end."""
    return essay_means_by_month(
        read_year(spark, data_dir), read_corrections(spark, data_dir)
    )
