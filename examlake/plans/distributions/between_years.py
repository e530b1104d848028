"""Compare the full score distributions of two file years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.functions.exact import integer_divide, widen_count
from examlake.operators.cleaning import union_all
from examlake.operators.ordered import running_totals
from examlake.plans.records import unpivot_subject_scores, with_report_state
from examlake.schema import CURRENT_YEAR, PREVIOUS_YEAR
from examlake.sources.dataset import read_all_years
from examlake.sources.scratch import materialize

_SHARE_SLICES = 1024


def _cumulative_counts(
    scores: DataFrame, keys: Sequence[str], old_year: int, new_year: int
) -> DataFrame:
    """Count each score per group in both years (`old` and `new`) and add running totals."""
    frequencies = scores.groupBy(*keys, "score").agg(
        F.count_if(F.col("file_year") == old_year).alias("old"),
        F.count_if(F.col("file_year") == new_year).alias("new"),
    )
    return running_totals(materialize(frequencies), keys, ["score"], ["old", "new"])


def _share(count_column: str) -> Column:
    return F.try_divide(f"{count_column}_through", f"{count_column}_total")


def measure_drift(
    records: DataFrame, old_year: int = PREVIOUS_YEAR, new_year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per state and subject with scores in both years."""
    keys = ["uf_prova", "subject"]
    scores = unpivot_subject_scores(with_report_state(records), "file_year", "uf_prova")
    return (
        _cumulative_counts(scores, keys, old_year, new_year)
        .filter((F.col("old_total") > 0) & (F.col("new_total") > 0))
        .groupBy(*keys)
        .agg(
            F.sum("old").alias(f"count_{old_year}"),
            F.sum("new").alias(f"count_{new_year}"),
            F.max(F.abs(_share("old") - _share("new"))).alias("max_gap"),
        )
    )


def link_scores(
    records: DataFrame, old_year: int = PREVIOUS_YEAR, new_year: int = CURRENT_YEAR
) -> DataFrame:
    """Map each `new_year` score to the lowest `old_year` score at the same or a higher percentile.

    Both years' scores are sorted together by cumulative share, and each new score is matched to
    the next old score. Shares are bucketed into slices, and each old score is replicated to every
    slice its CDF step overlaps, so slices can be sorted independently. Shares are compared by
    cross-multiplication to keep the comparison exact.
    """
    scores = unpivot_subject_scores(records, "file_year")
    counts = materialize(_cumulative_counts(scores, ["subject"], old_year, new_year))
    old_score = f"score_{old_year}"
    new_score = f"score_{new_year}"

    def slice_index(count: Column, total_column: str) -> Column:
        return integer_divide(count * _SHARE_SLICES, F.col(total_column))

    old_cumulative = F.col("old_through")
    new_cumulative = F.col("new_through")
    overlapping_slices = F.sequence(
        slice_index(old_cumulative - F.col("old"), "old_total"),
        slice_index(old_cumulative, "old_total"),
    )
    old_cdf = counts.filter(F.col("old") > 0).select(
        "subject",
        F.explode(overlapping_slices).alias("slice"),
        (widen_count(old_cumulative) * widen_count(F.col("new_total"))).alias(
            "standing"
        ),
        F.col("score").alias(old_score),
    )
    new_cdf = counts.filter(F.col("new") > 0).select(
        "subject",
        slice_index(new_cumulative, "new_total").alias("slice"),
        (widen_count(new_cumulative) * widen_count(F.col("old_total"))).alias(
            "standing"
        ),
        F.col("score").alias(new_score),
        _share("new").alias("cumulative_share"),
    )
    at_or_above_window = Window.partitionBy("subject", "slice").orderBy(
        F.desc("standing")
    )
    return (
        union_all([new_cdf, old_cdf])
        .withColumn(old_score, F.min(old_score).over(at_or_above_window))
        .filter(F.col(new_score).isNotNull())
        .select("subject", new_score, "cumulative_share", old_score)
    )


def score_drift_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in the score distribution per state and subject."""
    return measure_drift(read_all_years(spark, data_dir))


def score_linking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each score to its previous-year equivalent using equipercentile linking."""
    return link_scores(read_all_years(spark, data_dir))
