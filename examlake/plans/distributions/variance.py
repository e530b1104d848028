"""Hierarchical variance decomposition of candidate scores."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.logic import count_true
from examlake.operators.cleaning import drop_incomplete
from examlake.operators.skew import lookup_join
from examlake.plans.records import aggregate_by_subject, with_numeric_scores
from examlake.sources.dataset import read_year
from examlake.sources.scratch import materialize

_HIERARCHY_COLUMNS = {
    "state": "sg_uf_prova",
    "city": "co_municipio_prova",
    "school": "co_escola",
}


def decompose_variance(records: DataFrame) -> DataFrame:
    """Decompose each subject's score variance into state, city, school and within-school shares.

    A level's share is based on how much it increases the between-group sum of squares.
    Records are pre-aggregated by school and subject, and only those aggregates are rolled up.
    """
    columns = list(_HIERARCHY_COLUMNS.values())
    school_stats = aggregate_by_subject(
        with_numeric_scores(drop_incomplete(records, ["co_escola"])),
        columns,
        lambda score: [
            F.count(score).alias("scores"),
            F.avg(score).alias("mean"),
            F.when(
                F.min(score) < F.max(score), F.var_pop(score) * F.count(score)
            ).alias("within"),
            F.min(score).alias("lowest"),
            F.max(score).alias("highest"),
        ],
    ).filter(F.col("scores") > 0)
    school_stats = materialize(school_stats)
    score_sum = F.col("scores") * F.col("mean")
    subject_stats = school_stats.groupBy("subject").agg(
        (F.sum(score_sum) / F.sum("scores")).alias("centre"),
        (F.min("lowest") < F.max("highest")).alias("varies"),
    )
    deviation = F.when(F.col("varies"), score_sum - F.col("scores") * F.col("centre"))
    grouping_sets = [
        ["subject", *columns[:depth]] for depth in range(1, len(columns) + 1)
    ]
    group_stats = (
        lookup_join(school_stats, subject_stats, ["subject"])
        .groupingSets(grouping_sets, "subject", *columns)
        .agg(
            count_true(F.grouping(name) == 0 for name in columns).alias("depth"),
            F.sum("scores").alias("scores"),
            (F.sum(deviation) ** 2 / F.sum("scores")).alias("between"),
            F.sum("within").alias("within"),
        )
    )

    def sum_at_depth(depth: int, name: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("depth") == depth, F.col(name))))

    explained = [sum_at_depth(depth, "between") for depth in range(len(columns) + 1)]
    explained.append(explained[-1] + sum_at_depth(1, "within"))
    components = (
        F.greatest(finer - coarser, F.lit(0)) for coarser, finer in pairwise(explained)
    )
    return group_stats.groupBy("subject").agg(
        sum_at_depth(1, "scores").alias("score_count"),
        *(
            F.try_divide(component, explained[-1]).alias(f"{level}_share")
            for level, component in zip([*_HIERARCHY_COLUMNS, "within"], components)
        ),
    )


def score_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the state, city, school and within-school shares of each subject's score variance."""
    return decompose_variance(read_year(spark, data_dir))
