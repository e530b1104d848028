"""Approximate aggregations using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.logic import first_true_label
from examlake.operators.frequent import find_frequent_keys
from examlake.plans.records import (
    aggregate_by_subject,
    filter_with_essay_score,
    with_numeric_scores,
    with_report_state,
)
from examlake.sources.dataset import read_all_years, read_year
from examlake.sources.lake import Lake

ESTIMATED_PERCENTS = (10, 50, 90)
PROFILE_KEYS = (
    "co_municipio_prova",
    "tp_faixa_etaria",
    "tp_sexo",
    "tp_st_conclusao",
    "tp_escola",
)
FREQUENT_SHARE = 0.002

# The KLL sketch is exact up to this many scores; beyond that, its rank error is about 0.3%.
_QUANTILE_SKETCH_SIZE = 1000
# 2^14 registers give distinct counts a standard error of 0.8% in at most 16 kB.
_SKETCH_BITS = 14
_DISTINCT_COUNT_COLUMNS = {"registrations": "nu_inscricao", "schools": "co_escola"}


def estimate_city_quantiles(records: DataFrame) -> DataFrame:
    """Return score counts and approximate quantiles per file year, exam city and subject."""
    probabilities = [percent / 100 for percent in ESTIMATED_PERCENTS]
    sketches = aggregate_by_subject(
        with_numeric_scores(records),
        ["file_year", "co_municipio_prova"],
        lambda score: [
            F.count(score).alias("score_count"),
            F.kll_sketch_agg_double(score, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        ],
    )
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.lit(probabilities))
    quantile_columns = {
        f"p{percent}": quantiles[i] for i, percent in enumerate(ESTIMATED_PERCENTS)
    }
    return (
        sketches.filter(F.col("score_count") > 0)
        .withColumns(quantile_columns)
        .drop("sketch")
    )


def build_state_sketches(records: DataFrame) -> DataFrame:
    """Build row counts and HLL sketches of registrations and schools per state and file year."""
    return (
        with_report_state(records)
        .groupBy("uf_prova", "file_year")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per state and year, per state, and overall."""
    levels = {
        "state_year": F.grouping("file_year") == 0,
        "state": F.grouping("uf_prova") == 0,
    }
    estimates = sketches.rollup("uf_prova", "file_year").agg(
        first_true_label(levels, "all").alias("summary_level"),
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return estimates.select("summary_level", *sketches.columns)


def approx_city_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per subject and exam city."""
    return estimate_city_quantiles(read_all_years(spark, data_dir))


def approx_distinct_candidates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store sketches per state and year, and estimate distinct registrations and schools."""
    lake = lake or Lake.scratch(spark)
    sketches = build_state_sketches(read_all_years(spark, data_dir))
    return estimate_distinct(lake.table(lake.gold, "state_sketches").publish(sketches))


def approx_frequent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent city and demographic combinations without counting every group."""
    frequent = find_frequent_keys(
        filter_with_essay_score(read_year(spark, data_dir)),
        PROFILE_KEYS,
        FREQUENT_SHARE,
    )
    return frequent.withColumnRenamed("count", "estimated_count")
