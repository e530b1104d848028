"""Publish all marts from the corrected gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.cleaning import union_all
from examlake.plans.corrections.merge import gold_corrections_merge
from examlake.plans.marts.published import (
    ALL_MARTS,
    CITY_CODES,
    COMPLETE_SCORES,
    SCHOOL_CITY,
    STATE_SCORES,
    publish_marts,
)
from examlake.plans.records import with_report_state
from examlake.schema import REPORT_MEAN_NAMES
from examlake.sources.lake import Lake


def read_published_state_metrics(lake: Lake) -> DataFrame:
    """Combine metrics from the registered marts into one row per state for reconciliation."""
    mart_dfs = [
        SCHOOL_CITY.table(lake).read().select("uf_prova", "total"),
        with_report_state(CITY_CODES.table(lake).read()).select("uf_prova", "count"),
        COMPLETE_SCORES.table(lake)
        .read()
        .select("uf_prova", F.lit(True).alias("extracted")),
        STATE_SCORES.table(lake).read(),
    ]
    return (
        union_all(mart_dfs)
        .groupBy("uf_prova")
        .agg(
            F.count("total").alias("school_city_cells"),
            F.sum("total").alias("school_city_total"),
            F.count("count").alias("city_code_cells"),
            F.sum("count").alias("city_code_total"),
            F.count("extracted").alias("extract_rows"),
            *(F.max(name).alias(name) for name in REPORT_MEAN_NAMES),
        )
    )


def corrected_marts_publish(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the corrections, republish all marts from gold, and report per-state metrics."""
    lake = lake or Lake.scratch(spark)
    gold_corrections_merge(spark, data_dir, lake)
    publish_marts(lake, ALL_MARTS)
    return read_published_state_metrics(lake)
