"""Catalog recovery: verify that a lake can be queried again after its catalog is lost."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.concurrency import map_concurrently
from examlake.functions.parsing import parse_score
from examlake.functions.quoting import identifier
from examlake.operators.cleaning import union_with_label
from examlake.plans.corrections.merge import gold_corrections_merge
from examlake.plans.quality.validation import record_validation
from examlake.sources.lake import Lake
from examlake.streaming.corrections import (
    stream_corrections_upsert,
    stream_score_change_alerts,
)
from examlake.streaming.marts import stream_mart_state_scores

_TABLE_WRITING_JOBS = (
    gold_corrections_merge,
    record_validation,
    stream_corrections_upsert,
    stream_score_change_alerts,
    stream_mart_state_scores,
)

# Maps each table published by the jobs above to the score column used to verify it.
_CHECKED_SCORES = {
    "gold": "nu_nota_redacao",
    "quarantined_corrections": "nu_nota_redacao",
    "validated_records": "nu_nota_redacao",
    "quarantined_records": "nu_nota_redacao",
    "live_corrections": "nu_nota_redacao",
    "live_score_alerts": "new_score",
    "live_state_scores": "media_redacao",
}


def restore_catalog(lake: Lake, database_name: str) -> DataFrame:
    """Register all stored tables in another database, and query row counts and mean scores."""
    replace(lake, database_name=database_name).register_all()

    def summarize_table(name: str, column: str) -> DataFrame:
        df = lake.spark.sql(f"SELECT {column} FROM {identifier(database_name, name)}")
        score = (
            parse_score(column)
            if dict(df.dtypes)[column] == "string"
            else F.col(column)
        )
        return df.agg(F.count("*").alias("row_count"), F.avg(score).alias("mean_score"))

    return union_with_label(
        {
            name: summarize_table(name, column)
            for name, column in _CHECKED_SCORES.items()
        },
        "table_name",
    )


def lake_catalog_restore(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the batch and streaming tables, then restore their catalog entries from storage."""
    lake = lake or Lake.scratch(spark)
    lake.database.create()
    map_concurrently(spark, lambda job: job(spark, data_dir, lake), _TABLE_WRITING_JOBS)
    return restore_catalog(lake, f"{lake.database_name}_restored")
