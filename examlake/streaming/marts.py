"""Data marts updated incrementally from a stream of exam records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.operators.cleaning import union_all
from examlake.plans.layers.gold import build_gold_rows
from examlake.plans.marts.counts import count_by_age_and_sex
from examlake.plans.records import filter_complete_records, with_report_state
from examlake.schema import (
    CURRENT_YEAR,
    REPORT_MEAN_NAMES,
    SCORE_COLUMNS,
    SUBJECTS,
    YEARS,
    yearly_table,
)
from examlake.sources.lake import Lake
from examlake.sources.versioned import VersionedTable
from examlake.streaming.feeds import deduplicate_stream, start_query, stream_source
from examlake.streaming.totals import add_to_totals


def _age_sex_counts_table(lake: Lake) -> VersionedTable:
    return lake.versioned_table(lake.gold, "live_age_sex")


def start_age_sex_mart(
    records: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts records by year, age band and sex. State is one count per group."""
    mart = _age_sex_counts_table(lake)
    counts_df = count_by_age_and_sex(build_gold_rows(records))
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda totals_df, batch_id: mart.publish(totals_df, batch_id=batch_id)
    )
    return start_query(lake.spark, writer, mart.path, interval)


def read_age_sex_mart(lake: Lake) -> DataFrame:
    """Read the age and sex counts as of the last completed batch."""
    return _age_sex_counts_table(lake).read()


def _state_scores_table(lake: Lake) -> VersionedTable:
    return lake.versioned_table(lake.gold, "live_state_scores")


def start_state_score_mart(
    records: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains mean scores per state over deduplicated complete records.

    The table stores `candidates`, the five means and the running sums they are derived from.
    """
    mart = _state_scores_table(lake)
    complete_df = with_report_state(filter_complete_records(records))
    deduplicated_df = deduplicate_stream(
        complete_df.select("nu_inscricao", "uf_prova", *SCORE_COLUMNS)
    )
    sum_exprs = [
        F.sum(name).alias(f"sum_{subject}")
        for name, subject in zip(SCORE_COLUMNS, SUBJECTS)
    ]
    mean_exprs = {
        mean_name: F.col(f"sum_{subject}") / F.col("candidates")
        for mean_name, subject in zip(REPORT_MEAN_NAMES, SUBJECTS)
    }

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        state_sums_df = batch_df.groupBy("uf_prova").agg(
            F.count("*").alias("candidates"), *sum_exprs
        )
        add_to_totals(mart, state_sums_df, batch_id, ["uf_prova"], mean_exprs)

    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        update_totals
    )
    return start_query(lake.spark, writer, mart.path, interval, growing_state=True)


def read_state_score_mart(lake: Lake) -> DataFrame:
    """Read each state's candidate count and five mean scores as of the last completed batch."""
    return (
        _state_scores_table(lake)
        .read()
        .select("uf_prova", "candidates", *REPORT_MEAN_NAMES)
    )


def stream_mart_age_sex(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the age and sex counts using the records of all years."""
    lake = lake or Lake.scratch(spark)
    records = union_all(
        stream_source(spark, data_dir, yearly_table(year)) for year in YEARS
    )
    start_age_sex_mart(records, lake).awaitTermination()
    return read_age_sex_mart(lake)


def stream_mart_state_scores(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the mean scores per state from a feed that may contain duplicates."""
    lake = lake or Lake.scratch(spark)
    records = stream_source(spark, data_dir, yearly_table(CURRENT_YEAR))
    start_state_score_mart(records, lake).awaitTermination()
    return read_state_score_mart(lake)
