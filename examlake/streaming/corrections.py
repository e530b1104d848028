"""Streaming consumers of the correction feed. Late data is always accepted, so none uses a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.exact import exact_sum
from examlake.operators.skew import lookup_join, anti_join
from examlake.plans.corrections.feed import (
    is_applicable,
    is_update,
    is_withdrawal,
    get_latest_changes,
)
from examlake.plans.records import unpivot_subject_scores, with_numeric_scores
from examlake.schema import CORE_COLUMNS, SCORE_COLUMNS, SUBJECTS
from examlake.sources.dataset import read_year
from examlake.sources.lake import AnyPartitionedTable, Lake
from examlake.sources.scratch import cached
from examlake.sources.slots import (
    cluster_by_slot,
    read_matching_slots,
    slot_for_key,
    collect_batch_slots,
)
from examlake.sources.tables import null_safe_isin
from examlake.sources.versioned import VersionedTable
from examlake.streaming.feeds import deduplicate_stream, start_query, stream_source
from examlake.streaming.totals import add_to_totals

LATE_AFTER_HOURS = 24
ALERT_THRESHOLD_POINTS = 100

_NUM_BUCKETS = 32


def _corrected_records_table(lake: Lake) -> AnyPartitionedTable:
    return lake.partitioned_table(lake.silver, "live_corrections", "bucket")


def start_correction_upserts(
    corrections: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each registration's latest correction and deletes withdrawn records.

    The query state holds the latest change per registration, including withdrawals. The table is
    partitioned by a hash of the registration, and each batch rewrites only the affected buckets.
    """
    table, (key, *value_columns) = _corrected_records_table(lake), CORE_COLUMNS
    columns = [
        key,
        "correction_id",
        "changed_at",
        *value_columns,
        slot_for_key(key, _NUM_BUCKETS).alias("bucket"),
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as latest_df:
            buckets = collect_batch_slots(latest_df, key, _NUM_BUCKETS)
            updates_df = latest_df.filter(is_update()).select(columns)
            if not table.is_stored():
                table.overwrite(updates_df.limit(0))
            existing_df = batch_df.sparkSession.read.load(
                table.path, table.file_format, updates_df.schema
            )
            unchanged_df = anti_join(
                existing_df.filter(null_safe_isin("bucket", buckets)),
                latest_df.select(key),
            )
            table.replace_partitions(
                buckets, updates_df.union(unchanged_df).hint("rebalance", "bucket")
            )
        table.register(updates_df.schema)

    writer = (
        get_latest_changes(corrections)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start_query(lake.spark, writer, table.path, interval, growing_state=True)


def read_corrected_records(lake: Lake) -> DataFrame:
    """Read the corrected records as of the last completed batch."""
    return _corrected_records_table(lake).read_files().drop("bucket")


def _daily_counts_table(lake: Lake) -> VersionedTable:
    return lake.versioned_table(lake.gold, "live_correction_counts")


def start_daily_counts(
    corrections: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts messages, withdrawals and late messages by change date and state."""
    totals_table = _daily_counts_table(lake)
    group_keys = ["change_day", "uf_prova"]
    deadline = F.col("changed_at") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
    messages_df = corrections.select(
        "correction_id",
        F.col("changed_at").cast("date").alias("change_day"),
        F.col("sg_uf_prova").alias("uf_prova"),
        is_withdrawal().alias("is_withdrawal"),
        (F.col("published_at") > deadline).alias("is_late"),
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*group_keys).agg(
            F.count("*").alias("correction_count"),
            F.count_if("is_withdrawal").alias("withdrawals"),
            F.count_if("is_late").alias("late_count"),
        )
        add_to_totals(totals_table, counts_df, batch_id, group_keys)

    writer = (
        deduplicate_stream(messages_df)
        .writeStream.outputMode("update")
        .foreachBatch(update_totals)
    )
    return start_query(
        lake.spark, writer, totals_table.path, interval, growing_state=True
    )


def read_daily_counts(lake: Lake) -> DataFrame:
    """Read the daily counts as of the last completed batch."""
    return _daily_counts_table(lake).read()


def build_max_score_lookup(records: DataFrame) -> DataFrame:
    """Return each registration's maximum score per subject, clustered for small-batch lookups."""
    max_exprs = (
        F.max(name).alias(subject) for name, subject in zip(SCORE_COLUMNS, SUBJECTS)
    )
    max_scores_df = with_numeric_scores(records).groupBy("nu_inscricao").agg(*max_exprs)
    return cluster_by_slot(max_scores_df, "nu_inscricao")


def find_large_score_changes(
    updates_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Return updated scores that differ from the baseline by at least `ALERT_THRESHOLD_POINTS`.

    `baseline_df` must have one row per registration.
    """
    baseline_score = F.coalesce(
        *(F.when(F.col("subject") == name, F.col(name)) for name in SUBJECTS)
    )
    new_scores_df = unpivot_subject_scores(updates_df, "correction_id", "nu_inscricao")
    return (
        lookup_join(new_scores_df, baseline_df, ["nu_inscricao"], "inner")
        .withColumns({"filed_score": baseline_score, "new_score": F.col("score")})
        .filter(
            F.abs(exact_sum([F.col("new_score"), -F.col("filed_score")]))
            >= ALERT_THRESHOLD_POINTS
        )
        .select("correction_id", "subject", "nu_inscricao", "filed_score", "new_score")
    )


def _alerts_table(lake: Lake) -> AnyPartitionedTable:
    return lake.partitioned_table(lake.gold, "live_score_alerts", "batch_id")


def start_score_alerts(
    corrections: DataFrame, records: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends an alert for each large score change relative to `records`.

    The records are aggregated into a baseline score table only if it does not exist yet, and each
    batch reads only the slots matching its keys. Each batch overwrites its own partition of the
    alerts table, so replays are idempotent.
    """
    alerts_table = _alerts_table(lake)
    baseline_table = lake.table(lake.silver, "filed_scores")
    if not baseline_table.is_stored():
        baseline_table.publish(build_max_score_lookup(records))
    baseline_df = baseline_table.read_files()
    join_key = "nu_inscricao"

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            pruned_df = read_matching_slots(baseline_df, updates_df, join_key)
            matched_df = lookup_join(
                pruned_df,
                updates_df.select(join_key).distinct(),
                [join_key],
                "left_semi",
            )
            with cached(matched_df):
                alerts_df = find_large_score_changes(updates_df, matched_df).withColumn(
                    "batch_id", F.lit(batch_id)
                )
                alerts_table.overwrite_partition(batch_id, alerts_df)
        alerts_table.register(alerts_df.schema)

    updates_df = corrections.filter(is_applicable() & is_update())
    deduplicated_df = deduplicate_stream(
        updates_df.select("correction_id", join_key, *SCORE_COLUMNS)
    )
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(write_alerts)
    return start_query(
        lake.spark, writer, alerts_table.path, interval, growing_state=True
    )


def read_score_alerts(lake: Lake) -> DataFrame:
    """Read all alerts raised so far."""
    return _alerts_table(lake).read_files().drop("batch_id")


def stream_corrections_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the available corrections, which may be out of order, and return the current records."""
    lake = lake or Lake.scratch(spark)
    start_correction_upserts(
        stream_source(spark, data_dir, "corrections"), lake
    ).awaitTermination()
    return read_corrected_records(lake)


def stream_correction_daily_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update and return the counts of changes, withdrawals and late messages per day and state."""
    lake = lake or Lake.scratch(spark)
    start_daily_counts(
        stream_source(spark, data_dir, "corrections"), lake
    ).awaitTermination()
    return read_daily_counts(lake)


def stream_score_change_alerts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Raise an alert for every score that a correction changes by 100 points or more."""
    lake = lake or Lake.scratch(spark)
    corrections = stream_source(spark, data_dir, "corrections")
    start_score_alerts(corrections, read_year(spark, data_dir), lake).awaitTermination()
    return read_score_alerts(lake)
