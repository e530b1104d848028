"""Incrementally apply corrections to the city count mart without a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.concurrency import map_concurrently
from examlake.operators.aggregates import count_by, max_row_by
from examlake.operators.cleaning import union_all
from examlake.operators.skew import lookup_join
from examlake.plans.corrections.feed import (
    DECISION_ORDER,
    is_update,
    get_latest_changes,
)
from examlake.plans.layers.gold import build_gold_rows, to_gold
from examlake.plans.marts.counts import CITY_CODE_KEYS
from examlake.sources.dataset import read_corrections, read_year
from examlake.sources.lake import AnyPartitionedTable, Lake
from examlake.sources.scratch import cached
from examlake.sources.slots import cluster_by_slot, read_matching_slots
from examlake.sources.tables import Table
from examlake.sources.versioned import VersionedTable


def count_mart_table(lake: Lake) -> VersionedTable:
    """Return the count mart table, which gets a new version for each batch of corrections."""
    return lake.versioned_table(lake.gold, "mart_corrected_counts")


def _initial_membership_table(lake: Lake) -> Table:
    """Return the table mapping each registration to its groups in the initial mart version."""
    return lake.table(lake.gold, "mart_corrected_counts_members")


def _change_log_table(lake: Lake, log_type: str) -> AnyPartitionedTable:
    """Return the log of "applied" changes or "changed" groups, partitioned by mart version."""
    return lake.partitioned_table(
        lake.gold, f"mart_corrected_counts_{log_type}", "version"
    )


def initialize_count_mart(lake: Lake, gold: DataFrame) -> None:
    """Publish the initial mart version from a full count of gold, with no corrections applied."""
    if count_mart_table(lake).is_stored():
        raise FileExistsError(f"{count_mart_table(lake).path} has been started already")
    by_registration = count_by(gold, ["inscricao", *CITY_CODE_KEYS])
    members = _initial_membership_table(lake).publish(
        cluster_by_slot(by_registration, "inscricao")
    )
    count_mart_table(lake).publish(_sum_counts([members]))


def update_count_mart(lake: Lake, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the mart and return the changed groups with before and after counts.

    A change moves one registration out of its initial groups or, if it was already corrected, out
    of its previous change's group. Changes are logged under the target version and only count as
    applied once that version is published, which gives exactly-once semantics across restarts.
    """
    mart = count_mart_table(lake)
    counts = mart.read()
    version = mart.latest().number + 1
    with (
        cached(_get_latest_group_changes(corrections)) as incoming,
        cached(
            _filter_pending_changes(
                incoming, _change_log_table(lake, "applied"), version
            )
        ) as pending,
        cached(
            _compute_count_deltas(pending, _initial_membership_table(lake).read_files())
        ) as deltas,
    ):
        rows_by_log = {
            _change_log_table(lake, "applied"): cluster_by_slot(
                pending.drop("previous"), "inscricao"
            ),
            _change_log_table(lake, "changed"): _apply_count_deltas(counts, deltas),
        }

        def write_log_partition(log: AnyPartitionedTable) -> DataFrame:
            log.overwrite_partition(version, rows_by_log[log])
            log.register()
            return log.read().filter(F.col("version") == version).drop("version")

        _, changed = map_concurrently(lake.spark, write_log_partition, rows_by_log)

    unchanged = lookup_join(
        counts, changed.select(*CITY_CODE_KEYS), CITY_CODE_KEYS, "left_anti"
    )
    mart.publish(
        unchanged.union(changed.drop("count_before").filter("count_after > 0"))
    )
    return changed


def _get_latest_group_changes(corrections: DataFrame) -> DataFrame:
    """Return each registration's latest change with its group keys and an `is_counted` flag."""
    is_counted = is_update() & F.col("nu_nota_redacao").isNotNull()
    return to_gold(get_latest_changes(corrections)).select(
        "inscricao",
        *DECISION_ORDER,
        "change_type",
        is_counted.alias("is_counted"),
        *CITY_CODE_KEYS,
    )


def _filter_pending_changes(
    incoming: DataFrame, log: AnyPartitionedTable, version: int
) -> DataFrame:
    """Drop stale or already applied changes, and attach the superseded change as `previous`."""
    applied = incoming.limit(0)
    if log.is_stored():
        published = log.read_files().filter(F.col("version") < version).drop("version")
        applied = read_matching_slots(published, incoming, "inscricao")
    previous = max_row_by(applied, "inscricao", DECISION_ORDER)
    previous_order = F.struct(*(f"previous.{name}" for name in DECISION_ORDER))
    return incoming.join(
        previous.select("inscricao", F.struct("*").alias("previous")),
        "inscricao",
        "left",
    ).filter(F.col("previous").isNull() | (F.struct(*DECISION_ORDER) > previous_order))


def _compute_count_deltas(pending: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the net change in `count` per group, omitting zero deltas."""
    first_change_keys = pending.filter(F.col("previous").isNull()).select("inscricao")
    slot_members = read_matching_slots(members, first_change_keys, "inscricao")
    initial_groups = lookup_join(
        slot_members, first_change_keys, ["inscricao"], "inner"
    )
    deltas = [
        initial_groups.withColumn("count", -F.col("count")),
        pending.select("previous.*")
        .filter("is_counted")
        .withColumn("count", F.lit(-1)),
        pending.filter("is_counted").withColumn("count", F.lit(1)),
    ]
    return _sum_counts(deltas).filter("count != 0")


def _apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    affected_counts = lookup_join(
        counts, deltas.drop("count"), CITY_CODE_KEYS, "left_semi"
    )
    count_before = F.zeroifnull(F.sum("before")).alias("count_before")
    return (
        union_all([affected_counts.withColumn("before", F.col("count")), deltas])
        .groupBy(*CITY_CODE_KEYS)
        .agg(count_before, F.sum("count").alias("count_after"))
    )


def _sum_counts(dfs: list[DataFrame]) -> DataFrame:
    combined = union_all(df.select(*CITY_CODE_KEYS, "count") for df in dfs)
    return combined.groupBy(*CITY_CODE_KEYS).agg(F.sum("count").alias("count"))


def mart_counts_incremental(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply corrections to the stored count mart and report the changed groups."""
    lake = lake or Lake.scratch(spark)
    if not count_mart_table(lake).is_stored():
        initialize_count_mart(lake, build_gold_rows(read_year(spark, data_dir)))
    return update_count_mart(lake, read_corrections(spark, data_dir))
