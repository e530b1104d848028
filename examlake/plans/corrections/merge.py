"""Merge corrections into the stored gold table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from examlake.concurrency import map_concurrently
from examlake.operators.skew import lookup_join
from examlake.plans.corrections.feed import (
    filter_applicable_changes,
    is_applicable,
    get_latest_changes,
    merged_corrections,
)
from examlake.plans.layers.gold import (
    GOLD_COLUMN_RENAMES,
    apply_changes,
    ensure_gold,
    gold_table,
    changes_to_gold_rows,
)
from examlake.schema import CORE_COLUMNS
from examlake.sources.dataset import read_corrections, read_year
from examlake.sources.lake import Lake
from examlake.sources.scratch import cached
from examlake.sources.tables import Table, null_safe_isin

logger = logging.getLogger(__name__)


def correction_quarantine_table(lake: Lake) -> Table:
    """Return the deduplicated quarantine table for corrections that cannot be applied."""
    return lake.table(lake.silver, "quarantined_corrections")


def merge_corrections(lake: Lake, corrections: DataFrame) -> None:
    """Upsert and delete registrations in gold, recording each new row's `correction_id`.

    Each registration in the batch gets its latest change across all merges so far. The merge is
    therefore idempotent: batches can arrive out of order or be replayed, and a failed run can be
    retried. Only the year partitions that gain or lose a row are rewritten.
    """
    changes = filter_applicable_changes(corrections)
    change_log = merged_corrections(lake)
    rows_by_log = {
        change_log: changes,
        correction_quarantine_table(lake): corrections.filter(~is_applicable()),
    }
    map_concurrently(
        lake.spark, lambda log: _append_new_messages(log, rows_by_log[log]), rows_by_log
    )

    gold = gold_table(lake)
    existing = gold.read_files()
    with (
        cached(changes.select("nu_inscricao").distinct()) as batch_keys,
        cached(
            get_latest_changes(
                lookup_join(
                    change_log.read(), batch_keys, batch_keys.columns, "left_semi"
                )
            )
        ) as latest,
    ):
        existing_keys = existing.select("inscricao", "year")
        removed = lookup_join(
            existing_keys, batch_keys.toDF("inscricao"), ["inscricao"], "left_semi"
        )
        # Safe to collect: years have four digits, so cardinality is bounded.
        affected_years = (
            removed.select("year")
            .union(changes_to_gold_rows(latest).select("year"))
            .distinct()
        )
        years = [row.year for row in affected_years.collect()]
        logger.info("rewriting the years %s of gold", years)
        merged = apply_changes(existing.filter(null_safe_isin("year", years)), latest)
        gold.replace_partitions(years, merged)
    gold.register(merged.schema)


def _append_new_messages(log: Table, messages: DataFrame) -> None:
    new_messages = messages.distinct()
    if log.is_stored():
        new_messages = new_messages.join(log.read_files(), "correction_id", "left_anti")
    log.append(new_messages.select(messages.columns))


def gold_corrections_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge all corrections into gold and return the gold columns present in the feed."""
    lake = lake or Lake.scratch(spark)
    gold = ensure_gold(lake, read_year(spark, data_dir))
    merge_corrections(lake, read_corrections(spark, data_dir))
    renames = {**GOLD_COLUMN_RENAMES, "nu_ano": "year"}
    output_columns = [renames.get(name, name) for name in CORE_COLUMNS]
    return gold.read().select(*output_columns, "correction_id")
