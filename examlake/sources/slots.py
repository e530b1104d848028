"""Cluster a large table by key hash to enable data skipping for small batches of keys.

Each key hashes to one of `SLOTS` buckets (slots), and the table is stored sorted by slot. Filtering
on a batch's slots lets the columnar reader skip the row groups and pages of all other slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.sources.tables import null_safe_isin

SLOTS = 1 << 12


def slot_for_key(key: str, num_slots: int = SLOTS) -> Column:
    """Return an expression that hashes the key column to a slot."""
    return F.pmod(F.xxhash64(key), F.lit(num_slots)).cast("int")


def collect_batch_slots(
    batch_df: DataFrame, key: str, num_slots: int = SLOTS
) -> list[int]:
    """Collect the distinct slots of a batch's keys to the driver (at most `num_slots` values)."""
    return [
        slot
        for (slot,) in batch_df.select(slot_for_key(key, num_slots))
        .distinct()
        .collect()
    ]


def cluster_by_slot(df: DataFrame, key: str) -> DataFrame:
    """Add a `slot` column and cluster by it for writing. A key's rows may span several tasks."""
    slotted_df = df.withColumn("slot", slot_for_key(key))
    return slotted_df.hint("rebalance", "slot").sortWithinPartitions("slot")


def read_matching_slots(
    table_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the table rows that share a slot with any key in the batch."""
    return table_df.filter(
        null_safe_isin("slot", collect_batch_slots(batch_df, key))
    ).drop("slot")
