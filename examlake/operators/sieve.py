"""A fixed-size Bloom filter for pruning non-matching rows before a shuffle.

The filter holds at most `SLOTS` 64-bit words, so it is always safe to broadcast. It allows false
positives but no false negatives; a very large key set only makes it less selective.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 19

# A hash's low bits select its slot, and the six bits at each offset select one bit in that slot.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def bloom_semi_join(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Return all rows that match `keys` on `columns`, plus possible false positives."""
    return _probe_bloom_filter(rows, keys, F.xxhash64(*columns), "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Return the rows that `bloom_semi_join` filters out, which are guaranteed to have no match."""
    return _probe_bloom_filter(rows, keys, F.xxhash64(*columns), "left_anti")


def attach(
    rows: DataFrame, table: DataFrame, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Left join on a key that is unique on both sides, avoiding a shuffle for most unmatched rows.

    `table` is read twice unless `keys` provides a cheaper DataFrame containing all its join keys.
    """
    keys = table if keys is None else keys
    joined = bloom_semi_join(rows, keys, key).join(table.hint("merge"), key, "left")
    return joined.unionByName(
        bloom_anti_join(rows, keys, key), allowMissingColumns=True
    )


def build_bloom_filter(
    hashes: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter from well-mixed hashes and return a probe function for use in tasks."""
    populated_slots = _build_slots(hashes, F.col(column)).toArrow()
    slots = np.zeros(SLOTS, np.int64)
    slots[populated_slots["_slot"].to_numpy()] = populated_slots["_bits"].to_numpy()

    def probe(keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        bits = slots[keys & (len(slots) - 1)]
        candidates = np.flatnonzero(bits)
        for shift in _HASH_BIT_OFFSETS:
            candidates = candidates[
                bits[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

    return probe


def _probe_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: Column, how: str
) -> DataFrame:
    has_bits = F.col("_bits").bitwiseAND(_bits(key)) == _bits(key)
    return rows.join(
        F.broadcast(_build_slots(keys, key)),
        [F.col("_slot") == _slot(key), has_bits],
        how,
    )


def _build_slots(keys: DataFrame, key: Column) -> DataFrame:
    return keys.groupBy(_slot(key).alias("_slot")).agg(
        F.bit_or(_bits(key)).alias("_bits")
    )


def _slot(key: Column) -> Column:
    return key.bitwiseAND(SLOTS - 1)


def _bits(key: Column) -> Column:
    positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_OFFSETS
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
