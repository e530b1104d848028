"""Bitmasks of character positions in short strings. Bit 0 represents the first character."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_TEXT_LENGTH = 63


def matching_positions_mask(left: Column, right: Column, length: int) -> Column:
    """Return a bitmask of matching positions in two equal-length strings, padded to `length`.

    Spark would evaluate `zip_with` in interpreted mode, one character at a time. Comparing whole
    Arrow batches in NumPy is several times faster.
    """
    if length > _MAX_TEXT_LENGTH:
        raise ValueError(f"{length} positions do not fit in one number")

    def to_code_points(texts: pd.Series) -> np.ndarray:
        return texts.to_numpy(f"U{length}").view(np.uint32).reshape(-1, length)

    @F.pandas_udf("bigint")
    def compute_match_mask(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            (to_code_points(left) == to_code_points(right)) @ (1 << np.arange(length))
        )

    return compute_match_mask(left, right)


def char_positions_mask(text: Column, character: str) -> Column:
    """Return a bitmask of the positions of `character`, which must not be a digit."""
    masked_text = F.regexp_replace(F.reverse(text), f"[^{re.escape(character)}]", "0")
    return F.conv(F.translate(masked_text, character, "1"), 2, 10).cast("bigint")


def prefix_mask(count: Column) -> Column:
    """Return a bitmask with the lowest `count` bits set."""
    return F.bitwise_not(
        F.call_function("shiftleft", F.lit(-1).cast("bigint"), count.cast("int"))
    )


def collect_positions_mask(position: Column) -> Column:
    """Aggregate: collect zero-based positions into a bitmask, ignoring nulls."""
    return F.zeroifnull(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), position))
    )


def count_per_position(name: str, length: int) -> Column:
    """Aggregate: return an array of set-bit counts per position for a bitmask column."""
    return F.expr(
        f"array({', '.join(f'sum(getbit({name}, {pos}))' for pos in range(length))})"
    )
