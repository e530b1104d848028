"""Grouped aggregations. All use map-side partial aggregation, so hot keys shuffle little data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.exact import mean_to_hundredths


def count_by(
    rows: DataFrame, keys: Sequence[str | Column], name: str = "count"
) -> DataFrame:
    """Count rows grouped by `keys`. Null is treated as a regular key value."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def roll_up_small_cells(
    rows: DataFrame,
    keys: Sequence[str],
    suppressed_by_level: Mapping[str, Sequence[str]],
    min_size: int,
    level_col: str,
) -> DataFrame:
    """Count rows by `keys` as `total`, rolling up cells under `min_size` into coarser ones.

    Cells start at the first level. Each later level suppresses more keys in the cells that are
    still too small. Only the first step scans the input; later steps re-aggregate its counts.
    """
    finest_level, *coarser_levels = suppressed_by_level
    cells = count_by(rows, [F.lit(finest_level).alias(level_col), *keys], "total")
    meets_min_size = F.col("total") >= min_size
    for level in coarser_levels:
        updates = {
            key: F.when(meets_min_size, F.col(key))
            for key in suppressed_by_level[level]
        }
        updates[level_col] = F.when(meets_min_size, F.col(level_col)).otherwise(level)
        cells = (
            cells.withColumns(updates)
            .groupBy(level_col, *keys)
            .agg(F.sum("total").alias("total"))
        )
    return cells


def mean_by(
    rows: DataFrame, keys: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Compute means by `keys` to two decimal places; `aliases` maps input to output column names.

    The arithmetic is exact, so the rounding of halfway values does not depend on row order.
    """
    return rows.groupBy(*keys).agg(
        *(
            mean_to_hundredths(F.col(column)).alias(name)
            for column, name in aliases.items()
        )
    )


def max_row_by(
    rows: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row that ranks highest by `order_by` for each key, plus any extra aggregates.

    Nulls rank lowest. The remaining columns break ties, so the result is independent of row order.
    """
    tiebreakers = [
        name for name in rows.columns if name != key and name not in order_by
    ]
    grouped = rows.groupBy(key).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("_row"), *aggregates
    )
    return grouped.select("*", "_row.*").select(*rows.columns, *grouped.columns[2:])
