"""Year-over-year drift detection for coded columns.

A renumbered code loads without any error and silently mislabels the marts. It is detectable only
as a shift in the distribution of codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.exact import widen_count
from examlake.schema import CURRENT_YEAR, PREVIOUS_YEAR, RECORD_COLUMNS
from examlake.sources.dataset import read_all_years

CODED_COLUMNS = tuple(
    name for name in RECORD_COLUMNS if name.startswith(("tp_", "sg_", "q0"))
)


def measure_code_drift(
    records: DataFrame,
    columns: Sequence[str] = CODED_COLUMNS,
    old_year: int = PREVIOUS_YEAR,
    new_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Count added and removed codes and measure the distribution shift for each column.

    `moved_share` is the total variation distance between the two years, treating null as a value.
    `most_moved_code` is the code whose share changed most, with ties broken by the smallest code.
    Both are null if either year has no rows.
    """
    year_counts = (
        F.count_if(F.col("file_year") == old_year).alias("old"),
        F.count_if(F.col("file_year") == new_year).alias("new"),
    )
    old_total, new_total = (
        widen_count(F.lit(total)) for total in records.agg(*year_counts).collect()[0]
    )
    old = F.col("old")
    new = F.col("new")
    code = F.col("code")
    # Scale the change in share by both years' row counts so that equal changes tie exactly.
    change = F.abs(widen_count(new) * old_total - widen_count(old) * new_total)
    scale = old_total * new_total
    sort_key = F.when(code.isNotNull() & (scale > 0), F.struct(-change, code))
    return (
        records.unpivot(["file_year"], list(columns), "column_name", "code")
        .groupBy("column_name", "code")
        .agg(*year_counts)
        .groupBy("column_name")
        .agg(
            F.count(F.when(old == 0, code)).alias("new_codes"),
            F.count(F.when(new == 0, code)).alias("vanished_codes"),
            (F.try_divide(F.sum(change).cast("double"), scale) / 2).alias(
                "moved_share"
            ),
            F.min(sort_key)["code"].alias("most_moved_code"),
        )
    )


def code_drift_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coded columns that were renumbered, added or dropped between the yearly files."""
    return measure_code_drift(read_all_years(spark, data_dir))
