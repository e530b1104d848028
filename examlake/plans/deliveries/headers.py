"""Extract the header of each delivered file and detect drift from the expected schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.text import decode_line
from examlake.schema import CORE_COLUMNS
from examlake.sources.dataset import read_source


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the line with the lowest line number in each file.

    An initial scan of just the line numbers finds an upper bound for any file's first line.
    Filtering on that bound lets the scan of the raw bytes skip most of the data.
    """
    starts = lines.groupBy("file_name").agg(F.min("line_no").alias("start"))
    (max_start,) = starts.agg(F.max("start")).collect()[0]
    return (
        lines.filter(F.col("line_no") <= F.lit(max_start))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("raw_line", "line_no").alias("raw_line"),
        )
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Decode each file's first line and return `file_name`, `header_line_no` and `header`."""
    header = decode_line(F.col("raw_line")).alias("header")
    return get_first_lines(lines).select(
        "file_name", F.col("line_no").alias("header_line_no"), header
    )


def detect_header_drift(
    lines: DataFrame, expected_columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Report each file's missing, extra and duplicate columns, and whether the order matches."""
    actual = F.col("names")
    expected = F.lit(list(expected_columns))
    duplicates = F.filter(
        actual, lambda name, index: F.array_position(actual, name) <= index
    )
    header_names = F.split(F.lower(F.replace("header", F.lit('"'))), ";")
    return (
        extract_file_headers(lines)
        .withColumn("names", header_names)
        .select(
            "file_name",
            F.size(actual).alias("field_count"),
            _join_sorted_names(F.array_except(expected, actual)).alias(
                "missing_columns"
            ),
            _join_sorted_names(F.array_except(actual, expected)).alias("extra_columns"),
            _join_sorted_names(F.array_distinct(duplicates)).alias("repeated_columns"),
            # array_intersect preserves the order of its first argument.
            (
                F.array_intersect(actual, expected)
                == F.array_intersect(expected, actual)
            ).alias("in_order"),
        )
    )


def _join_sorted_names(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")


def delivery_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every delivered file's header with the expected columns."""
    return detect_header_drift(read_source(spark, data_dir, "delivery_lines"))
