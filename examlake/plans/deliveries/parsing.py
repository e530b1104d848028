"""Parse delivered lines using each file's own header, and quarantine malformed lines.

Spark's CSV reader assumes one encoding and one column order per read, but both vary across
deliveries. Lines are parsed in their existing partitions, so a very large file does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.logic import first_true_label
from examlake.functions.text import decode_line, split_fields
from examlake.operators.cleaning import empty_to_null, with_computed
from examlake.operators.skew import lookup_join
from examlake.plans.deliveries.headers import extract_file_headers
from examlake.schema import CORE_COLUMNS
from examlake.sources.dataset import read_source
from examlake.sources.lake import Lake
from examlake.sources.scratch import materialize


def _split_data_lines(lines: DataFrame) -> DataFrame:
    """Decode and split each data line into `fields`, and attach its header's column `names`."""
    headers = extract_file_headers(lines).withColumn(
        "names", split_fields(F.lower("header"))
    )
    return (
        lookup_join(lines, materialize(headers), ["file_name"], "inner")
        .filter(F.col("line_no") > F.col("header_line_no"))
        .transform(with_computed, "line_text", decode_line(F.col("raw_line")))
        .transform(with_computed, "fields", split_fields(F.col("line_text")))
    )


def map_fields_to_columns(
    lines: DataFrame, columns: Sequence[str], *passthrough: str
) -> DataFrame:
    """Map fields to string columns by the first matching header name. Empty fields become null."""

    def get_field(name: str) -> Column:
        return F.get("fields", (F.array_position("names", name) - 1).cast("int")).alias(
            name
        )

    return empty_to_null(lines.select(*passthrough, *map(get_field, columns)), columns)


def parse_lines(lines: DataFrame, columns: Sequence[str] = CORE_COLUMNS) -> DataFrame:
    """Parse data lines into string columns, keeping the file name and line number.

    Empty lines, repeated headers and lines with a stray quote are skipped. A column is null if
    the header lacks it, the line is too short or the field is empty. Extra fields are dropped.
    """
    text = F.col("line_text")
    parsable_lines = _split_data_lines(lines).filter(
        (text != "")
        & (text != F.col("header"))
        & F.isnotnull("names")
        & F.isnotnull("fields")
    )
    return map_fields_to_columns(parsable_lines, columns, "file_name", "line_no")


def _malformed_reason() -> Column:
    text = F.col("line_text")
    num_fields = F.array_size("fields")
    num_columns = F.array_size("names")
    return first_true_label(
        {
            "empty_line": text == "",
            "repeated_header": text == F.col("header"),
            "stray_quote": num_fields.isNull() | num_columns.isNull(),
            "too_few_fields": num_fields < num_columns,
            "too_many_fields": num_fields > num_columns,
        }
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed data lines with their location, first failure reason, text and raw bytes."""
    return (
        _split_data_lines(lines)
        .select(
            "file_name",
            "line_no",
            _malformed_reason().alias("reason"),
            "line_text",
            "raw_line",
        )
        .filter(F.col("reason").isNotNull())
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return well-formed data lines with their location, header `names` and `fields`."""
    valid_lines = _split_data_lines(lines).filter(_malformed_reason().isNull())
    return valid_lines.select("file_name", "line_no", "names", "fields")


def quarantine_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Publish malformed lines to the quarantine table and read them back through the catalog."""
    return lake.table(lake.bronze, "line_quarantine").publish(
        find_malformed_lines(lines)
    )


def delivery_file_read(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load delivered files with mixed encodings, quoting and column orders into a bronze table."""
    lake = lake or Lake.scratch(spark)
    records = parse_lines(read_source(spark, data_dir, "delivery_lines"))
    return lake.table(lake.bronze, "delivered_records").publish(records)


def delivery_line_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine malformed lines with their raw bytes, and list them with the failure reason."""
    lines = read_source(spark, data_dir, "delivery_lines")
    return quarantine_lines(lake or Lake.scratch(spark), lines).drop("raw_line")
