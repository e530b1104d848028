"""Ingest raw text files into Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.operators.skew import lookup_join
from examlake.schema import declared_schema
from examlake.sources.dataset import get_source_path
from examlake.sources.delimited import Dialect, read_delimited
from examlake.sources.scratch import materialize

RAW_LINES_TABLE = "delivery_lines"


def import_table(
    spark: SparkSession,
    path: str,
    data_dir: str,
    name: str,
    dialect: Dialect = Dialect(),
    append: bool = False,
) -> None:
    """Import a file or directory as a new source table, or append to an existing one."""
    if name == RAW_LINES_TABLE:
        df = read_raw_lines(spark, path)
    else:
        df = cast_to_schema(read_delimited(spark, path, dialect), declared_schema(name))
    df.write.parquet(
        get_source_path(data_dir, name), "append" if append else "errorifexists"
    )


def cast_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Cast string columns to the types declared in `ddl`. Undeclared columns remain strings."""
    schema = StructType.fromDDL(ddl)
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in schema}
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a directory's files as `file_name`, 1-based `line_no` and `raw_line`.

    Line endings and byte-order marks are stripped, and the bytes are not decoded. Large files are
    split across tasks; each task numbers its own lines, and only per-split counts are combined.
    """
    # Materialize so that the offsets and the line numbers are computed from the same row IDs.
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").cast("binary").alias("raw_line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .select(
            "file_name", "split", (cumulative_lines - F.col("last")).alias("offset")
        )
    )
    raw_line = F.col("raw_line")
    trailing_cr_length = F.endswith(raw_line, F.lit(b"\r")).cast("int")
    # Spark returns the name URI-encoded. Escape '+' so that it is not decoded as a space.
    file_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return lookup_join(lines_df, offsets_df, ["file_name", "split"]).select(
        file_name.alias("file_name"),
        (F.col("serial") + F.col("offset")).alias("line_no"),
        F.substr(raw_line, F.lit(1), F.length(raw_line) - trailing_cr_length).alias(
            "raw_line"
        ),
    )
