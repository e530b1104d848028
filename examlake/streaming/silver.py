"""Streaming ingestion of delimited files from bronze into silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from examlake.plans.records import filter_with_essay_score
from examlake.schema import text_schema
from examlake.sources.delimited import (
    MALFORMED,
    Dialect,
    read_header_columns,
    malformed,
    filter_well_formed,
)
from examlake.sources.lake import Lake
from examlake.sources.tables import Table
from examlake.streaming.feeds import FILES_PER_BATCH, start_query


def stream_delimited(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] | None = None,
    dialect: Dialect = Dialect(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream delimited files from a directory as string columns, flagging malformed lines.

    If `columns` is omitted, the names are read from the header of a file already in the directory.
    """
    columns = columns or read_header_columns(spark, input_dir, dialect)
    reader = spark.readStream.options(
        **dialect.options(), maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(text_schema([*columns, MALFORMED])).csv(input_dir)


def live_silver_table(lake: Lake) -> Table:
    """Return the Parquet table that the stream appends to."""
    return Table(lake.database, "silver_live", f"{lake.silver}/silver_live")


def start_silver_feed(
    records: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends well-formed records with an essay score to silver.

    Spark's file sink records each committed batch's files in a metadata log that readers use, which
    gives exactly-once output.
    """
    return _start_append_query(
        filter_with_essay_score(filter_well_formed(records)),
        live_silver_table(lake),
        interval,
    )


def start_malformed_feed(
    lines: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends malformed lines excluded from silver to a bronze quarantine table."""
    table = Table(
        lake.database, "malformed_lines_live", f"{lake.bronze}/malformed_lines_live"
    )
    return _start_append_query(malformed(lines), table, interval)


def _start_append_query(
    stream_df: DataFrame, table: Table, interval: str | None
) -> StreamingQuery:
    table.register(stream_df.schema)
    writer = stream_df.writeStream.format(table.file_format).option("path", table.path)
    return start_query(table.spark, writer, table.path, interval)


def read_live_silver(lake: Lake) -> DataFrame:
    """Refresh the catalog table and read the rows of all committed batches."""
    table = live_silver_table(lake)
    lake.spark.catalog.refreshTable(table.full_name)
    return table.read()
