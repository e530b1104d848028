"""Helpers for reading file streams, deduplicating them and starting streaming queries."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from examlake.operators.cleaning import empty_to_null
from examlake.schema import TABLE_SCHEMAS
from examlake.session import session_defaults
from examlake.sources.dataset import get_source_path

# Cap the files per micro-batch so that a failure while processing a backlog loses little work.
FILES_PER_BATCH = 5_000

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def stream_source(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a source table as a file stream, converting empty strings to null."""
    # The file stream source accepts a single file only as a glob pattern, hence the braces.
    path = get_source_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return empty_to_null(reader.schema(TABLE_SCHEMAS[name]).parquet(path))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    repeated row causes no skew. The timestamp is constant within a batch, so a row is new if its
    min and max timestamps are equal. State never expires, so arbitrarily late duplicates are dropped.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    interval: str | None,
    growing_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored next to its output.

    With an `interval` such as "1 minute" it runs until stopped; otherwise it processes the available
    data and terminates. `growing_state` selects the on-disk RocksDB state store, unless the session
    config overrides it.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_path}.progress").trigger(
        **trigger
    )
    with _QUERY_START_LOCK, session_defaults(
        spark, _ROCKSDB_STATE_SETTINGS if growing_state else {}
    ):
        return writer.start()
