"""Directory listings and small JSON metadata files on any file system configured for Spark."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def reads_from(df: DataFrame, directory: str) -> bool:
    """Return whether any of the DataFrame's input files are under the directory."""
    spark = df.sparkSession
    fs, hadoop_path = locate(spark, directory)
    uri = fs.makeQualified(hadoop_path).toUri()
    prefix = f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}/"
    # Fetch the whole list at once: `DataFrame.inputFiles` makes one JVM call per file.
    array_utils = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
    return prefix in array_utils.toString(df._jdf.inputFiles())


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Fingerprint a path by file count, size and modification time to detect redeliveries."""
    fs, hadoop_path = locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"


def write_json(spark: SparkSession, path: str, payload: dict[str, Any]) -> None:
    """Write a JSON object to a file, overwriting it if it exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(payload).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON object from a file. Return None if the file is missing or partially written."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
