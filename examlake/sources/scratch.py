"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from examlake.sources.files import locate

# Scratch directories created by this thread in the innermost `materialize_and_clean_up` call.
_INTERMEDIATE_FOLDERS: ContextVar[list[str]] = ContextVar("intermediate_folders")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a local session, whose tasks all share one disk, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="examlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    path = f"{checkpoint_root(spark)}/examlake-{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _INTERMEDIATE_FOLDERS.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory kept until application exit, and read it back.

    Like `DataFrame.checkpoint`, this truncates lineage and survives executor loss, but it also
    gives Spark accurate size statistics. A checkpoint inherits a size estimate that every join
    squares, so after a dozen or so loop iterations the planner hangs computing it.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete the scratch directories `build` created.

    Any other DataFrame materialized inside `build` can no longer be read afterwards.
    """
    intermediate_dirs: list[str] = []
    token = _INTERMEDIATE_FOLDERS.set(intermediate_dirs)
    try:
        df = build()
    finally:
        _INTERMEDIATE_FOLDERS.reset(token)
    materialized_df = materialize(df)
    for path in intermediate_dirs:
        fs, hadoop_path = locate(df.sparkSession, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block and unpersist it on exit.

    Suitable for recurring work such as streaming micro-batches. Lost partitions are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
