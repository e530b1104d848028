"""Overwrite directories of columnar files, independently of the session's write settings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examlake.sources.files import reads_from


def overwrite_folder(df: DataFrame, path: str, file_format: str) -> None:
    """Overwrite the entire directory with the DataFrame."""
    _check_not_overwriting_input(df, path)
    df.write.save(path, file_format, "overwrite")


def overwrite_partitions(
    df: DataFrame, path: str, file_format: str, column: str, keep_others: bool = False
) -> None:
    """Overwrite `path`, partitioned by `column`. `keep_others` preserves partitions not in `df`.

    The data is not repartitioned by that column before writing: nearly all rows in a load share
    one value, so the shuffle would be skewed onto a single task.
    """
    if not keep_others:
        _check_not_overwriting_input(df, path)
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.save(path, file_format, "overwrite", partitionBy=column)


def _check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if `df` reads from `path`: Spark clears it first, losing both input and output."""
    if reads_from(df, path):
        raise ValueError(f"cannot overwrite {path} with rows that are read from it")
