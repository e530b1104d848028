"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examlake.operators import skew
from examlake.operators.cleaning import empty_to_null
from examlake.plans.layers.silver import YearlyFiles
from examlake.schema import CORE_COLUMNS, SCORE_COLUMNS, TABLE_SCHEMAS
from examlake.session import session_defaults
from examlake.sources.dataset import get_source_path
from examlake.sources.lake import Lake
from examlake.sources.summaries import summary_frame
from examlake.sql_definitions import with_source_views

START_TIME = datetime(2023, 2, 1)

# Synthetic candidate records.
_YEARLY_LINES = {
    2021: [
        "NU_INSCRICAO;NU_ANO;TP_LINGUA;NU_NOTA_REDACAO",
        "9;2021;0;640",
        "8;2021;1;",
    ],
    2022: [
        ";".join(CORE_COLUMNS).upper(),
        '1;2022;1;F;2;2;1000001;"São; João";AA;400;500;600;600;1000',
        '1;2022;1;F;2;2;1000001;"São; João";AA;400;500;600;600;1000',
        "2; 2022;10;M;1;3;1000001;São João;AA;500; 500.1 ;0;0;0",
        "3;2022;2;F;1;1;1000001;São João;AA;900;900;900;900;",
        "4;2021;20;;1;1;1000002;Vila Nova;;1;2;3;4;0",
        ";abc;21;F;1;9;1000002;Vila Nova;BB;900;900;900;900;900",
        "6;2022;01;M;1;1;1000002;Vila Nova;BB;900;NaN;900;900; ",
    ],
}


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame as the source table reader would return it. Omitted columns are null."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[table]).names
    values = ([row.get(column) for column in columns] for row in rows)
    return empty_to_null(summary_frame(spark, values, TABLE_SCHEMAS[table]))


def create_records_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of raw records for the current exam year."""
    return create_source_df(spark, "microdata_2022", rows)


def make_record(registration_id: str | None, *scores: object, **fields: object) -> dict:
    """Build a 2022 record with scores in subject order. If none are given, all default to 500."""
    score_strings = (
        None if score is None else str(score) for score in scores or [500] * 5
    )
    base_fields = {"nu_inscricao": registration_id, "nu_ano": "2022"}
    return base_fields | dict(zip(SCORE_COLUMNS, score_strings)) | fields


def make_correction(
    correction_id: int, change_type: str, day: float, fields: Mapping, delay: float = 0
) -> dict:
    """Build a correction dated `day` days after `START_TIME` and published `delay` days later."""
    changed_at = START_TIME + timedelta(days=day)
    return {
        **fields,
        "correction_id": correction_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "published_at": changed_at + timedelta(days=delay),
    }


def make_delivery_lines(files: Mapping[str, bytes]) -> list[dict]:
    """Build `delivery_lines` rows from a mapping of file names to contents."""
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for file_name, content in files.items()
        for line_no, line in enumerate(content.splitlines(), 1)
    ]


def write_yearly_files(lake: Lake) -> None:
    """Write a small file for each year to the lake's bronze directory."""
    Path(lake.bronze).mkdir(parents=True, exist_ok=True)
    for year, lines in _YEARLY_LINES.items():
        Path(YearlyFiles().path(lake, year)).write_text(
            "\n".join(lines), encoding="utf-8"
        )


@contextmanager
def thresholds_lowered(spark: SparkSession) -> Iterator[None]:
    """Lower broadcast and skew thresholds so small inputs exercise the large-input code paths."""
    with (
        patch.multiple(skew, BROADCAST_BYTES=0, HOT_KEY_ROWS=5, PAIRS_PER_TILE=20),
        session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


def failing(rows: DataFrame) -> DataFrame:
    """Add a filter that fails any task that evaluates a row of the DataFrame."""
    return rows.where(F.assert_true(F.rand() < 0, "failed for the test").isNull())


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def assert_rows(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    actual_rows = _sort_rows(actual_df.collect())
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names and rows match a DuckDB query on the source tables."""
    columns, rows = run_sql(sql, data_dir)
    assert sorted(actual_df.columns) == sorted(
        columns
    ), f"{actual_df.columns} != {columns}"
    assert_rows(actual_df.select(*columns), rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the source tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(get_source_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def select_rows(select_body: str, data_dir: str) -> list[tuple]:
    """Return the rows of `SELECT <select_body>`, which may reference the shared views."""
    return run_sql(with_source_views(f"SELECT {select_body}"), data_dir)[1]


def read_view(view: str, data_dir: str) -> pd.DataFrame:
    """Read a shared view into a pandas DataFrame. `view` may include a WHERE clause."""
    columns, rows = run_sql(with_source_views(f"SELECT * FROM {view}"), data_dir)
    return pd.DataFrame(rows, columns=columns)


def get_max_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_executed_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan as a string."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return (
            non_float_values,
            [round(value, 6) for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return type(a) is type(b) and a == b
