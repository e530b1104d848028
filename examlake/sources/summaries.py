"""Convert small driver-side results to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def summary_frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
