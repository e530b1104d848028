"""Readers for source tables, each a `<name>.parquet` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.cleaning import empty_to_null, union_with_label
from examlake.schema import CURRENT_YEAR, TABLE_SCHEMAS, YEARS, yearly_table


def get_source_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as is, using its declared schema or inferring one from the files."""
    return spark.read.load(
        get_source_path(data_dir, name), "parquet", TABLE_SCHEMAS.get(name)
    )


def read_year(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Read one year's raw records, converting empty strings to null."""
    return empty_to_null(read_source(spark, data_dir, yearly_table(year)))


def read_year_all_columns(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Like `read_year`, but read every column in the files, including undeclared ones."""
    return empty_to_null(
        spark.read.parquet(get_source_path(data_dir, yearly_table(year)))
    )


def read_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw records of all years, adding `file_year`. Missing columns are null."""
    return union_with_label(
        {year: read_year(spark, data_dir, year) for year in YEARS}, "file_year"
    )


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the correction messages, converting empty strings to null."""
    return empty_to_null(read_source(spark, data_dir, "corrections"))
