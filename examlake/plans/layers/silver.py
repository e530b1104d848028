"""Silver layer: one table per yearly file, holding the candidates who have an essay score."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from examlake.concurrency import map_concurrently
from examlake.functions.logic import count_true
from examlake.functions.parsing import parse_integer, parse_score, parse_year_start
from examlake.operators.cleaning import empty_to_null, union_with_label
from examlake.operators.profiling import count_non_null
from examlake.plans.records import filter_with_essay_score
from examlake.schema import SCORE_COLUMNS, YEARS
from examlake.sources.dataset import read_all_years, read_year
from examlake.sources.delimited import (
    MALFORMED,
    Dialect,
    malformed,
    read_with_malformed,
    filter_well_formed,
)
from examlake.sources.lake import Lake
from examlake.sources.tables import Table

logger = logging.getLogger(__name__)

TYPED_SCHEMA = {
    "file_year": "int",
    "nu_inscricao": "string",
    "exam_date": "date",
    "tp_faixa_etaria": "int",
    "tp_sexo": "string",
    "tp_st_conclusao": "int",
    "tp_escola": "int",
    "sg_uf_prova": "string",
    **dict.fromkeys(SCORE_COLUMNS, "double"),
    "rejected_fields": "int",
}
_CONVERSIONS = {
    "nu_ano": parse_year_start,
    **dict.fromkeys(("tp_faixa_etaria", "tp_st_conclusao", "tp_escola"), parse_integer),
    **dict.fromkeys(SCORE_COLUMNS, parse_score),
}


@dataclass(frozen=True)
class YearlyFiles:
    """Naming pattern and format of the yearly bronze files, or directories of part files.

    With `blank_is_null`, fields containing only spaces are read as null, like empty fields.
    """

    name_pattern: str = "microdata_{year}.csv"
    dialect: Dialect = Dialect()
    blank_is_null: bool = False

    def path(self, lake: Lake, year: int) -> str:
        """Return the path of a year's bronze file."""
        return f"{lake.bronze}/{self.name_pattern.format(year=year)}"

    def read(self, lake: Lake, year: int) -> DataFrame:
        """Read a year's file with all columns as strings, flagging malformed lines."""
        lines = read_with_malformed(lake.spark, self.path(lake, year), self.dialect)
        data_columns = lines.drop(MALFORMED).columns
        return (
            empty_to_null(lines, data_columns, blanks=True)
            if self.blank_is_null
            else lines
        )


def malformed_lines_table(lake: Lake, year: int) -> Table:
    """Return a year's quarantine table for lines with the wrong number of fields.

    The table only exists once a load has found malformed lines.
    """
    return lake.table(lake.bronze, f"malformed_lines_{year}")


def silver_table(lake: Lake, year: int) -> Table:
    """Return the silver table for a yearly file."""
    return lake.table(lake.silver, f"silver_{year}")


def store_silver(table: Table, records: DataFrame) -> Table:
    """Overwrite a silver table with the records that have an essay score, and register it."""
    silver = filter_with_essay_score(records)
    table.overwrite(silver)
    table.register(silver.schema)
    return table


def load_silver(lake: Lake, year: int, files: YearlyFiles = YearlyFiles()) -> Table:
    """Load one year's file from bronze into its silver table, and quarantine malformed lines.

    Malformed lines are counted during the silver write, so a well-formed file is read only once.
    """
    lines = files.read(lake, year)
    observation = Observation()
    observed_lines = lines.observe(observation, F.count(MALFORMED).alias("malformed"))
    silver = store_silver(silver_table(lake, year), filter_well_formed(observed_lines))
    quarantine = malformed_lines_table(lake, year)
    if observation.get["malformed"] or quarantine.is_stored():
        logger.warning(
            "%d lines go to %s", observation.get["malformed"], quarantine.name
        )
        quarantine.publish(malformed(lines))
    return silver


def load_silver_years(
    lake: Lake, years: Sequence[int] = YEARS, files: YearlyFiles = YearlyFiles()
) -> DataFrame:
    """Load several years concurrently and union their silver rows, labelled with `file_year`."""
    tables = map_concurrently(
        lake.spark, lambda year: load_silver(lake, year, files), years
    )
    return union_with_label(
        {year: table.read() for year, table in zip(years, tables)}, "file_year"
    )


def convert_types(records: DataFrame) -> DataFrame:
    """Cast records to `TYPED_SCHEMA`, counting each row's parse failures in `rejected_fields`."""
    non_null_count = count_true(F.col(name).isNotNull() for name in _CONVERSIONS)
    return (
        records.withColumn("_filled_as_text", non_null_count)
        .withColumns({name: parse(name) for name, parse in _CONVERSIONS.items()})
        .withColumn("rejected_fields", F.col("_filled_as_text") - non_null_count)
        .withColumnRenamed("nu_ano", "exam_date")
        .select(
            *(F.col(name).cast(data_type) for name, data_type in TYPED_SCHEMA.items())
        )
    )


def silver_typed_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish a typed silver table for all years, counting values that fail to parse."""
    lake = lake or Lake.scratch(spark)
    typed = convert_types(filter_with_essay_score(read_all_years(spark, data_dir)))
    return lake.table(lake.silver, "silver_typed").publish(typed)


def silver_schema_replace(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite one table's data and schema with each year in turn, then count non-null values."""
    lake = lake or Lake.scratch(spark)
    table = lake.table(lake.silver, "silver_latest")
    for year in YEARS:
        store_silver(table, read_year(spark, data_dir, year))
    return count_non_null(table.read())
