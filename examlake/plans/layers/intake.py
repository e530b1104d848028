"""Ingestion of a new exam year into silver and gold, with schema evolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.quoting import identifier
from examlake.plans.deliveries.parsing import map_fields_to_columns
from examlake.plans.deliveries.resends import filter_loadable_lines
from examlake.plans.layers.gold import (
    GOLD_COLUMN_RENAMES,
    gold_table,
    load_gold_year,
    matches_year,
)
from examlake.plans.layers.silver import silver_table, store_silver
from examlake.plans.records import filter_with_essay_score
from examlake.schema import DELIVERED_YEAR, PREVIOUS_YEAR
from examlake.sources.dataset import read_source, read_year_all_columns
from examlake.sources.lake import Lake
from examlake.sources.scratch import materialize

# Rows missing either of these values are not loaded.
_REQUIRED_COLUMNS = ("nu_ano", "nu_nota_redacao")
_RESERVED_GOLD_COLUMNS = ("year", *GOLD_COLUMN_RENAMES.values())
_IDENTIFIER_PATTERN = r"\A[a-z][a-z0-9_]*\z"


def ingest_year(
    lake: Lake, year: int, records: DataFrame, gold_columns: Sequence[str] | None = None
) -> None:
    """Write a year's silver table with all columns, and overwrite that year's gold partition.

    New columns are added to the gold schema, limited to `gold_columns` if given. A year with no
    loaded rows adds no columns.
    """
    silver = store_silver(silver_table(lake, year), records).read()
    if silver.filter(matches_year(year)).isEmpty():
        gold_columns = _REQUIRED_COLUMNS
    load_gold_year(lake, year, silver, gold_columns, year_as_written=True)


def ingest_deliveries(lake: Lake, year: int, lines: DataFrame) -> None:
    """Ingest a year from delivered files, mapping each line to columns using its file's header.

    Column names that are reserved in gold or are not plain identifiers are ignored.
    """
    valid_lines = materialize(filter_loadable_lines(lines).select("names", "fields"))
    gold_lines = filter_with_essay_score(
        map_fields_to_columns(valid_lines, _REQUIRED_COLUMNS, "names")
    ).filter(matches_year(year))
    records = map_fields_to_columns(valid_lines, _column_names(valid_lines))
    ingest_year(lake, year, records, _column_names(gold_lines))


def _column_names(lines: DataFrame) -> list[str]:
    """Return the valid column names in approximate header order, plus the required columns."""
    name = F.col("name")
    positions = (
        lines.select("names")
        .distinct()
        .select(F.posexplode("names").alias("place", "name"))
        .filter(name.rlike(_IDENTIFIER_PATTERN) & ~name.isin(*_RESERVED_GOLD_COLUMNS))
        .groupBy(name)
        .agg(F.min("place").alias("place"))
    )
    ordered_names = [
        row.name for row in sorted(positions.select("place", name).collect())
    ]
    return list(dict.fromkeys([*ordered_names, *_REQUIRED_COLUMNS]))


def describe_years(gold: DataFrame) -> DataFrame:
    """Return row, non-null and distinct value counts for each gold column, per year."""
    names = gold.drop("year").columns
    values = F.array(*(F.col(identifier(name)).cast("string") for name in names))
    entries = F.explode(F.map_from_arrays(F.lit(names), values)).alias(
        "column_name", "value"
    )
    return (
        gold.select("year", entries)
        .groupBy("year", "column_name", "value")
        .count()
        .groupBy("year", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") * F.isnotnull("value").cast("int")).alias(
                "filled_count"
            ),
            F.count("value").alias("distinct_count"),
        )
    )


def gold_new_year_intake(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    earlier_year: int = PREVIOUS_YEAR,
    new_year: int = DELIVERED_YEAR,
) -> DataFrame:
    """Load an earlier year and then the delivered year into gold, and profile every column."""
    lake = lake or Lake.scratch(spark)
    ingest_year(
        lake, earlier_year, read_year_all_columns(spark, data_dir, earlier_year)
    )
    ingest_deliveries(lake, new_year, read_source(spark, data_dir, "delivery_lines"))
    return describe_years(gold_table(lake).read())
