"""Star schema for reporting tools: a candidate fact table with place and profile dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.concurrency import map_concurrently
from examlake.operators.skew import lookup_join
from examlake.plans.records import filter_with_essay_score, with_numeric_scores
from examlake.schema import SCORE_COLUMNS, YEARS
from examlake.sources.dataset import read_source, read_year
from examlake.sources.lake import AnyPartitionedTable, Lake
from examlake.sources.tables import Table


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row and a stable, positive surrogate `key` per natural key."""

    name: str
    key: str
    columns: tuple[str, ...]

    def table(self, lake: Lake) -> Table:
        """Return the dimension's table in the given lake."""
        return lake.table(lake.gold, self.name)

    def extend(self, lake: Lake, members: DataFrame) -> None:
        """Append new dimension members, assigning surrogate keys above the current maximum.

        Keys are generated per partition to avoid moving all rows to one task, so they have gaps.
        """
        table, max_key = self.table(lake), 0
        if table.is_stored():
            existing = table.read_files()
            (max_key,) = existing.agg(F.zeroifnull(F.max(self.key))).first()
            members = lookup_join(members, existing, self.columns, "left_anti")
        surrogate_key = F.monotonically_increasing_id() + (max_key + 1)
        table.append(members.select(surrogate_key.alias(self.key), "*"))


PLACE = Dimension("dim_place", "place_key", ("co_municipio_prova", "sg_uf_prova"))
PROFILE = Dimension(
    "dim_profile",
    "profile_key",
    ("tp_faixa_etaria", "tp_sexo", "tp_st_conclusao", "tp_escola"),
)
_PLACE_ATTRIBUTES = ("no_municipio", "no_regiao")


def fact_table(lake: Lake) -> AnyPartitionedTable:
    """Return the per-candidate fact table: registration, two dimension keys and numeric scores."""
    return lake.partitioned_table(lake.gold, "fact_candidates", "file_year")


def load_star_year(
    lake: Lake, year: int, records: DataFrame, municipalities: DataFrame
) -> None:
    """Overwrite one year's fact partition with the records that have an essay score.

    Existing surrogate keys are preserved.
    """
    silver = filter_with_essay_score(records)
    cities = municipalities.select(
        F.col("co_municipio").alias(PLACE.columns[0]), *_PLACE_ATTRIBUTES
    )
    members = {
        PLACE: lookup_join(
            silver.select(*PLACE.columns).distinct(), cities, PLACE.columns[:1]
        ),
        PROFILE: silver.select(*PROFILE.columns).distinct(),
    }
    lake.database.create()
    map_concurrently(
        lake.spark,
        lambda dimension: dimension.extend(lake, members[dimension]),
        members,
    )

    facts = with_numeric_scores(silver).select(
        F.col("nu_inscricao").alias("inscricao"),
        *PLACE.columns,
        *PROFILE.columns,
        *SCORE_COLUMNS,
    )
    for dimension in members:
        key_lookup = (
            dimension.table(lake).read().select(dimension.key, *dimension.columns)
        )
        facts = lookup_join(facts, key_lookup, dimension.columns).drop(
            *dimension.columns
        )
    fact_table(lake).overwrite_partition(year, facts)
    fact_table(lake).register()


def read_star(lake: Lake) -> DataFrame:
    """Join the registered fact table to its place and profile dimensions."""
    joined = fact_table(lake).read()
    for dimension in (PLACE, PROFILE):
        joined = lookup_join(joined, dimension.table(lake).read(), [dimension.key])
    detail_columns = (
        *PLACE.columns,
        *_PLACE_ATTRIBUTES,
        *PROFILE.columns,
        *SCORE_COLUMNS,
    )
    return joined.select(
        "file_year", "inscricao", PLACE.key, PROFILE.key, *detail_columns
    )


def gold_star_schema(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load each year into the star schema, keeping place and profile surrogate keys stable."""
    lake = lake or Lake.scratch(spark)
    municipalities = read_source(spark, data_dir, "municipalities")
    for year in YEARS:
        load_star_year(lake, year, read_year(spark, data_dir, year), municipalities)
    return read_star(lake)
