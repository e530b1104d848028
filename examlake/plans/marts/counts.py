"""Candidate counts by demographic group and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.labels import AGE_BAND_LABELS, SCHOOL_TYPE_LABELS, recode
from examlake.operators.aggregates import count_by, roll_up_small_cells
from examlake.plans.layers.gold import get_current_gold
from examlake.plans.records import filter_with_essay_score
from examlake.sources.dataset import read_year
from examlake.sources.lake import Lake

CITY_CODE_KEYS = (
    "nu_ano",
    "faixa_etaria",
    "tp_sexo",
    "tp_st_conclusao",
    "tp_escola",
    "co_municipio_prova",
    "sg_uf_prova",
)

# Maps gold columns to their reporting names in the school and city mart.
SCHOOL_CITY_NAMES = {
    "year": "ano",
    "faixa_etaria": "faixa_etaria",
    "tp_sexo": "sexo",
    "tp_st_conclusao": "ano_conclusao",
    "tp_escola": "tipo_escola",
    "no_municipio_prova": "municipio_prova",
    "sg_uf_prova": "uf_prova",
}

MIN_PUBLISHED_CELL_SIZE = 10
_CELL_KEYS = ("sg_uf_prova", "co_municipio_prova", "tp_faixa_etaria", "tp_sexo")
_SUPPRESSED_COLUMNS_BY_LEVEL = {
    "cell": (),
    "city": ("tp_faixa_etaria", "tp_sexo"),
    "state": ("co_municipio_prova",),
    "nation": ("sg_uf_prova",),
}


def count_by_age_and_sex(gold: DataFrame) -> DataFrame:
    """Count candidates by year, labelled age band and sex. Supports streaming DataFrames.

    Labels are applied before grouping, so a raw value equal to a label counts toward that group.
    """
    age_band = recode("faixa_etaria", AGE_BAND_LABELS).alias("faixa_etaria")
    return count_by(gold, ["year", age_band, "tp_sexo"])


def count_by_school_and_city(gold: DataFrame) -> DataFrame:
    """Count candidates by year, demographic codes, labelled school type, city name and state."""
    labelled = gold.withColumn("tp_escola", recode("tp_escola", SCHOOL_TYPE_LABELS))
    counts = count_by(labelled, list(SCHOOL_CITY_NAMES), "total")
    return counts.withColumnsRenamed(SCHOOL_CITY_NAMES)


def count_by_city_codes(gold: DataFrame) -> DataFrame:
    """Count candidates by year, demographic codes, city code and state."""
    return count_by(gold.withColumn("nu_ano", F.col("year")), CITY_CODE_KEYS)


def pool_small_cells(
    records: DataFrame, smallest: int = MIN_PUBLISHED_CELL_SIZE
) -> DataFrame:
    """Count by city, age band and sex, pooling small cells to prevent re-identification.

    Cells with fewer than `smallest` records are rolled up to city level, then to state and
    national level if they are still too small.
    """
    return roll_up_small_cells(
        records, _CELL_KEYS, _SUPPRESSED_COLUMNS_BY_LEVEL, smallest, "pool_level"
    )


def mart_school_city(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count candidates by demographics, labelled school type and exam city name."""
    return count_by_school_and_city(get_current_gold(read_year(spark, data_dir), lake))


def mart_city_codes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count candidates by demographic codes and exam city code."""
    return count_by_city_codes(get_current_gold(read_year(spark, data_dir), lake))


def mart_small_cell_pooling(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish city counts by age band and sex, pooling cells with fewer than ten candidates."""
    lake = lake or Lake.scratch(spark)
    pooled = pool_small_cells(filter_with_essay_score(read_year(spark, data_dir)))
    return lake.table(lake.gold, "mart_pooled_cells").publish(pooled)
