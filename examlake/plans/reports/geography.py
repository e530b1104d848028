"""Geographic reports: score rollups, attendance by city and travel distance to exam sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.geo import great_circle_km
from examlake.functions.logic import all_of, any_of, first_true_label
from examlake.plans.records import filter_complete_records
from examlake.schema import (
    EXPELLED,
    PRESENCE_COLUMNS,
    PRESENT,
    REPORT_MEAN_NAMES,
    SCORE_COLUMNS,
)
from examlake.sources.dataset import read_all_years, read_source, read_year

_LEVEL_COLUMNS = {"region": "no_regiao", "state": "sg_uf", "city": "co_municipio"}
_TESTS_BY_DAY = (("ch", "lc"), ("cn", "mt"))


def roll_up_scores(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute the five mean scores per file year at exam city, state, region and national level.

    Records are pre-aggregated by city code, so only the totals are joined and rolled up.
    """
    city_totals = (
        filter_complete_records(records)
        .groupBy("file_year", "co_municipio_prova")
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(name).alias(name) for name in SCORE_COLUMNS),
        )
    )
    geo_cols = list(_LEVEL_COLUMNS.values())
    grouping_sets = [
        ["file_year", *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)
    ]
    level_conditions = {
        level: F.grouping(name) == 0 for level, name in reversed(_LEVEL_COLUMNS.items())
    }
    return (
        city_totals.join(
            municipalities, F.col("co_municipio_prova") == F.col("co_municipio"), "left"
        )
        .groupingSets(grouping_sets, "file_year", *geo_cols)
        .agg(
            first_true_label(level_conditions, "nation").alias("geo_level"),
            F.sum("rows").alias("candidates"),
            *(
                (F.sum(score_col) / F.sum("rows")).alias(mean_col)
                for score_col, mean_col in zip(SCORE_COLUMNS, REPORT_MEAN_NAMES)
            ),
        )
        .select("file_year", "geo_level", *geo_cols, "candidates", *REPORT_MEAN_NAMES)
    )


def count_attendance(records: DataFrame) -> DataFrame:
    """Count candidates who attended both days, one day or neither, per file year and exam city."""
    present_day_one, present_day_two = (
        all_of(F.col(f"tp_presenca_{test}").eqNullSafe(PRESENT) for test in tests)
        for tests in _TESTS_BY_DAY
    )
    dropout_count = F.count_if(present_day_one & ~present_day_two)
    return records.groupBy("file_year", "co_municipio_prova").agg(
        F.count("*").alias("registered"),
        F.count_if(present_day_one & present_day_two).alias("both_days"),
        dropout_count.alias("first_only"),
        F.count_if(~present_day_one & present_day_two).alias("second_only"),
        F.count_if(~present_day_one & ~present_day_two).alias("neither_day"),
        F.count_if(any_of(F.col(name) == EXPELLED for name in PRESENCE_COLUMNS)).alias(
            "expelled"
        ),
        F.try_divide(dropout_count, F.count_if(present_day_one)).alias("dropout_rate"),
    )


def measure_travel_distances(
    records: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count pupils whose exam is in another city and measure the distance, per school city.

    Records are pre-aggregated by route, so each distance is computed once.
    """
    routes = records.groupBy("co_municipio_esc", "co_municipio_prova").agg(
        F.count("*").alias("pupils"),
        F.count_if(F.col("nu_nota_redacao").isNull()).alias("absent"),
    )
    coordinates = municipalities.select(
        "co_municipio", F.struct("latitude", "longitude")
    )
    is_intercity = F.col("co_municipio_esc") != F.col("co_municipio_prova")
    pupil_count, km = F.col("pupils"), F.col("km")
    return (
        routes.join(coordinates.toDF("co_municipio_esc", "home"), "co_municipio_esc")
        .join(coordinates.toDF("co_municipio_prova", "site"), "co_municipio_prova")
        .withColumn(
            "km", F.when(is_intercity, great_circle_km(F.col("home"), F.col("site")))
        )
        .groupBy("co_municipio_esc")
        .agg(
            F.sum(pupil_count).alias("pupils"),
            F.sum(F.when(is_intercity, pupil_count).otherwise(0)).alias("travellers"),
            F.sum(F.when(is_intercity, F.col("absent")).otherwise(0)).alias(
                "absent_travellers"
            ),
            (
                F.sum(km * pupil_count) / F.sum(F.when(km.isNotNull(), pupil_count))
            ).alias("mean_km"),
            F.max(km).alias("max_km"),
        )
    )


def score_rollup_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five mean scores per year, nationally and by region, state and exam city."""
    municipalities = read_source(spark, data_dir, "municipalities")
    return roll_up_scores(read_all_years(spark, data_dir), municipalities)


def attendance_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attendance per exam city, including candidates filtered out of the silver layer."""
    return count_attendance(read_all_years(spark, data_dir))


def exam_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far pupils travel to the exam, to identify areas that lack exam sites."""
    municipalities = read_source(spark, data_dir, "municipalities")
    return measure_travel_distances(read_year(spark, data_dir), municipalities)
