"""Resolving duplicate, revised and late-arriving rows to one record per registration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.logic import count_true
from examlake.operators.aggregates import count_by, max_row_by
from examlake.operators.cleaning import drop_incomplete
from examlake.operators.skew import lookup_join
from examlake.plans.records import with_numeric_scores
from examlake.schema import SCORE_COLUMNS, TESTS
from examlake.sources.dataset import read_all_years, read_year
from examlake.sources.scratch import materialize

_PRECEDENCE = (
    "file_year",
    "scores",
    "nu_nota_redacao",
    *(f"nu_nota_{test}" for test in TESTS),
)


def deduplicate_registrations(records: DataFrame) -> DataFrame:
    """Return the scores of each registration's highest-precedence row and its source row count.

    Prefers the latest file year, then the most non-null scores, then the highest scores, comparing
    the essay score first.
    """
    versions = with_numeric_scores(drop_incomplete(records, ["nu_inscricao"])).select(
        "nu_inscricao",
        "file_year",
        *SCORE_COLUMNS,
        count_true(F.col(name).isNotNull() for name in SCORE_COLUMNS).alias("scores"),
    )
    source_row_count = F.count("*").alias("source_rows")
    return max_row_by(versions, "nu_inscricao", _PRECEDENCE, source_row_count).drop(
        "scores"
    )


def find_conflicting_records(records: DataFrame) -> DataFrame:
    """Return registrations with conflicting rows and their comma-separated `differing_columns`.

    Duplicate keys are found first, so full rows are shuffled only for those few registrations.
    """

    def name_if_conflicting(name: str) -> Column:
        value = F.coalesce(name, F.lit(""))
        return F.when(F.min(value) != F.max(value), name)

    keys = ["nu_inscricao"]
    keyed_records = drop_incomplete(records, keys)
    duplicate_keys = materialize(
        count_by(keyed_records, keys).filter(F.col("count") > 1).select(*keys)
    )
    differing_columns = F.concat_ws(
        ",", *map(name_if_conflicting, sorted(records.columns))
    )
    return (
        lookup_join(keyed_records, duplicate_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("source_rows"),
            differing_columns.alias("differing_columns"),
        )
        .filter(F.col("differing_columns") != "")
    )


def registration_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one record per registration across all yearly files."""
    return deduplicate_registrations(read_all_years(spark, data_dir))


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registrations with conflicting versions, for reporting to the data provider."""
    return find_conflicting_records(read_year(spark, data_dir))
