"""Erasure of withdrawn candidates' data from the silver and gold layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.concurrency import map_concurrently
from examlake.functions.parsing import parse_score
from examlake.functions.quoting import identifier
from examlake.operators.cleaning import union_with_label, union_all
from examlake.operators.skew import lookup_join
from examlake.plans.corrections.feed import is_withdrawal, get_latest_changes
from examlake.plans.corrections.incremental import count_mart_table, update_count_mart
from examlake.plans.layers.gold import gold_table, promote_to_gold
from examlake.plans.layers.silver import silver_table, store_silver
from examlake.plans.marts.published import (
    AGE_SEX,
    ALL_MARTS,
    STANDARD_MARTS,
    STATE_SCORES,
)
from examlake.schema import YEARS
from examlake.sources.dataset import read_corrections, read_year
from examlake.sources.files import list_names
from examlake.sources.lake import Lake
from examlake.sources.scratch import cached
from examlake.sources.tables import Table

_REGISTRATION_COLUMNS = ("nu_inscricao", "inscricao")


def erase_withdrawn(lake: Lake, corrections: DataFrame) -> None:
    """Delete every registration whose latest change is a withdrawal, and republish the marts.

    Scans all silver and gold tables with a registration column and rewrites those with matches, so
    the rows are physically deleted. Only the withdrawal event is retained in the correction logs.
    Tables remain readable throughout, and an interrupted erasure can be rerun.

    Bronze is not modified, so rerun the erasure after reloading from it. A table managed by a
    streaming file sink cannot be rewritten and raises an error if it has a withdrawn registration.
    """
    with cached(get_latest_changes(corrections).filter(is_withdrawal())) as withdrawals:
        if count_mart_table(lake).is_stored():
            update_count_mart(lake, withdrawals)
        stored_tables = lake.stored_tables([lake.silver, lake.gold])
        tables = [table for table in stored_tables if isinstance(table, Table)]
        withdrawn_ids = withdrawals.select("nu_inscricao")
        map_concurrently(
            lake.spark,
            lambda table: _delete_registrations(table, withdrawn_ids),
            tables,
        )
    marts = [mart for mart in ALL_MARTS if mart.table(lake).is_stored()]
    map_concurrently(lake.spark, lambda mart: mart.republish(lake), marts)


def _delete_registrations(table: Table, withdrawn_ids: DataFrame) -> None:
    existing = table.read_files()
    table.register(existing.schema)
    join_key = next(
        (name for name in _REGISTRATION_COLUMNS if name in existing.columns), None
    )
    if join_key is None:
        return
    is_exempt = is_withdrawal() if "change_type" in existing.columns else F.lit(False)

    def join_withdrawn(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.filter(~is_exempt), withdrawn_ids.toDF(join_key), [join_key], how
        )

    if (
        join_withdrawn(existing, "left_semi").isEmpty()
        and not table.is_half_rewritten()
    ):
        return
    if "_spark_metadata" in list_names(table.spark, table.path):
        raise ValueError(
            f"a stream owns the files of {table.name}, so they cannot be rewritten"
        )
    table.rewrite(
        lambda df: join_withdrawn(df, "left_anti").union(df.filter(is_exempt))
    )
    _check_catalog_matches_files(table)


def _check_catalog_matches_files(table: Table) -> None:
    """Verify that reading by path and through the catalog gives the same row count and checksum."""
    row_hash = F.xxhash64(*map(identifier, table.read().columns)).cast("decimal(19,0)")
    dfs = (table.read_files(), table.read())
    file_stats, catalog_stats = union_all(
        df.agg(F.count("*"), F.sum(row_hash)) for df in dfs
    ).collect()
    if file_stats != catalog_stats:
        raise RuntimeError(f"the catalog and the files of {table.name} disagree")


def _ensure_refreshed(lake: Lake, data_dir: str) -> dict[Table, Column]:
    """Build any missing full-refresh tables and map each table to its control total column."""
    missing_years = [year for year in YEARS if not silver_table(lake, year).is_stored()]
    lake.database.create()
    map_concurrently(
        lake.spark,
        lambda year: store_silver(
            silver_table(lake, year), read_year(lake.spark, data_dir, year)
        ),
        missing_years,
    )
    if not gold_table(lake).is_stored():
        promote_to_gold(lake)
    lake.register_all()
    for mart in STANDARD_MARTS:
        if not mart.table(lake).is_stored():
            mart.publish(lake)
    layer_tables = [*(silver_table(lake, year) for year in YEARS), gold_table(lake)]
    return dict.fromkeys(layer_tables, parse_score("nu_nota_redacao")) | {
        AGE_SEX.table(lake): F.col("count"),
        STATE_SCORES.table(lake): F.col("media_redacao"),
    }


def registration_erasure(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Erase withdrawn candidates from silver, gold and the marts, and report counts and totals."""
    lake = lake or Lake.scratch(spark)
    control_cols = _ensure_refreshed(lake, data_dir)
    counts_before = map_concurrently(
        spark, lambda table: table.read().count(), control_cols
    )
    erase_withdrawn(lake, read_corrections(spark, data_dir))
    reports = {
        table.name: table.read().agg(
            F.lit(row_count).cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.zeroifnull(F.sum(control_col)).cast("double").alias("control_total"),
        )
        for (table, control_col), row_count in zip(control_cols.items(), counts_before)
    }
    return union_with_label(reports, "table_name")
