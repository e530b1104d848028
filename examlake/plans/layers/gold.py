"""Gold layer: candidate records with reporting column names, partitioned by numeric year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.concurrency import map_concurrently
from examlake.functions.parsing import parse_year
from examlake.operators.aggregates import count_by
from examlake.operators.cleaning import union_all
from examlake.operators.skew import anti_join
from examlake.plans.corrections.feed import (
    is_update,
    get_latest_changes,
    merged_corrections,
)
from examlake.plans.layers.silver import silver_table
from examlake.plans.records import filter_with_essay_score
from examlake.schema import CURRENT_YEAR, PREVIOUS_YEAR, SCORE_COLUMNS, YEARS
from examlake.sources.dataset import read_year_all_columns, read_year
from examlake.sources.lake import AnyPartitionedTable, Lake
from examlake.sources.scratch import materialize

GOLD_COLUMN_RENAMES = {"nu_inscricao": "inscricao", "tp_faixa_etaria": "faixa_etaria"}
CLUSTER_ORDER = ("year", "sg_uf_prova", "co_municipio_prova")


def to_gold(silver: DataFrame, year_as_written: bool = False) -> DataFrame:
    """Convert silver rows to the gold schema. Rows with an unparseable year get a null `year`.

    `nu_ano` is also replaced with the parsed year, unless `year_as_written` is set.
    """
    year_columns = ["year"] if year_as_written else ["nu_ano", "year"]
    renamed = silver.withColumnsRenamed(GOLD_COLUMN_RENAMES)
    return renamed.withColumns(dict.fromkeys(year_columns, parse_year("nu_ano")))


def matches_year(year: int) -> Column:
    """Return a null-safe predicate for raw records whose `nu_ano` parses to `year`."""
    return parse_year("nu_ano").eqNullSafe(year)


def build_gold_rows(records: DataFrame) -> DataFrame:
    """Build gold rows directly from raw records, without writing a silver table."""
    return to_gold(filter_with_essay_score(records))


def changes_to_gold_rows(
    latest_changes: DataFrame, year_as_written: bool = False
) -> DataFrame:
    """Convert the latest updates that have an essay score to gold rows, keeping `correction_id`."""
    updates = filter_with_essay_score(latest_changes.filter(is_update())).drop(
        "change_type", "changed_at"
    )
    return to_gold(updates, year_as_written)


def apply_changes(gold: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Replace or delete all gold rows of each changed registration, based on its latest change."""
    upserts = changes_to_gold_rows(latest_changes, _has_string_year(gold))
    aligned_gold = union_all([gold, upserts.limit(0)])
    changed_keys = latest_changes.select(F.col("nu_inscricao").alias("inscricao"))
    return union_all([anti_join(aligned_gold, changed_keys), upserts])


def _with_merged_corrections(lake: Lake, gold: DataFrame) -> DataFrame:
    corrections = merged_corrections(lake)
    if not corrections.is_stored():
        return gold
    return apply_changes(
        gold, materialize(get_latest_changes(corrections.read_files()))
    )


def _has_string_year(gold: DataFrame) -> bool:
    return dict(gold.dtypes).get("nu_ano") == "string"


def gold_table(lake: Lake) -> AnyPartitionedTable:
    """Return the gold table."""
    return lake.table_by_year(lake.gold, "gold")


def wrong_year_table(lake: Lake) -> AnyPartitionedTable:
    """Return the quarantine table for year mismatches, partitioned by the year being loaded."""
    return lake.table_by_year(lake.silver, "wrong_year_quarantine")


def ensure_gold(lake: Lake, records: DataFrame) -> AnyPartitionedTable:
    """Register and return the gold table, building it from raw records if it does not exist."""
    gold = gold_table(lake)
    if gold.is_stored():
        gold.register()
    else:
        gold.publish(_with_merged_corrections(lake, build_gold_rows(records)))
    return gold


def get_current_gold(records: DataFrame, lake: Lake | None) -> DataFrame:
    """Return the lake's corrected gold rows, or build them from `records` if there is no lake."""
    return ensure_gold(lake, records).read() if lake else build_gold_rows(records)


def promote_to_gold(lake: Lake, year: int = CURRENT_YEAR) -> DataFrame:
    """Overwrite all of gold with one silver table, reapplying previously merged corrections."""
    base_rows = to_gold(silver_table(lake, year).read_files())
    return gold_table(lake).publish(_with_merged_corrections(lake, base_rows))


def load_gold_year(
    lake: Lake,
    year: int,
    silver: DataFrame,
    columns: Sequence[str] | None = None,
    year_as_written: bool = False,
) -> None:
    """Overwrite one year's gold partition with silver rows, leaving other partitions unchanged.

    Rows with a different or missing year are quarantined; otherwise a few late-arriving rows would
    overwrite their year's entire partition. Previously merged corrections are reapplied.

    `columns` selects the columns to load (all by default), and the gold schema is their union
    across years. `year_as_written` only applies to the first load, which sets the `nu_ano` type.
    """
    gold = gold_table(lake)
    if gold.is_stored():
        year_as_written = _has_string_year(gold.read_files())
    base_rows = to_gold(
        silver.filter(matches_year(year)).select(*columns or "*"), year_as_written
    )
    rows_by_table = {
        gold: _with_merged_corrections(lake, base_rows).filter(F.col("year") == year),
        wrong_year_table(lake): silver.filter(~matches_year(year)),
    }

    def overwrite_year(table: AnyPartitionedTable) -> None:
        table.overwrite_partition(year, rows_by_table[table])
        table.register()

    map_concurrently(lake.spark, overwrite_year, rows_by_table)


def cluster_gold(lake: Lake) -> None:
    """Cluster gold by location into evenly sized files so regional queries can skip most data.

    The table stays readable during the rewrite. A city too large for one task is split by input
    partition ID.
    """

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        repartitioned = df.repartitionByRange(*CLUSTER_ORDER, F.spark_partition_id())
        return repartitioned.sortWithinPartitions(*CLUSTER_ORDER)

    gold_table(lake).rewrite(repartition_and_sort)


def gold_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store the current year's silver table, promote it to gold, and return gold."""
    lake = lake or Lake.scratch(spark)
    silver_table(lake, CURRENT_YEAR).overwrite(
        filter_with_essay_score(read_year_all_columns(spark, data_dir))
    )
    return promote_to_gold(lake)


def gold_year_reload(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    reload_year: int = PREVIOUS_YEAR,
) -> DataFrame:
    """Load all years into gold incrementally, reload one, and return the main gold columns."""
    lake = lake or Lake.scratch(spark)
    for year in (*YEARS, reload_year):
        load_gold_year(
            lake,
            year,
            filter_with_essay_score(read_year_all_columns(spark, data_dir, year)),
        )
    candidate_columns = (
        "inscricao",
        "faixa_etaria",
        "tp_sexo",
        "co_municipio_prova",
        "sg_uf_prova",
    )
    return (
        gold_table(lake)
        .read()
        .select("year", *candidate_columns, *SCORE_COLUMNS, "tp_lingua", "q025")
    )


def catalog_reregister(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Recreate the gold catalog entry from its files, and count rows and registrations per year."""
    lake = lake or Lake.scratch(spark)
    gold = ensure_gold(lake, read_year(spark, data_dir))
    gold.drop()
    gold.register_anew()
    return (
        gold.read()
        .groupBy("year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("inscricao").alias("registrations"),
        )
    )


def gold_clustering(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Cluster gold by state and city for faster scans, and count rows per clustering key."""
    lake = lake or Lake.scratch(spark)
    gold = ensure_gold(lake, read_year(spark, data_dir))
    cluster_gold(lake)
    return count_by(gold.read(), CLUSTER_ORDER, "row_count")
