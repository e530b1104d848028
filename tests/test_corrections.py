"""Tests for multi-batch corrections: out-of-order delivery, replays and failure recovery."""

import random

import pytest
from pyspark.errors import PySparkException

from examlake.plans.corrections.feed import merged_corrections
from examlake.plans.corrections.incremental import (
    count_mart_table,
    initialize_count_mart,
    update_count_mart,
)
from examlake.plans.corrections.merge import (
    correction_quarantine_table,
    gold_corrections_merge,
    merge_corrections,
)
from examlake.plans.layers.gold import (
    ensure_gold,
    build_gold_rows,
    gold_table,
    load_gold_year,
)
from examlake.plans.marts.counts import (
    count_by_city_codes,
    mart_city_codes,
    mart_school_city,
)
from examlake.plans.marts.scores import complete_scores_extract
from examlake.sources.dataset import read_year
from examlake.sources.tables import PartitionedTable
from examlake.sources.versioned import VersionedTable
from examlake.sql_definitions import sql_definition
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    make_correction,
    get_parquet_mtimes,
    failing,
    make_record,
    create_records_df,
    run_sql,
    create_source_df,
)

BASE_RECORDS = [
    make_record("kept"),
    make_record("twice"),
    make_record("twice"),
    make_record("gone"),
    make_record(None),
]
MESSAGES = [
    make_correction(1, "U", 1, make_record("twice", 1, 2, 3, 4, 900)),
    make_correction(2, "D", 5, make_record("gone")),
    make_correction(3, "U", 1, make_record("added", 1, 2, 3, 4, 20)),
    make_correction(4, "X", 1, make_record("kept")),
    make_correction(5, "D", 1, make_record(None)),
]
EXPECTED_MERGED_ROWS = [
    ("kept", "500", None),
    ("twice", "900", 1),
    ("added", "20", 3),
    (None, "500", None),
]


def merge(lake, messages):
    merge_corrections(lake, create_source_df(lake.spark, "corrections", messages))


def essays(lake):
    return (
        gold_table(lake).read().select("inscricao", "nu_nota_redacao", "correction_id")
    )


def test_merge_is_idempotent(spark, lake):
    ensure_gold(lake, create_records_df(spark, BASE_RECORDS))
    for _ in range(2):
        merge(lake, MESSAGES)
        assert_rows(essays(lake), EXPECTED_MERGED_ROWS)
        assert_rows(
            correction_quarantine_table(lake).read().select("correction_id"),
            [(4,), (5,)],
        )
        assert merged_corrections(lake).read().count() == 3
        parquet_df = spark.read.option("mergeSchema", True).parquet(
            gold_table(lake).path
        )
        assert_rows(parquet_df.select(essays(lake).columns), EXPECTED_MERGED_ROWS)


def test_reload_between_merges_does_not_restore_deleted_rows_or_add_duplicates(
    spark, lake
):
    source_df = create_records_df(
        spark, [make_record("kept"), make_record("gone"), make_record("moves")]
    )
    load_gold_year(lake, 2022, source_df)
    moved_record = make_record("moves", nu_ano="2021")
    merge(
        lake,
        [
            make_correction(1, "D", 1, make_record("gone")),
            make_correction(2, "U", 1, moved_record),
        ],
    )
    load_gold_year(lake, 2022, source_df)
    load_gold_year(
        lake, 2021, create_records_df(spark, [make_record("old", nu_ano="2021")])
    )
    merge(lake, [make_correction(3, "U", 1, make_record("new"))])
    expected = [("kept", 2022), ("moves", 2021), ("old", 2021), ("new", 2022)]
    assert_rows(gold_table(lake).read().select("inscricao", "year"), expected)


def test_marts_reflect_merged_corrections(spark, lake, empty_dir):
    ensure_gold(lake, create_records_df(spark, BASE_RECORDS))
    merge(lake, MESSAGES)
    assert_rows(mart_school_city(spark, empty_dir, lake).select("total"), [(4,)])
    assert_rows(mart_city_codes(spark, empty_dir, lake).select("count"), [(4,)])
    extract_df = complete_scores_extract(spark, empty_dir, lake).select(
        "inscricao", "nota_redacao"
    )
    assert_rows(extract_df, [("kept", 500.0), ("twice", 900.0), ("added", 20.0)])


def test_stale_update_does_not_restore_deleted_registration(spark, lake):
    ensure_gold(lake, create_records_df(spark, BASE_RECORDS))
    merge(lake, MESSAGES)
    merge(lake, [make_correction(9, "U", 4, make_record("gone"), delay=20)])
    assert_rows(essays(lake), EXPECTED_MERGED_ROWS)


def test_merge_rewrites_only_affected_partitions(spark, lake):
    gold = ensure_gold(
        lake,
        create_records_df(
            spark, [make_record("moves"), make_record("old", nu_ano="2020")]
        ),
    )
    files_2020 = gold.read().filter("year = 2020").inputFiles()
    merge(lake, [make_correction(1, "U", 1, make_record("moves", nu_ano="abc"))])
    assert_rows(
        gold.read().select("inscricao", "year"), [("moves", None), ("old", 2020)]
    )
    assert gold.read().filter("year = 2020").inputFiles() == files_2020


def test_gold_stays_readable_after_failed_merge(spark, lake, monkeypatch):
    gold = ensure_gold(lake, create_records_df(spark, BASE_RECORDS))
    original_replace = PartitionedTable.replace_partitions
    with monkeypatch.context() as patched, pytest.raises(PySparkException):
        patched.setattr(
            PartitionedTable,
            "replace_partitions",
            lambda table, years, df: original_replace(table, years, failing(df)),
        )
        merge(lake, MESSAGES)
    assert_rows(
        gold.read().select("inscricao"),
        [(row["nu_inscricao"],) for row in BASE_RECORDS],
    )

    merge(lake, MESSAGES)
    assert_rows(essays(lake), EXPECTED_MERGED_ROWS)


def test_out_of_order_batches_match_single_batch(spark, lake, awkward_dir):
    messages = generate_edge_case_tables()["corrections"]
    random.Random(1).shuffle(messages)
    records_df = read_year(spark, awkward_dir)
    gold = ensure_gold(lake, records_df)
    initialize_count_mart(lake, build_gold_rows(records_df))

    for batch in (messages[:120], messages[100:200], messages[200:]):
        merge(lake, batch)
        update_count_mart(lake, create_source_df(spark, "corrections", batch))
        expected_counts = count_by_city_codes(gold.read()).collect()
        assert_rows(count_mart_table(lake).read(), expected_counts)

    columns, expected_rows = run_sql(
        sql_definition(gold_corrections_merge), awkward_dir
    )
    assert_rows(gold.read().select(*columns), expected_rows)
    replay_df = create_source_df(spark, "corrections", messages)
    assert update_count_mart(lake, replay_df).isEmpty()


def test_retried_count_update_applies_changes_exactly_once(spark, lake, monkeypatch):
    initialize_count_mart(lake, build_gold_rows(create_records_df(spark, BASE_RECORDS)))
    update_count_mart(lake, create_source_df(spark, "corrections", MESSAGES[:1]))
    log_mtimes = get_parquet_mtimes(f"{count_mart_table(lake).path}_applied")
    delete_df = create_source_df(spark, "corrections", MESSAGES[1:2])
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(VersionedTable, "publish", None)
        update_count_mart(lake, delete_df)

    assert_rows(
        update_count_mart(lake, delete_df).select("count_before", "count_after"),
        [(4, 3)],
    )
    assert (
        log_mtimes.items()
        < get_parquet_mtimes(f"{count_mart_table(lake).path}_applied").items()
    )


def test_count_update_requires_initialized_mart(spark, lake):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        update_count_mart(lake, create_source_df(spark, "corrections", []))
