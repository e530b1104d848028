"""Tests for loading yearly files into silver, gold and marts, including reruns and failure recovery."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from examlake.plans.layers.gold import (
    cluster_gold,
    ensure_gold,
    gold_table,
    load_gold_year,
    wrong_year_table,
)
from examlake.plans.layers.refresh import refresh
from examlake.plans.layers.silver import (
    YearlyFiles,
    load_silver,
    load_silver_years,
    malformed_lines_table,
    silver_table,
)
from examlake.plans.marts.published import (
    AGE_SEX,
    ALL_MARTS,
    SCHOOL_CITY,
    STATE_SCORES,
    Mart,
)
from examlake.session import session_defaults
from tests.support import (
    assert_rows,
    get_parquet_mtimes,
    failing,
    make_record,
    create_records_df,
    write_yearly_files,
)

EXPECTED_ROW_COUNTS = {
    "silver_2021": 1,
    "silver_2022": 6,
    "gold": 6,
    "mart_age_sex": 5,
    "mart_state_scores": 2,
}


def runs(report_df):
    return {row.table_name: row.finished_in_run for row in report_df.collect()}


def assert_published(lake, report_df):
    assert_rows(
        report_df.select("table_name", "row_count"), EXPECTED_ROW_COUNTS.items()
    )
    assert_rows(
        AGE_SEX.table(lake).read(),
        [
            ("Menor de 17 anos", "F", 2, 2022),
            ("25 anos", "M", 1, 2022),
            ("Maior 70", None, 1, 2021),
            ("21", "F", 1, None),
            ("01", "M", 1, 2022),
        ],
    )
    assert_rows(
        STATE_SCORES.table(lake).read(),
        [("AA", 433.33, 500.03, 400.0, 400.0, 666.67), (None, 1.0, 2.0, 3.0, 4.0, 0.0)],
    )


def test_silver_keeps_rows_with_non_null_essay_score(lake):
    write_yearly_files(lake)
    silver_df = load_silver_years(lake).select("file_year", "nu_inscricao", "tp_lingua")
    registrations = ["1", "1", "2", "4", None, "6"]
    assert_rows(
        silver_df,
        [
            (2021, "9", "0"),
            *((2022, registration, None) for registration in registrations),
        ],
    )
    assert "tp_lingua" not in silver_table(lake, 2022).read().columns


def test_blank_is_null_filters_out_blank_essay_scores(lake):
    write_yearly_files(lake)
    assert load_silver(lake, 2022, YearlyFiles(blank_is_null=True)).read().count() == 5


def test_malformed_lines_are_quarantined_and_never_loaded(lake):
    write_yearly_files(lake)
    # Synthetic data with a quoted line break and an extra field.
    text = 'NU_INSCRICAO;CITY;NU_NOTA_REDACAO\n1;"two\nlines";500\n2;a;b;600\n3;a;700\n'
    Path(YearlyFiles().path(lake, 2022)).write_text(text)
    assert_rows(load_silver(lake, 2022).read(), [("3", "a", "700")])
    quarantine = malformed_lines_table(lake, 2022)
    lines = [row.line_text for row in quarantine.read().collect()]
    assert lines == ['1;"two', 'lines";500', "2;a;b;600"]

    write_yearly_files(lake)
    load_silver(lake, 2022)
    assert quarantine.read().isEmpty()


def test_refresh_is_idempotent(lake):
    write_yearly_files(lake)
    for _ in range(2):
        report_df = refresh(lake)
        assert set(runs(report_df).values()) == {1}
        assert_published(lake, report_df)


def test_refresh_can_publish_all_marts(lake):
    write_yearly_files(lake)
    assert {mart.name for mart in ALL_MARTS} < runs(
        refresh(lake, [2022], marts=ALL_MARTS)
    ).keys()
    school_city_df = SCHOOL_CITY.table(lake).read().filter("total = 2")
    assert_rows(
        school_city_df, [(2022, "1", "F", "2", "Pública", "São; João", "AA", 2)]
    )


def test_resume_builds_only_unfinished_tables(spark, lake):
    write_yearly_files(lake)
    with pytest.raises(PySparkException):
        refresh(lake, marts=[AGE_SEX, Mart(STATE_SCORES.name, failing)])
    mtimes_before = get_parquet_mtimes(lake.silver) | get_parquet_mtimes(
        gold_table(lake).path
    )
    spark.sql(f"DROP DATABASE {lake.database_name} CASCADE")

    report_df = refresh(lake, resume=True)
    assert runs(report_df) == dict.fromkeys(EXPECTED_ROW_COUNTS, 1) | {
        STATE_SCORES.name: 2
    }
    assert (
        get_parquet_mtimes(lake.silver) | get_parquet_mtimes(gold_table(lake).path)
        == mtimes_before
    )
    assert_published(lake, report_df)


def test_resume_rebuilds_partially_written_table_and_downstream_tables(lake):
    write_yearly_files(lake)
    refresh(lake)
    gold_table(lake).overwrite(lake.spark.sql("SELECT '1' AS inscricao, 2022 AS year"))

    report_df = refresh(lake, resume=True)
    assert runs(report_df) == dict.fromkeys(EXPECTED_ROW_COUNTS, 2) | {
        "silver_2021": 1,
        "silver_2022": 1,
    }
    assert_published(lake, report_df)


def test_resume_reloads_changed_source_file(lake):
    write_yearly_files(lake)
    refresh(lake)
    Path(YearlyFiles().path(lake, 2021)).write_text(
        "NU_INSCRICAO;NU_NOTA_REDACAO\n7;1\n8;2\n"
    )
    assert runs(refresh(lake, resume=True)) == dict.fromkeys(EXPECTED_ROW_COUNTS, 1) | {
        "silver_2021": 2
    }
    assert_rows(silver_table(lake, 2021).read(), [("7", "1"), ("8", "2")])


def test_reloading_year_leaves_other_partitions_unchanged(spark, lake):
    records_2021_df = create_records_df(
        spark, [make_record("old", nu_ano="2021", q025="0")]
    )
    records_2021_df = records_2021_df.withColumnRenamed("q025", "tp_lingua")
    records_2022 = [
        make_record("new", q025="B"),
        make_record("late", nu_ano="2021"),
        make_record("odd", nu_ano="abc"),
    ]
    load_gold_year(lake, 2021, records_2021_df)
    load_gold_year(lake, 2022, create_records_df(spark, records_2022))
    mtimes_2022 = get_parquet_mtimes(f"{gold_table(lake).path}/year=2022")

    load_gold_year(lake, 2021, records_2021_df)
    assert get_parquet_mtimes(f"{gold_table(lake).path}/year=2022") == mtimes_2022
    gold_df = gold_table(lake).read().select("year", "inscricao", "tp_lingua", "q025")
    assert_rows(gold_df, [(2021, "old", "0", None), (2022, "new", None, "B")])
    assert_rows(
        wrong_year_table(lake).read().select("nu_inscricao"), [("late",), ("odd",)]
    )


def test_empty_load_clears_year_partition(spark, lake):
    load_gold_year(
        lake,
        2022,
        create_records_df(spark, [make_record("1"), make_record("2", nu_ano="2021")]),
    )
    load_gold_year(lake, 2022, create_records_df(spark, []))
    assert gold_table(lake).read().count() == wrong_year_table(lake).read().count() == 0


def test_ensure_gold_reuses_existing_data(spark, lake):
    ensure_gold(lake, create_records_df(spark, [make_record("stored")])).drop()
    gold = ensure_gold(lake, create_records_df(spark, [make_record("raw")]))
    assert_rows(gold.read().select("inscricao"), [("stored",)])


def test_clustering_writes_balanced_files_with_non_overlapping_key_ranges(spark, lake):
    cluster_key_exprs = (
        "string(id % 5) AS sg_uf_prova",
        "string(id % 97) AS co_municipio_prova",
    )
    gold = gold_table(lake)
    gold.publish(
        spark.range(20_000).selectExpr("id", *cluster_key_exprs, "2022 AS year")
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cluster_gold(lake)

    tables = (
        pq.ParquetFile(path).read().to_pydict()
        for path in get_parquet_mtimes(gold.path)
    )
    keys_per_file = sorted(
        list(zip(table["sg_uf_prova"], table["co_municipio_prova"])) for table in tables
    )
    assert len(keys_per_file) == 8 and all(
        2000 < len(keys) < 3000 for keys in keys_per_file
    )
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert gold.read().select("id").distinct().count() == gold.read().count() == 20_000
