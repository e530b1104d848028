"""Test delimited files, external tables, table versioning and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from examlake.session import session_defaults
from examlake.sources.delimited import Dialect, read_delimited, write_delimited
from examlake.sources.files import list_names
from examlake.sources.lake import Lake
from examlake.sources.scratch import (
    checkpoint_root,
    materialize,
    materialize_and_clean_up,
    create_scratch_folder,
)
from examlake.sources.slots import cluster_by_slot, read_matching_slots
from examlake.sources.summaries import summary_frame
from examlake.sources.versioned import RETAINED_VERSIONS
from examlake.sources.writing import overwrite_folder
from tests.support import assert_rows, get_parquet_mtimes, get_executed_plan, failing

YEARLY_ROWS = [("a", 2021), ("b", 2022), ("b", 2022), ("c", None)]


def create_yearly_df(spark, rows=YEARLY_ROWS):
    return summary_frame(spark, rows, "name string, year int")


def test_read_delimited_returns_raw_strings(spark, tmp_path):
    path = tmp_path / "year.csv"
    path.write_text('CODE;Name\n007; São \n;"a;b"\n ;""\n', encoding="latin-1")
    df = read_delimited(spark, str(path), Dialect(encoding="ISO-8859-1"))
    assert df.dtypes == [("code", "string"), ("name", "string")]
    assert_rows(df, [("007", " São "), (None, "a;b"), (" ", None)])


def test_read_delimited_applies_explicit_schema(spark, tmp_path):
    path = tmp_path / "year.csv"
    path.write_text("CODE;SCORE\n7;512.3\n8;\n")
    df = read_delimited(spark, str(path), schema="code int, score double")
    assert_rows(df, [(7, 512.3), (8, None)])


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        "a;b",
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        " ",
        "#x",
        "😀",
        "x" * 70_000,
        None,
    ]
    rows = [(value, str(i), value) for i, value in enumerate(values)]
    dialect = Dialect(multiline=True)
    folder = str(tmp_path / "parts")
    write_delimited(
        summary_frame(spark, rows, "a string, b string, c string"), folder, dialect
    )
    assert_rows(read_delimited(spark, folder, dialect), rows)


def test_read_delimited_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "one.csv").write_text("A;B\n1;2\n2;a;b\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_delimited(spark, str(tmp_path)).select("a").collect()


def test_read_delimited_raises_on_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("A;B\n1;2\n")
    (tmp_path / "two.csv").write_text("B;A\n2;1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_publish_overwrites_data_and_schema(spark, lake, file_format):
    lake = Lake(
        spark, lake.bronze, lake.silver, lake.gold, lake.database_name, file_format
    )
    for table in (
        lake.table(lake.gold, "plain"),
        lake.table_by_year(lake.gold, "by_year"),
    ):
        assert_rows(table.publish(create_yearly_df(spark)), YEARLY_ROWS)
        table.publish(summary_frame(spark, [(1.5, 2030)], "score double, year int"))
        for df in (table.read(), table.read_files()):
            assert df.columns == ["score", "year"]
            assert_rows(df, [(1.5, 2030)])


def test_register_updates_column_order(spark, lake):
    table = lake.table(lake.silver, "reordered")
    for names in ("a b c", "c b a", "d c b a", "d c b a e"):
        table.overwrite(
            spark.range(1).select(*(F.lit(n).alias(n) for n in names.split()))
        )
        table.register()
        assert table.read().columns == list(table.read().first()) == names.split()


def test_publish_overwrites_all_partitions_in_dynamic_overwrite_mode(spark, lake):
    table = lake.table_by_year(lake.gold, "by_year")
    with session_defaults(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.publish(create_yearly_df(spark))
        assert_rows(
            table.publish(create_yearly_df(spark, YEARLY_ROWS[:1])), YEARLY_ROWS[:1]
        )


def test_overwrite_rejects_input_read_from_target_table(spark, lake):
    for table in (
        lake.table(lake.gold, "plain"),
        lake.table_by_year(lake.gold, "by_year"),
    ):
        table.publish(create_yearly_df(spark))
        for df in (table.read(), table.read_files()):
            with pytest.raises(ValueError, match="read from it"):
                table.overwrite(df.filter("name = 'a'"))
        assert_rows(table.read(), YEARLY_ROWS)


def test_register_restores_dropped_table_from_files(spark, lake):
    table = lake.table_by_year(lake.gold, "by_year")
    table.publish(create_yearly_df(spark))
    mtimes_before = get_parquet_mtimes(table.path)
    table.drop()
    table.drop()
    assert not spark.catalog.tableExists(table.full_name)
    table.register()
    assert_rows(table.read(), YEARLY_ROWS)
    assert get_parquet_mtimes(table.path) == mtimes_before


def test_register_updates_table_location(spark, lake):
    lake.table(lake.silver, "moved").publish(create_yearly_df(spark))
    relocated_table = lake.table(lake.gold, "moved")
    relocated_table.overwrite(create_yearly_df(spark, YEARLY_ROWS[:1]))
    relocated_table.register()
    assert_rows(relocated_table.read(), YEARLY_ROWS[:1])


def test_year_filter_prunes_partitions(spark, lake):
    df = (
        lake.table_by_year(lake.gold, "by_year")
        .publish(create_yearly_df(spark))
        .filter("year = 2021")
    )
    assert "PartitionFilters: [isnotnull(year" in get_executed_plan(df)
    assert all("year=2021" in path for path in df.inputFiles())


def test_attach_restores_catalog_after_database_is_dropped(spark, lake):
    lake.table(lake.silver, "plain").publish(create_yearly_df(spark))
    lake.table_by_year(lake.gold, "by_year").publish(create_yearly_df(spark))
    with pytest.raises(PySparkException):
        lake.table(lake.gold, "unfinished").publish(
            failing(create_yearly_df(spark).repartition(1))
        )
    lake.versioned_table(lake.gold, "live").publish(create_yearly_df(spark))
    spark.sql(f"DROP DATABASE {lake.database_name} CASCADE")

    lake.attach()
    names = [table.name for table in spark.catalog.listTables()]
    assert names == ["by_year", "live", "plain"]
    for name in names:
        assert_rows(spark.sql(f"SELECT * FROM {name}"), YEARLY_ROWS)


def test_publish_does_not_drop_managed_table_with_same_name(spark, lake):
    table = lake.table(lake.gold, "taken")
    lake.database.create()
    spark.range(3).write.saveAsTable(table.full_name)
    with pytest.raises(ValueError, match="not external"):
        table.publish(create_yearly_df(spark))
    assert table.read().count() == 3


def test_catalog_points_to_latest_version(spark, lake):
    table = lake.versioned_table(lake.gold, "live")
    table.publish(create_yearly_df(spark))
    first_version_df = table.read()
    assert_rows(spark.table(f"{lake.database_name}.live"), YEARLY_ROWS)
    table.publish(first_version_df.filter("year = 2021"))
    assert_rows(spark.table(f"{lake.database_name}.live"), YEARLY_ROWS[:1])
    assert_rows(first_version_df, YEARLY_ROWS)


def test_replace_partitions_accepts_input_read_from_target_table(spark, lake):
    table = lake.table_by_year(lake.gold, "by_year")
    table.publish(create_yearly_df(spark))
    mtimes_before = get_parquet_mtimes(f"{table.path}/year=2021")
    replacement_df = (
        table.read_files().filter("year = 2022").withColumn("year", F.lit(2023))
    )
    table.replace_partitions([2022, 2023, None], replacement_df)
    table.register()
    for df in (table.read(), spark.read.parquet(table.path)):
        assert_rows(df, [("a", 2021), ("b", 2023), ("b", 2023)])
    assert get_parquet_mtimes(f"{table.path}/year=2021") == mtimes_before


def test_failed_rewrite_leaves_table_unchanged(spark, lake):
    for table in (
        lake.table(lake.gold, "plain"),
        lake.table_by_year(lake.gold, "by_year"),
    ):
        table.publish(create_yearly_df(spark))
        with pytest.raises(PySparkException):
            table.rewrite(failing)
        for df in (table.read(), spark.read.parquet(table.path)):
            assert_rows(df, YEARLY_ROWS)
        table.rewrite(lambda df: df.filter("name != 'b'"))
        for df in (table.read(), spark.read.parquet(table.path)):
            assert_rows(df, [("a", 2021), ("c", None)])


def test_table_stays_readable_when_rewrite_fails_copying_from_staging(
    spark, lake, monkeypatch
):
    table = lake.table(lake.gold, "plain")
    table.publish(create_yearly_df(spark))

    def fail_on_table_path(df, folder, file_format):
        overwrite_folder(
            failing(df) if folder == table.path else df, folder, file_format
        )

    with monkeypatch.context() as patched, pytest.raises(PySparkException):
        patched.setattr("examlake.sources.tables.overwrite_folder", fail_on_table_path)
        table.rewrite(lambda df: df.filter("name != 'a'"))
    assert_rows(table.read(), YEARLY_ROWS[1:])
    table.drop()
    lake.attach()
    assert_rows(table.read(), YEARLY_ROWS[1:])

    table.rewrite(lambda df: df.filter("name != 'c'"))
    for df in (table.read(), spark.read.parquet(table.path)):
        assert_rows(df, YEARLY_ROWS[1:3])
    assert get_parquet_mtimes(lake.gold) == get_parquet_mtimes(table.path)


def test_uncommitted_version_is_ignored(spark, lake):
    table = lake.versioned_table(lake.gold, "live")
    assert table.latest() is None
    table.publish(spark.range(1), batch=1)
    with pytest.raises(PySparkException):
        table.publish(failing(spark.range(5)), batch=2)
    # Simulate a truncated commit marker.
    Path(table.path, "00000002", "_finished.json").write_text('{"bat')
    assert table.latest().note == {"batch": 1}

    table.publish(spark.range(3), batch=2)
    assert table.read().count() == 3


def test_writer_deletes_only_its_own_expired_versions(spark, lake):
    lake.versioned_table(lake.gold, "live").publish(spark.range(1))
    table = lake.versioned_table(lake.gold, "live")
    for _ in range(RETAINED_VERSIONS + 2):
        table.publish(spark.range(1))
    superseded_versions = [
        int(Path(folder).name) for folder in lake.superseded_folders()
    ]
    assert superseded_versions == [1, *range(4, RETAINED_VERSIONS + 3)]


def test_small_batch_reads_only_matching_slots(spark, lake):
    stored_df = lake.table(lake.silver, "slotted").publish(
        cluster_by_slot(spark.range(100_000), "id")
    )
    pruned_df = read_matching_slots(stored_df, spark.range(7, 9), "id")
    assert {7, 8} <= {row.id for row in pruned_df.collect()} and pruned_df.count() < 100
    assert "PushedFilters: [In(slot" in get_executed_plan(pruned_df)


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(path.startswith(f"file://{checkpoint_dir}/") for path in df.inputFiles())
    assert create_scratch_folder(spark).startswith(f"{checkpoint_dir}/")


def test_cleanup_deletes_only_intermediate_folders(spark):
    existing_df = materialize(spark.range(5))
    before = set(list_names(spark, checkpoint_root(spark)))

    def build():
        nested_df = materialize_and_clean_up(
            lambda: materialize(existing_df.filter("id > 0"))
        )
        return materialize(nested_df.filter("id < 4"))

    result_df = materialize_and_clean_up(build)
    after = set(list_names(spark, checkpoint_root(spark)))
    assert before < after and len(after - before) == 1
    assert_rows(result_df, [(1,), (2,), (3,)])
    assert existing_df.count() == 5


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = materialize(spark.range(10, numPartitions=1))
    for _ in range(4):
        df = materialize(df.join(df, "id"))
    assert int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 10_000


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_session)


def test_session_defaults_respect_and_restore_existing_config(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {set_key: "99", unset_key: "5"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)
