"""Test the CLI end to end, from ingesting yearly files to querying a mart."""

import pytest

from examlake.cli import main
from examlake.jobs import discover_jobs
from examlake.plans.layers.gold import gold_table
from examlake.plans.marts.published import STATE_SCORES
from examlake.streaming.silver import read_live_silver
from tests.awkward_tables import write_tables
from tests.support import assert_rows, make_correction, make_record, write_yearly_files


@pytest.fixture
def command(lake):
    layer_args = ["--bronze", lake.bronze, "--silver", lake.silver, "--gold", lake.gold]
    return lambda *args: main([*args, *layer_args, "--database", lake.database_name])


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_output_and_rejects_existing_directory(spark, small_dir, tmp_path):
    args = [
        "run",
        "mart_city_codes",
        "--data",
        small_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    main(args)
    expected = discover_jobs()["mart_city_codes"](spark, small_dir).collect()
    assert_rows(spark.read.parquet(args[-1]), expected)
    with pytest.raises(Exception, match="already exists"):
        main(args)


def test_write_command_requires_lake():
    with pytest.raises(SystemExit, match="--lake"):
        main(["refresh", "--bronze", "only"])


def test_job_rejects_unsupported_lake_option(empty_dir):
    with pytest.raises(SystemExit, match="takes no --lake"):
        main(["run", "score_histogram", "--data", empty_dir, "--lake", "unused"])


def test_refresh_merge_corrections_and_query(spark, lake, command, tmp_path, capsys):
    write_yearly_files(lake)
    command("refresh")
    withdrawal_tables = {"corrections": [make_correction(1, "D", 0, make_record("1"))]}
    command("merge", "--data", write_tables(tmp_path / "data", withdrawal_tables))
    command("erase", "--data", str(tmp_path / "data"))
    command("cluster-gold")
    command("publish-marts")
    means_df = (
        STATE_SCORES.table(lake).read().select("uf_prova", "media_ciencia_humanas")
    )
    assert_rows(means_df, [("AA", 500.1), (None, 2.0)])

    spark.sql(f"DROP DATABASE {lake.database_name} CASCADE")
    capsys.readouterr()
    command("sql", "SELECT concat('rows: ', count(*)) FROM gold")
    assert "rows: 4" in capsys.readouterr().out


def test_load_year_is_incremental_and_idempotent(lake, command):
    write_yearly_files(lake)
    for year in ("2022", "2021", "2022"):
        command("load-year", year)
    assert_rows(gold_table(lake).read().groupBy("year").count(), [(2021, 1), (2022, 4)])


def test_stream_silver_uses_source_encoding_and_columns(lake, command, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    text = "NU_ANO;Q099;NU_NOTA_REDACAO\n2023;ã;600\n2023;cut"
    (landing_dir / "part.csv").write_text(text, encoding="latin-1")
    command("stream-silver", str(landing_dir), "--encoding", "ISO-8859-1")
    assert read_live_silver(lake).columns == ["nu_ano", "q099", "nu_nota_redacao"]
    assert_rows(read_live_silver(lake), [("2023", "ã", "600")])
    quarantine_df = lake.spark.table(f"{lake.database_name}.malformed_lines_live")
    assert_rows(quarantine_df, [("2023", "2023;cut")])
