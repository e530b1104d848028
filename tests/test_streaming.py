"""Test streaming jobs with incremental input, restarts and micro-batch replays."""

import random
from pathlib import Path

import pytest

from examlake.sources.dataset import get_source_path
from examlake.sql_definitions import sql_definition
from examlake.streaming.corrections import (
    start_score_alerts,
    stream_correction_daily_counts,
    stream_corrections_upsert,
    stream_score_change_alerts,
)
from examlake.streaming.feeds import stream_source
from examlake.streaming.marts import stream_mart_age_sex, stream_mart_state_scores
from examlake.streaming.silver import (
    read_live_silver,
    start_silver_feed,
    stream_delimited,
)
from examlake.streaming.totals import add_to_totals
from tests.awkward_tables import generate_edge_case_tables, write_rows
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_correction,
    failing,
    make_record,
    create_records_df,
)

STREAMED_TABLES = {
    stream_mart_age_sex: ["microdata_2021", "microdata_2022"],
    stream_mart_state_scores: ["microdata_2022"],
    stream_corrections_upsert: ["corrections"],
    stream_correction_daily_counts: ["corrections"],
    stream_score_change_alerts: ["corrections"],
}


def delete_last_commit(lake):
    """Delete the latest checkpoint commit, simulating a crash between batch output and commit."""
    (commits_dir,) = Path(lake.gold).parent.glob("*/*.progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_incremental_output_matches_sql_across_restarts_and_replays(
    spark, lake, tmp_path, job
):
    data_dir = str(tmp_path / "data")
    tables = generate_edge_case_tables()
    for name, rows in tables.items():
        random.Random(1).shuffle(rows)
        if name not in STREAMED_TABLES[job]:
            write_rows(get_source_path(data_dir, name), name, rows)

    for part in range(3):
        for name in STREAMED_TABLES[job]:
            write_rows(
                f"{get_source_path(data_dir, name)}/{part}.parquet",
                name,
                tables[name][part::3],
            )
        assert_matches_sql(job(spark, data_dir, lake), sql_definition(job), data_dir)
        if part == 1:
            delete_last_commit(lake)


def test_alert_batches_clean_up_scratch_and_do_not_reread_baseline(
    spark, lake, tmp_path
):
    records_df = create_records_df(spark, [make_record(str(i)) for i in range(20)])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())

    def ingest_corrections(ids, baseline_df):
        for i in ids:
            update = make_correction(
                i, "U", 0, make_record(str(i), 500, 500, 500, 500, 600)
            )
            write_rows(
                f"{tmp_path}/corrections.parquet/{i}.parquet", "corrections", [update]
            )
        stream_df = stream_source(
            spark, str(tmp_path), "corrections", files_per_batch=1
        )
        start_score_alerts(stream_df, baseline_df, lake).awaitTermination()

    ingest_corrections([0], records_df)
    ingest_corrections(range(1, 20), failing(records_df))
    alerts_df = spark.table(f"{lake.database_name}.live_score_alerts")
    assert_rows(
        alerts_df.select("batch_id", "new_score"),
        [(batch, 600.0) for batch in range(20)],
    )
    assert set(checkpoint_dir.iterdir()) == before


def test_add_to_totals_rejects_reset_batch_id(spark, lake):
    totals_table = lake.versioned_table(lake.gold, "totals")
    sums_df = spark.sql("SELECT 'key' AS key, 1L AS amount")
    for batch_id in (0, 1, 1):
        add_to_totals(totals_table, sums_df, batch_id, ["key"])
    with pytest.raises(ValueError, match="ahead of its stream"):
        add_to_totals(totals_table, sums_df, 0, ["key"])
    assert_rows(totals_table.read(), [("key", 2)])


def test_landed_files_are_ingested_into_silver_exactly_once(spark, lake):
    landing_dir = Path(lake.bronze)
    landing_dir.mkdir(parents=True)

    def write_and_ingest(files):
        for name, lines in files.items():
            (landing_dir / name).write_text(
                f"NU_INSCRICAO;NU_NOTA_REDACAO\n{lines}", encoding="utf-8"
            )
        columns = ["nu_inscricao", "nu_nota_redacao"]
        stream_df = stream_delimited(
            spark, str(landing_dir), columns, files_per_batch=1
        )
        start_silver_feed(stream_df, lake).awaitTermination()
        return read_live_silver(lake)

    initial_rows = [("1", "500"), ("1", "500"), (" é;", " ")]
    assert_rows(
        write_and_ingest({"a.csv": "1;500\n1;500\n2;\n", "b.csv": '" é;"; \n'}),
        initial_rows,
    )
    delete_last_commit(lake)
    assert_rows(write_and_ingest({}), initial_rows)
    assert_rows(
        write_and_ingest({"c.csv": "1;500\n", "d.csv": ""}),
        [*initial_rows, ("1", "500")],
    )
