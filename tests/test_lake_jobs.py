"""Tests for lake job side effects: table registration, file preservation and candidate erasure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from examlake.plans.corrections.erasure import registration_erasure
from examlake.plans.corrections.history import correction_history
from examlake.plans.corrections.incremental import (
    count_mart_table,
    initialize_count_mart,
)
from examlake.plans.corrections.merge import merge_corrections
from examlake.plans.corrections.publishing import corrected_marts_publish
from examlake.plans.deliveries.parsing import delivery_file_read
from examlake.plans.deliveries.resends import (
    delivery_redundant_files,
    delivery_silver_load,
)
from examlake.plans.layers.gold import gold_load, gold_table, wrong_year_table
from examlake.plans.layers.intake import ingest_deliveries, ingest_year
from examlake.plans.layers.restore import lake_catalog_restore, restore_catalog
from examlake.plans.layers.silver import silver_table, silver_typed_load
from examlake.plans.marts.counts import mart_small_cell_pooling
from examlake.plans.marts.published import AGE_SEX, ALL_MARTS, publish_marts
from examlake.plans.marts.star import (
    PLACE,
    fact_table,
    gold_star_schema,
    load_star_year,
    read_star,
)
from examlake.sources.dataset import read_source, read_year
from tests.awkward_tables import write_tables
from tests.support import (
    assert_rows,
    make_correction,
    get_parquet_mtimes,
    make_delivery_lines,
    make_record,
    create_records_df,
    select_rows,
    create_source_df,
)


def stored(lake, table_name):
    return lake.spark.table(f"{lake.database_name}.{table_name}")


def test_resend_truncated_at_any_byte_adds_no_duplicates(spark, lake, tmp_path):
    header = b"NU_INSCRICAO;NO_MUNICIPIO_PROVA;NU_NOTA_REDACAO"
    content = header + "\n1;São;500\n2;a;b;600\n3;Vila;960".encode()
    truncated_files = {
        f"cut at {end}": content[:end] for end in range(len(header), len(content))
    }
    files = {
        "whole": content,
        "whole again": content,
        "other": header + b"\n4;Vila;9",
        **truncated_files,
    }
    data_dir = write_tables(
        tmp_path / "data", {"delivery_lines": make_delivery_lines(files)}
    )

    redundant_df = delivery_redundant_files(spark, data_dir).select(
        "file_name", "contained_in"
    )
    assert_rows(
        redundant_df, [(name, "whole") for name in ("whole again", *truncated_files)]
    )
    silver_df = delivery_silver_load(spark, data_dir, lake).select(
        "nu_inscricao", "nu_nota_redacao"
    )
    assert_rows(silver_df, [("1", "500"), ("3", "960"), ("4", "9")])
    quarantined_df = stored(lake, "line_quarantine").filter(
        "file_name IN ('whole', 'cut at 52')"
    )
    assert_rows(quarantined_df.select("raw_line"), [(b"2;a;b;600",), (b"1;S\xc3",)])


@pytest.mark.parametrize(
    "job, table",
    [
        (correction_history, "correction_history"),
        (delivery_file_read, "delivered_records"),
        (mart_small_cell_pooling, "mart_pooled_cells"),
        (silver_typed_load, "silver_typed"),
    ],
)
def test_job_output_is_queryable_in_new_catalog(spark, lake, awkward_dir, job, table):
    expected = job(spark, awkward_dir, lake).collect()
    spark.sql(f"DROP DATABASE {lake.database_name} CASCADE")
    lake.attach()
    assert_rows(spark.sql(f"SELECT * FROM {table}"), expected)


def test_restores_batch_and_streaming_tables_without_rewriting_files(
    spark, lake, tmp_path
):
    tables = {
        "microdata_2022": [make_record("stays"), make_record("goes", 1, 1, 1, 1, 100)],
        "corrections": [
            make_correction(1, "U", 1, make_record("stays", 500, 500, 500, 500, 800)),
            make_correction(2, "U", 1, make_record("goes", 1, 1, 1, 1, 120)),
            make_correction(3, "D", 2, make_record("goes")),
            *[make_correction(4, "X", 1, make_record("odd", 1, 1, 1, 1, 40))] * 2,
        ],
    }
    expected = [
        ("gold", 1, 800.0),
        ("quarantined_corrections", 1, 40.0),
        ("validated_records", 0, None),
        ("quarantined_records", 2, 300.0),
        ("live_corrections", 1, 800.0),
        ("live_score_alerts", 1, 800.0),
        ("live_state_scores", 1, 300.0),
    ]
    data_dir = write_tables(tmp_path / "data", tables)
    assert_rows(lake_catalog_restore(spark, data_dir, lake), expected)
    mtimes_before = get_parquet_mtimes(Path(lake.gold).parent)
    assert_rows(restore_catalog(lake, f"{lake.database_name}_restored"), expected)
    assert get_parquet_mtimes(Path(lake.gold).parent) == mtimes_before


def test_corrected_marts_overwrite_published_marts(spark, lake, tmp_path):
    tables = {
        "microdata_2022": [
            make_record("1", sg_uf_prova="AA"),
            make_record("2", sg_uf_prova="BB"),
        ],
        "corrections": [
            make_correction(
                1, "U", 1, make_record("2", 1, 2, 3, None, 5, sg_uf_prova="CC")
            )
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    gold_load(spark, data_dir, lake)
    publish_marts(lake, ALL_MARTS)
    expected = [("AA", 1, 1, 1, 1, 1, *[500.0] * 5), ("CC", 1, 1, 1, 1, 0, *[None] * 5)]
    assert_rows(corrected_marts_publish(spark, data_dir, lake), expected)
    assert AGE_SEX.table(lake).partition_values() == [2022]


def test_erasure_removes_candidate_from_files_except_tombstones(spark, lake, tmp_path):
    update = make_correction(1, "U", 1, make_record("erased", tp_sexo="F"))
    tables = {
        "microdata_2021": [make_record("erased", nu_ano="2021")],
        "microdata_2022": [
            make_record("erased"),
            make_record("back"),
            make_record("back"),
            make_record(None),
        ],
        "corrections": [
            make_correction(2, "D", 2, make_record("erased")),
            update,
            make_correction(3, "D", 1, make_record("back")),
            make_correction(4, "U", 2, make_record("back", 1, 1, 1, 1, 1)),
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    initialize_count_mart(lake, gold_load(spark, data_dir, lake))
    merge_corrections(lake, create_source_df(spark, "corrections", [update]))
    publish_marts(lake, ALL_MARTS)

    expected = [
        ("silver_2021", 1, 0, 0.0),
        ("silver_2022", 4, 3, 1500.0),
        ("gold", 4, 3, 1500.0),
        ("mart_age_sex", 2, 1, 3.0),
        ("mart_state_scores", 1, 1, 500.0),
    ]
    assert_rows(registration_erasure(spark, data_dir, lake), expected)
    for path in get_parquet_mtimes(lake.silver) | get_parquet_mtimes(lake.gold):
        for row in pq.ParquetFile(path).read().to_pylist():
            is_tombstone = row.get("change_type") == "D" and row["nu_ano"] is None
            assert "erased" not in row.values() or is_tombstone, path
    assert_rows(count_mart_table(lake).read().select("count"), [(3,)])
    expected_on_rerun = [
        (name, rows_after, rows_after, total) for name, _, rows_after, total in expected
    ]
    assert_rows(registration_erasure(spark, data_dir, lake), expected_on_rerun)


def test_ingesting_new_year_evolves_schema_without_rewriting_files(spark, lake):
    records_2021_df = create_records_df(
        spark, [make_record("old", nu_ano=" 2021", q002="A")]
    )
    ingest_year(
        lake,
        2021,
        records_2021_df.select("nu_inscricao", "nu_ano", "nu_nota_redacao", "q002"),
    )
    mtimes_2021 = get_parquet_mtimes(gold_table(lake).path)
    files = {
        "new": b"NU_INSCRICAO;Q099;NU_ANO;YEAR;NU_NOTA_REDACAO\nnew;B;2023;x;600\nlate;B;2021;x;1",
        "unloaded": b"NU_ANO;NU_NOTA_REDACAO;ONLY_SILVER\nabc;600;x",
    }
    ingest_deliveries(
        lake,
        2023,
        create_source_df(spark, "delivery_lines", make_delivery_lines(files)),
    )

    gold_df = gold_table(lake).read()
    assert gold_df.columns == [
        "inscricao",
        "nu_ano",
        "nu_nota_redacao",
        "q002",
        "q099",
        "year",
    ]
    expected = [
        ("old", " 2021", "500", "A", None, 2021),
        ("new", "2023", "600", None, "B", 2023),
    ]
    assert_rows(gold_df, expected)
    assert mtimes_2021.items() < get_parquet_mtimes(gold_table(lake).path).items()
    assert "only_silver" in silver_table(lake, 2023).read().columns
    assert_rows(wrong_year_table(lake).read().select("nu_ano"), [("2021",), ("abc",)])

    update_df = create_source_df(
        spark, "corrections", [make_correction(1, "U", 1, make_record("new"))]
    )
    merge_corrections(lake, update_df)
    assert_rows(gold_table(lake).read().select("nu_ano"), [(" 2021",), ("2022",)])


def test_star_schema_surrogate_keys_are_unique_and_stable(spark, lake, awkward_dir):
    star_df = gold_star_schema(spark, awkward_dir, lake)
    expected_query = """file_year, nu_inscricao, co_municipio_prova, sg_uf_prova, no_municipio,
        no_regiao, tp_faixa_etaria, tp_sexo, tp_st_conclusao, tp_escola, cn, ch, lc, mt, redacao
        FROM scored LEFT JOIN municipalities ON co_municipio = co_municipio_prova
        WHERE nu_nota_redacao IS NOT NULL"""
    assert_rows(
        star_df.drop("place_key", "profile_key"),
        select_rows(expected_query, awkward_dir),
    )
    facts = star_df.collect()
    for key, columns in (("place_key", slice(4, 6)), ("profile_key", slice(8, 12))):
        key_pairs = {(fact[key], fact[columns]) for fact in facts}
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )
        keys_2021 = {fact[key] for fact in facts if fact.file_year == 2021}
        assert 0 < min(keys_2021) and max(keys_2021) < min(
            dict(key_pairs).keys() - keys_2021
        )

    mtimes_2022 = get_parquet_mtimes(f"{fact_table(lake).path}/file_year=2022")
    place_count = PLACE.table(lake).read().count()
    municipalities_df = read_source(spark, awkward_dir, "municipalities")
    load_star_year(lake, 2021, read_year(spark, awkward_dir, 2021), municipalities_df)
    assert_rows(read_star(lake), facts)
    assert PLACE.table(lake).read().count() == place_count
    assert get_parquet_mtimes(f"{fact_table(lake).path}/file_year=2022") == mtimes_2022
