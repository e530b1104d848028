"""Test jobs on small synthetic datasets against manually calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from examlake.jobs import discover_jobs
from examlake.schema import (
    COMPETENCY_COLUMNS,
    CORE_COLUMNS,
    PRESENCE_COLUMNS,
    SHEET_LENGTH,
)
from tests.awkward_tables import write_tables
from tests.support import (
    START_TIME,
    assert_rows,
    make_correction,
    make_delivery_lines,
    make_record,
)

JOBS = discover_jobs()
PLACE_COLUMNS = (
    "co_municipio",
    "no_municipio",
    "sg_uf",
    "no_regiao",
    "latitude",
    "longitude",
)
PLACES = [
    ("1", "São João", "AA", "North", 0.0, 0.0),
    ("2", "Vila Nova", "BB", "North", 0.0, 90.0),
]
FIXED_TABLES = {
    "municipalities": [dict(zip(PLACE_COLUMNS, place)) for place in PLACES],
    "code_labels": [{"field_name": "q006", "code": "A", "code_label": "lowest"}],
    "booklet_keys": [
        {
            "co_prova": "1",
            "co_posicao": position,
            "co_item": position,
            "tx_gabarito": letter,
        }
        for position, letter in enumerate(["A", "B", None], 1)
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, this_year=(), last_year=(), **tables):
        microdata_tables = {"microdata_2022": this_year, "microdata_2021": last_year}
        return JOBS[job_name](
            spark, write_tables(tmp_path, FIXED_TABLES | microdata_tables | tables)
        )

    return run_job


def make_uniform_score_record(score, registration="1", **fields):
    return make_record(registration, *[score] * 5, **fields)


def essay(score, registration="1", **fields):
    return make_record(registration, None, None, None, None, score, **fields)


def make_answer_sheet_record(responses, registration="1", score=500, **fields):
    padded_responses = responses.ljust(SHEET_LENGTH, "C")
    return make_uniform_score_record(
        score, registration, co_prova_mt="1", tx_respostas_mt=padded_responses, **fields
    )


class TestMarts:
    def test_mart_age_sex(self, run):
        rows = [
            essay(1, tp_faixa_etaria=age, tp_sexo="F") for age in ("11", "11", "011")
        ]
        expected = [(2022, "Entre 26 e 30 anos", "F", 2), (2022, "011", "F", 1)]
        assert_rows(run("mart_age_sex", [*rows, essay(None)]), expected)
        assert_rows(run("stream_mart_age_sex", rows[:1], rows[1:]), expected)

    def test_mart_city_codes(self, run):
        rows = [essay(" ", nu_ano=" 2022", tp_escola="2", co_municipio_prova="1")] * 2
        assert_rows(
            run("mart_city_codes", rows), [(2022, None, None, None, "2", "1", None, 2)]
        )

    def test_complete_scores_extract(self, run):
        rows = [
            make_record("1", 1, " 2.5", 3, 4, 5, tp_faixa_etaria="2"),
            make_uniform_score_record("NaN"),
            make_uniform_score_record(1, None),
        ]
        expected = [("1", 1.0, 2.5, 3.0, 4.0, 5.0, "17 anos", None)]
        assert_rows(run("complete_scores_extract", rows), expected)

    def test_mart_small_cell_pooling(self, run):
        cell_sizes = {"A1F": 10, "A2F": 6, "A2M": 4, "A1M": 9, "A3F": 2, "B4F": 3}
        rows = [
            essay(1, sg_uf_prova=state, co_municipio_prova=city, tp_sexo=sex)
            for (state, city, sex), size in cell_sizes.items()
            for _ in range(size)
        ]
        assert_rows(
            run("mart_small_cell_pooling", rows).drop("tp_faixa_etaria"),
            [
                ("cell", "A", "1", "F", 10),
                ("city", "A", "2", None, 10),
                ("state", "A", None, None, 11),
                ("nation", None, None, None, 3),
            ],
        )

    def test_silver_typed_load(self, run):
        row = make_record(
            "1", "512,3", 2, 3, 4, 5, tp_faixa_etaria="01", tp_escola="3.0"
        )
        expected_row = (
            2022,
            "1",
            date(2022, 1, 1),
            1,
            *[None] * 5,
            2.0,
            3.0,
            4.0,
            5.0,
            2,
        )
        assert_rows(run("silver_typed_load", [row]), [expected_row])

    def test_silver_schema_replace(self, run):
        columns_df = run(
            "silver_schema_replace", [essay(1, q025="A"), essay(1)], [essay(1)] * 3
        )
        assert_rows(
            columns_df.filter("column_name IN ('q025', 'tp_lingua')"),
            [("q025", 32, 2, 1)],
        )

    def test_catalog_reregister(self, run):
        rows = [essay(1), essay(1), essay(1, None, nu_ano="abc")]
        assert_rows(run("catalog_reregister", rows), [(2022, 2, 1), (None, 1, 0)])


class TestReports:
    def test_age_sex_pyramid(self, run):
        demographics = [("1", "F"), ("01", "M"), ("3", "f"), (" 3", "F"), ("21", "F")]
        rows = [essay(1, tp_faixa_etaria=age, tp_sexo=sex) for age, sex in demographics]
        expected = [(1, 1, 1, 0, 0.5), (2, 0, 0, 0, 0.5), (3, 1, 0, 1, 1.0)]
        expected += [(band, 0, 0, 0, 1.0) for band in range(4, 21)]
        assert_rows(run("age_sex_pyramid", rows).drop("uf_prova"), expected)

    def test_attendance_by_city(self, run):
        attendance_codes = ("1111", "1111", "1111", "0110", "1021", "0000")
        rows = [dict(zip(PRESENCE_COLUMNS, codes)) for codes in attendance_codes]
        assert_rows(
            run("attendance_by_city", rows), [(2022, None, 6, 3, 1, 1, 1, 1, 0.25)]
        )

    def test_background_score_profile(self, run):
        rows = [
            *(make_uniform_score_record(score, q006="A") for score in (400, 500, 600)),
            make_uniform_score_record(900, q006="B"),
        ]
        assert_rows(
            run("background_score_profile", rows).filter("field_name = 'q006'"),
            [
                ("q006", "A", "lowest", 3, 500.0, 100.0),
                ("q006", "B", None, 1, 900.0, None),
            ],
        )

    def test_demographic_cube(self, run):
        cube_df = run(
            "demographic_cube", [essay(400, tp_sexo="F"), essay(600), essay("N/D")]
        )
        assert cube_df.count() == 8 * 2 + 8
        assert_rows(
            cube_df.filter("rolled_up IN (13, 15)").drop(
                "sg_uf_prova", "tp_faixa_etaria", "tp_escola"
            ),
            [(13, "F", 1, 400.0), (13, None, 2, 600.0), (15, None, 3, 500.0)],
        )

    def test_essay_competency_profile(self, run):
        def make_graded_essay(*scores):
            competency_scores = dict(zip(COMPETENCY_COLUMNS, map(str, scores)))
            return essay(sum(scores), tp_status_redacao="1", **competency_scores)

        rows = [
            make_graded_essay(*[200] * 5),
            make_graded_essay(120, 80, 80, 100, 200),
            essay(0),
            essay(None),
        ]
        expected = [(None, 3, 1, 1, 2, 160.0, 140.0, 140.0, 150.0, 200.0, 2)]
        assert_rows(run("essay_competency_profile", rows), expected)

    def test_exam_travel_distance(self, run):
        city_scores = [("1", 500), ("2", 500), ("2", None), ("unknown", 500)]
        rows = [
            essay(score, co_municipio_esc="1", co_municipio_prova=city)
            for city, score in city_scores
        ]
        quarter_circumference_km = math.pi / 2 * 6371
        assert_rows(
            run("exam_travel_distance", rows),
            [("1", 3, 2, 1, quarter_circumference_km, quarter_circumference_km)],
        )

    def test_school_type_gap(self, run):
        students = [(470, "2"), (530, "2"), (560, "3"), (640, "3"), (0, "1")]
        gaps_df = run(
            "school_type_gap",
            [
                make_uniform_score_record(score, tp_escola=school_type)
                for score, school_type in students
            ],
        )
        assert_rows(
            gaps_df.filter("subject = 'mt'"),
            [(None, "mt", 2, 2, 500.0, 600.0, 100.0, 50.0)],
        )

    def test_score_correlations(self, run):
        rows = [
            make_record("1", 1, 1, 3, 7, None),
            make_record("1", 3, 2, 2, 7, 1),
            make_record("1", 2, 3, 1, 7),
        ]
        assert_rows(
            run("score_correlations", rows)
            .filter("subject_a = 'ch'")
            .drop("uf_prova", "subject_a"),
            [("cn", 3, 0.5), ("lc", 3, -1.0), ("mt", 3, None), ("redacao", 1, None)],
        )

    def test_score_rollup_geography(self, run):
        scores = [(300, "1"), (500, "1"), (700, "2")]
        rollup_df = run(
            "score_rollup_geography",
            [
                make_uniform_score_record(score, co_municipio_prova=city)
                for score, city in scores
            ],
        )
        assert_rows(
            rollup_df.select(
                "geo_level", "sg_uf", "co_municipio", "candidates", "media_redacao"
            ),
            [
                *[("city", "AA", "1", 2, 400.0), ("city", "BB", "2", 1, 700.0)],
                *[("state", "AA", None, 2, 400.0), ("state", "BB", None, 1, 700.0)],
                *[("region", None, None, 3, 500.0), ("nation", None, None, 3, 500.0)],
            ],
        )

    def test_state_year_over_year(self, run):
        this_year = [
            make_uniform_score_record(500),
            make_uniform_score_record(600),
            make_uniform_score_record(1, sg_uf_prova="AA"),
        ]
        assert_rows(
            run(
                "state_year_over_year", this_year, [make_uniform_score_record(400)]
            ).filter("subject = 'cn'"),
            [
                (None, "cn", 1, 2, 400.0, 550.0, 150.0),
                ("AA", "cn", 0, 1, None, 1.0, None),
            ],
        )

    def test_state_change_by_income(self, run):
        last_year = [
            make_uniform_score_record(400, q006="A"),
            make_uniform_score_record(600, q006="B"),
        ]
        this_year = [
            make_uniform_score_record(410, q006="A"),
            *[make_uniform_score_record(610, q006="B")] * 3,
        ]
        assert_rows(
            run("state_change_by_income", this_year, last_year),
            [(None, 60.0, 10.0, 50.0)],
        )

    def test_school_year_over_year(self, run):
        def make_school_records(low_score, high_score):
            return [
                make_uniform_score_record(low_score, co_escola="7"),
                make_uniform_score_record(high_score, co_escola="7"),
            ] * 5

        change_df = run(
            "school_year_over_year",
            make_school_records(480, 720),
            make_school_records(410, 590),
        )
        assert_rows(change_df, [("7", 10, 10, 500.0, 600.0, 100.0, 50.0)])


class TestRankings:
    def test_candidate_national_rank(self, run):
        rows = [
            make_record("a", 0.1, 0.2, 0, 0, 0, co_municipio_prova="1"),
            make_record("b", 0.3, 0, 0, 0, 0),
            make_uniform_score_record(1, "c", co_municipio_prova="1"),
            make_uniform_score_record(0, "d"),
        ]
        assert_rows(
            run("candidate_national_rank", rows),
            [
                *[("c", "1", 5.0, 1, 1, 100.0), ("a", "1", 0.3, 2, 2, 75.0)],
                *[("b", None, 0.3, 2, 1, 75.0), ("d", None, 0.0, 4, 2, 25.0)],
            ],
        )

    def test_top_candidates_by_state(self, run):
        rows = [
            *(make_uniform_score_record(100, f"{number:03}") for number in range(120)),
            make_uniform_score_record(200, "119"),
        ]
        top_candidates_df = run("top_candidates_by_state", rows).filter(
            "place <= 2 OR place >= 100"
        )
        assert_rows(
            top_candidates_df.drop("uf_prova"),
            [(1, "119", 1e3), (2, "000", 500.0), (100, "098", 500.0)],
        )


class TestDistributions:
    def test_city_score_outliers(self, run):
        scores = [*[500] * 14, *[510] * 14, 470, 469.9, 540, 540.1]
        outliers_df = run(
            "city_score_outliers",
            [essay(score, co_municipio_prova="1") for score in scores],
        )
        expected = [(469.9, 500.0, 510.0, "low"), (540.1, 500.0, 510.0, "high")]
        assert_rows(outliers_df.select("score", "q1", "q3", "side"), expected)

    def test_score_drift_between_years(self, run):
        drift_df = run(
            "score_drift_between_years",
            [*map(essay, (3, 9))],
            [*map(essay, (1, 2, 2, 4))],
        )
        assert_rows(drift_df, [(None, "redacao", 4, 2, 0.75)])

    def test_score_histogram(self, run):
        histogram_df = run("score_histogram", [*map(essay, (-1, 0, 19.9, 1000))])
        expected = [(-20, 1, 1.0), (0, 2, 0.75), (1000, 1, 0.25)]
        assert_rows(histogram_df.drop("file_year", "subject"), expected)

    def test_score_linking_table(self, run):
        linking_df = run(
            "score_linking_table",
            [*map(essay, (5, "5.0", 7, 9))],
            [*map(essay, (10, 20))],
        )
        assert_rows(
            linking_df.drop("subject"),
            [(5.0, 0.5, 10.0), (7.0, 0.75, 20.0), (9.0, 1.0, 20.0)],
        )

    def test_score_variance_shares(self, run):
        rows = [
            essay(500 + state_effect + city_effect + school_effect + student_effect)
            | {
                "sg_uf_prova": f"{state_effect}",
                "co_municipio_prova": f"{city_effect}",
                "co_escola": f"{school_effect}",
            }
            for state_effect in (-1, 1)
            for city_effect in (-2, 2)
            for school_effect in (-2, 2)
            for student_effect in (-4, 4)
        ]
        assert_rows(
            run("score_variance_shares", rows),
            [("redacao", 16, 0.04, 0.16, 0.16, 0.64)],
        )

    def test_state_score_quantiles(self, run):
        quantiles_df = run(
            "state_score_quantiles", [*map(essay, (0, 100, 100, 300, 400))]
        )
        assert_rows(
            quantiles_df, [(2022, None, "redacao", 5, 40.0, 100.0, 100.0, 300.0, 360.0)]
        )

    def test_approx_frequent_profiles(self, run):
        rows = [*[essay(1, tp_sexo="F")] * 1500, essay(1, tp_sexo="M")]
        assert_rows(
            run("approx_frequent_profiles", rows), [(None, None, "F", None, None, 1500)]
        )


class TestQuality:
    def test_city_name_matching(self, run):
        name_variants = [
            ("2", "x", "AA"),
            (None, " SAO  JOAO", "aa"),
            ("9", "Vila Nove", "BB"),
        ]
        columns = ("co_municipio_prova", "no_municipio_prova", "sg_uf_prova")
        rows = [
            dict(zip(columns, row))
            for row in [*name_variants, (None, "Vila Nova", "AA")]
        ]
        assert_rows(
            run("city_name_matching", rows).select("matched_by", "co_municipio"),
            [("code", "2"), ("name", "1"), ("near_name", "2"), ("none", None)],
        )

    def test_column_profile(self, run):
        rows = [{"tp_sexo": value} for value in ("M", "F", "M", "F", "   ", "", None)]
        profile_df = run("column_profile", rows).filter(
            "file_year = 2022 AND column_name = 'tp_sexo'"
        )
        assert_rows(profile_df, [(2022, "tp_sexo", 7, 2, 1, 3, 3, "F", 2)])

    def test_code_drift_between_years(self, run):
        this_year, last_year = (
            [{"q002": code} for code in codes] for codes in ("ACCC", "AB")
        )
        drift_df = run("code_drift_between_years", this_year, last_year).filter(
            "column_name = 'q002'"
        )
        columns = ("new_codes", "vanished_codes", "moved_share", "most_moved_code")
        assert_rows(drift_df.select(*columns), [(1, 1, 0.75, "C")])

    def test_dictionary_recode(self, run):
        recoded_df = run(
            "dictionary_recode", [essay(1, q002="A", q006="A"), essay(1, q006="a")]
        )
        expected = [("A", "lowest", 1), (None, "a", 1)]
        assert_rows(recoded_df.select("q002", "q006", "unlabelled"), expected)

    def test_layer_reconciliation(self, run):
        rows = [
            essay(None, None),
            essay(1, None),
            essay("x"),
            make_uniform_score_record("1e2"),
            make_uniform_score_record(1),
            make_uniform_score_record(2),
        ]
        assert_rows(run("layer_reconciliation", rows), [(2022, None, 6, 1, 1, 1, 1, 2)])

    def test_record_validation(self, spark, lake, tmp_path):
        codes = dict.fromkeys(
            ("tp_faixa_etaria", "tp_escola", "co_municipio_prova"), "1"
        )
        valid_record = make_uniform_score_record(
            500, "1" * 12, tp_sexo="F", sg_uf_prova="AA", **codes
        )
        valid_record |= dict.fromkeys(PRESENCE_COLUMNS, "1")
        invalid_record = valid_record | {
            "nu_inscricao": "2",
            "sg_uf_prova": "BB",
            "nu_nota_cn": "1200",
        }
        data_dir = write_tables(
            tmp_path, FIXED_TABLES | {"microdata_2022": [valid_record, invalid_record]}
        )
        failures_df = JOBS["record_validation"](spark, data_dir, lake)
        assert_rows(failures_df, [(2022, "2", "id,city,score")])
        for table_prefix, row in (
            ("validated", valid_record),
            ("quarantined", invalid_record),
        ):
            stored_df = spark.table(f"{lake.database_name}.{table_prefix}_records")
            assert_rows(stored_df.select(*row), [row.values()])

    def test_registration_dedup(self, run):
        this_year = [
            essay(900),
            make_record("1", 1, None, None, None, 2),
            make_uniform_score_record(1, None),
        ]
        expected_row = ("1", 2022, 1.0, None, None, None, 2.0, 3)
        assert_rows(
            run("registration_dedup", this_year, [make_uniform_score_record(1000)]),
            [expected_row],
        )

    def test_registration_conflicts(self, run):
        rows = [essay(1), essay(2, q002="A"), essay(1, "copied"), essay(1, "copied")]
        assert_rows(
            run("registration_conflicts", rows), [("1", 2, "nu_nota_redacao,q002")]
        )

    def test_reidentification_risk(self, run):
        rows = [{"tp_sexo": sex} for sex in "F" * 12 + "MM" + "x"]
        assert_rows(run("reidentification_risk", rows), [(2022, None, 15, 1, 3, 0.2)])

    def test_public_microdata_release(self, run):
        rows = [
            make_uniform_score_record(500 + i, tp_sexo="F", co_municipio_prova=str(i))
            for i in range(10)
        ]
        generalized_row = ("subjects", None, None, None, "F", None, *[500] * 6)
        released_df = run(
            "public_microdata_release",
            [*rows, make_uniform_score_record(900, tp_sexo="F")],
        )
        assert_rows(released_df, [*[generalized_row] * 10, ("none", *[None] * 11)])


class TestDeliveries:
    # Synthetic file content with mixed encodings and malformed lines.
    CONTENT = (
        b'NU_ANO;X;tp_sexo\n2023;a;"\xe3;"\n\n2023\nNU_ANO;X;tp_sexo\n1;2;3;4\na"b;;'
    )

    def test_delivery_file_read(self, run):
        parsed_df = run(
            "delivery_file_read",
            delivery_lines=make_delivery_lines({"a": self.CONTENT}),
        )
        expected = [(2, "2023", "ã;"), (4, "2023", None), (6, "1", "3")]
        assert_rows(parsed_df.select("line_no", "nu_ano", "tp_sexo"), expected)

    def test_delivery_line_quarantine(self, run):
        quarantined_df = run(
            "delivery_line_quarantine",
            delivery_lines=make_delivery_lines({"a": self.CONTENT}),
        )
        reasons = (
            "empty_line too_few_fields repeated_header too_many_fields stray_quote"
        )
        assert_rows(
            quarantined_df.select("line_no", "reason"), enumerate(reasons.split(), 3)
        )

    def test_delivery_file_manifest(self, run):
        files = {
            "a": b"x\ny",
            "b": b"x\ny",
            "c": b"y\nx",
            "d": "ã".encode(),
            "e": b"\xe3",
        }
        assert_rows(
            run("delivery_file_manifest", delivery_lines=make_delivery_lines(files)),
            [
                ("a", 2, 2, "ascii", None),
                ("b", 2, 2, "ascii", "a"),
                ("c", 2, 2, "ascii", None),
                ("d", 1, 2, "utf-8", None),
                ("e", 1, 1, "iso-8859-1", None),
            ],
        )

    def test_delivery_header_drift(self, run):
        header = ";".join(["X", *reversed(CORE_COLUMNS[1:]), "NU_ANO"]).encode()
        drift_df = run(
            "delivery_header_drift", delivery_lines=make_delivery_lines({"a": header})
        )
        assert_rows(drift_df, [("a", 15, "nu_inscricao", "x", "nu_ano", False)])


class TestCorrections:
    MESSAGES = [
        *[make_correction(1, "U", 0, essay(600))] * 2,
        make_correction(2, "D", 1, essay(None), delay=40),
        make_correction(3, "U", 60, essay(599.9)),
    ]

    def test_correction_history(self, run):
        history_df = run("correction_history", corrections=self.MESSAGES)
        assert_rows(
            history_df.select(
                "version_no", "valid_from", "valid_to", "nu_nota_redacao"
            ),
            [
                (1, START_TIME, START_TIME + timedelta(1), 600.0),
                (3, START_TIME + timedelta(60), None, 599.9),
            ],
        )

    def test_state_essay_means_as_of(self, run):
        original_rows = [essay(500), essay(100, "other")]
        assert_rows(
            run(
                "state_essay_means_as_of", original_rows, corrections=self.MESSAGES
            ).drop("uf_prova"),
            [
                (date(2023, 2, 1), 2, 350.0),
                (date(2023, 3, 1), 1, 100.0),
                (date(2023, 4, 1), 2, 349.95),
            ],
        )

    def test_stream_correction_daily_counts(self, run):
        assert_rows(
            run("stream_correction_daily_counts", corrections=self.MESSAGES).drop(
                "uf_prova"
            ),
            [
                (date(2023, 2, 1), 1, 0, 0),
                (date(2023, 2, 2), 1, 1, 1),
                (date(2023, 4, 2), 1, 0, 0),
            ],
        )

    def test_stream_score_change_alerts(self, run):
        original_rows = [essay(500), essay(0)]
        alerts_df = run(
            "stream_score_change_alerts", original_rows, corrections=self.MESSAGES
        )
        assert_rows(alerts_df, [(1, "redacao", "1", 500.0, 600.0)])


class TestAnswerSheets:
    SHEETS = [
        make_answer_sheet_record("AB"),
        make_answer_sheet_record("AB"),
        make_answer_sheet_record("A."),
        make_answer_sheet_record("a*"),
    ]

    def test_answer_sheet_marking(self, run):
        graded_df = run("answer_sheet_marking", self.SHEETS).drop(
            "nu_inscricao", "co_prova_mt"
        )
        assert_rows(graded_df, [(2, 0, 0), (2, 0, 0), (1, 0, 1), (0, 2, 0)])

    def test_question_statistics(self, run):
        expected = [
            (1, 4, 0.75, 3, 0, 0, 0, 0, 1, 3**-0.5),
            (2, 4, 0.5, 0, 2, 0, 0, 0, 2, 3**-0.5),
        ]
        assert_rows(run("question_statistics", self.SHEETS), expected)

    def test_booklet_reliability(self, run):
        reliability_df = run("booklet_reliability", self.SHEETS)
        columns = ("sheets", "questions", "mean_right", "reliability")
        assert_rows(reliability_df.select(*columns), [(4, 2, 1.25, 8 / 11)])

    def test_question_fairness_by_sex(self, run):
        female_sheets = ["A.", "A.", "A.", ".B"]
        male_sheets = ["A.", ".B", ".B", ".B"]
        rows = [
            *(make_answer_sheet_record(sheet, tp_sexo="F") for sheet in female_sheets),
            *(make_answer_sheet_record(sheet, tp_sexo="M") for sheet in male_sheets),
        ]
        fairness_df = run("question_fairness_by_sex", rows).select(
            "co_item", "odds_ratio", "z_score"
        )
        assert_rows(fairness_df, [(1, 9.0, 7**0.5 / 2), (2, 1 / 9, -(7**0.5) / 2)])

    def test_math_score_mismatches(self, run):
        rows = [
            *[make_answer_sheet_record("AB")] * 30,
            make_answer_sheet_record("AB", "odd", 900),
            make_answer_sheet_record("A.", "alone", 900),
        ]
        flagged_df = run("math_score_mismatches", rows).select(
            "nu_inscricao", "right_count", "side"
        )
        assert_rows(flagged_df, [("odd", 2, "high")])
