"""Edge-case tests for column expressions."""

import math
import random
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from examlake.functions.exact import exact_sum, mean_to_hundredths
from examlake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from examlake.functions.labels import AGE_BAND_LABELS, SCHOOL_TYPE_LABELS, recode
from examlake.functions.parsing import (
    parse_digits,
    parse_integer,
    parse_score,
    parse_year,
)
from examlake.functions.positions import (
    count_per_position,
    matching_positions_mask,
    collect_positions_mask,
)
from examlake.functions.quoting import identifier, string_literal
from examlake.functions.text import decode_line, normalise_text, split_fields
from examlake.sources.summaries import summary_frame
from tests.support import assert_rows


def assert_expression_results(spark, expression, expected, data_type="string"):
    """Assert that an expression on column `value` maps each key of `expected` to its value."""
    df = summary_frame(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", expression).collect()) == expected


def test_parse_score_accepts_only_plain_decimals(spark):
    scores = {
        "512.3": 512.3,
        " 7 ": 7.0,
        "-1": -1.0,
        "0": 0.0,
        "1200": 1200.0,
        "007.50": 7.5,
    }
    invalid = [None, "", " ", "NaN", "Infinity", "512,3", "1e3", "5d", "+5", ".5", "5."]
    invalid += ["5\n", "\t5"]
    assert_expression_results(
        spark, parse_score("value"), scores | dict.fromkeys(invalid)
    )


def test_parse_year_requires_exactly_four_digits(spark):
    invalid = [None, "22", "20222", "abc", "2022-01-01", "2022\n", "+202"]
    assert_expression_results(
        spark,
        parse_year("value"),
        {"2022": 2022, " 2021 ": 2021} | dict.fromkeys(invalid),
    )


def test_integer_parsing_rejects_overflow_and_decimals(spark):
    integers = {"01": 1, " -3": -3, "+2": 2, "999999999": 999999999}
    assert_expression_results(
        spark,
        parse_integer("value"),
        integers | dict.fromkeys(["3.0", "9999999999", "-"]),
    )
    assert_expression_results(
        spark, parse_digits("value"), {"0" * 20 + "7": 7, "+7": None, "9" * 20: None}
    )


def test_recode_labels_every_age_band(spark):
    single_year_bands = {str(age - 15): f"{age} anos" for age in range(17, 26)}
    five_year_bands = {
        str(code): f"Entre {age} e {age + 4} anos"
        for code, age in enumerate(range(26, 70, 5), 11)
    }
    expected = {
        "1": "Menor de 17 anos",
        **single_year_bands,
        **five_year_bands,
        "20": "Maior 70",
    }
    assert len(set(expected.values())) == 20
    assert_expression_results(spark, recode("value", AGE_BAND_LABELS), expected)


def test_recode_replaces_only_exact_matches(spark):
    unmatched = [None, "01", " 1", "21", "111", "1\n", "17 anos"]
    assert_expression_results(
        spark, recode("value", AGE_BAND_LABELS), {value: value for value in unmatched}
    )


def test_recode_matches_numeric_codes_as_strings(spark):
    expected = {1: "Não Respondeu", 2: "Pública", 3: "Privada", 9: "9", None: None}
    assert_expression_results(
        spark, recode("value", SCHOOL_TYPE_LABELS), expected, "int"
    )


def test_decode_line_detects_encoding_per_line(spark):
    expected = {
        "São".encode(codec): "São" for codec in ("utf-8", "utf-8-sig", "latin-1")
    }
    assert_expression_results(
        spark, decode_line(F.col("value")), expected | {b"": ""}, "binary"
    )


def test_split_fields_allows_quotes_only_around_entire_field(spark):
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";""; c ': ["a;b", "", " c "],
        "": [""],
    }
    malformed = ['a"b', '"a', '"a" ;b', '"a""b"']
    assert_expression_results(
        spark, split_fields(F.col("value")), expected | dict.fromkeys(malformed)
    )


def test_normalises_case_whitespace_and_accents(spark):
    name = "São João do Açaí"
    variants = [name, name.upper(), f"  {name.replace(' ', '   ')} "]
    variants.append(unicodedata.normalize("NFD", name))
    assert_expression_results(
        spark, normalise_text("value"), dict.fromkeys(variants, "sao joao do acai")
    )


def test_exact_sum_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    text_rows = [
        [f"{rng.uniform(-5, 1000):.{rng.choice([0, 1, 1, 2, 9])}f}" for _ in range(3)]
        for _ in range(500)
    ]
    df = summary_frame(
        spark, [map(float, row) for row in text_rows], "a double, b double, c double"
    )
    totals_df = df.select(exact_sum([F.col(name) for name in "abc"]))
    assert_rows(
        totals_df, [(float(sum(map(Decimal, row))),) for row in text_rows], tolerance=0
    )


def test_mean_rounds_half_away_from_zero(spark):
    groups = [
        ["1.005"],
        ["-1.005"],
        ["0.1", "0.2", "0.1", "0.1"],
        ["2.674999"],
        ["1", "2", "2"],
    ]
    rows = [
        (group, float(text)) for group, texts in enumerate(groups) for text in texts
    ]
    means = [sum(map(Decimal, texts)) / len(texts) for texts in groups]
    expected = [float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in means]
    df = summary_frame(spark, rows, "group int, value double").repartition(3)
    actual_df = df.groupBy("group").agg(mean_to_hundredths(F.col("value")))
    assert_rows(actual_df, enumerate(expected), tolerance=0)


def test_great_circle_distance(spark):
    half_circumference = math.pi * EARTH_RADIUS_KM
    rows = [
        (0.0, 0.0, 0.0),
        (90.0, 17.0, half_circumference / 2),
        (0.0, 180.0, half_circumference),
        (None, 1.0, None),
        (1.0, math.inf, None),
    ]
    points_df = summary_frame(
        spark, rows, "latitude double, longitude double, expected double"
    )
    origin = F.struct(F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"))
    distance = great_circle_km(origin, F.struct("latitude", "longitude"))
    assert_rows(points_df.select("latitude", "longitude", distance), rows)


def test_positions_are_counted_in_characters_not_bytes(spark):
    expected = {"A😀é.": 0b1111, "A😁e.": 0b1001, "😀Aé\0": 0b0100, "    ": 0}
    assert_expression_results(
        spark, matching_positions_mask(F.col("value"), F.lit("A😀é."), 4), expected
    )
    with pytest.raises(ValueError, match="do not fit"):
        matching_positions_mask(F.col("value"), F.col("value"), 64)


def test_position_masks_support_more_than_32_bits(spark):
    df = summary_frame(
        spark, [(1, 0), (1, 44), (2, 44), (3, None)], "owner int, position int"
    )
    masks_df = df.groupBy("owner").agg(
        collect_positions_mask(F.col("position")).alias("bits")
    )
    assert_rows(masks_df, [(1, 2**44 + 1), (2, 2**44), (3, 0)])
    assert_rows(masks_df.agg(count_per_position("bits", 45)), [([1, *[0] * 43, 2],)])


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    special_text = "it's a `name`; \\ -- ü"
    result_df = spark.sql(
        f"SELECT {string_literal(special_text)} AS {identifier(special_text)}"
    )
    assert result_df.first().asDict() == {special_text: special_text}
