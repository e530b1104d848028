"""Exact and fuzzy matching of exam city spellings to the municipality reference table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.logic import first_true_label
from examlake.functions.text import normalise_text
from examlake.operators.aggregates import count_by
from examlake.sources.dataset import read_source, read_year
from examlake.sources.scratch import materialize

_CITY_SPELLING_COLUMNS = ("co_municipio_prova", "no_municipio_prova", "sg_uf_prova")
_PLACE_KEYS = ["state", "name"]
_MATCH_METHODS = ("code", "name", "near_name")


def match_cities(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Match each exam city spelling to a municipality and report the match method.

    Tries the code first, then the normalised name within the state, then names at edit distance 1.
    A method succeeds only if it finds exactly one municipality. Records are aggregated to distinct
    spellings up front, so the matching cost does not grow with the row count.
    """
    spellings = materialize(
        count_by(records, _CITY_SPELLING_COLUMNS, "row_count").withColumns(
            {
                "state": normalise_text("sg_uf_prova"),
                "name": normalise_text("no_municipio_prova"),
            }
        )
    )
    reference = municipalities.select(
        "co_municipio",
        normalise_text("sg_uf").alias("state"),
        normalise_text("no_municipio").alias("name"),
    )
    code_lookup = municipalities.select(
        F.col("co_municipio").alias("co_municipio_prova"),
        F.col("co_municipio").alias("by_code"),
    )
    unmatched_by_code = spellings.join(code_lookup, "co_municipio_prova", "left_anti")
    fuzzy_matches = _match_at_edit_distance_one(
        unmatched_by_code.select(*_PLACE_KEYS).distinct(), reference
    )

    matched_codes = {method: F.col(f"by_{method}") for method in _MATCH_METHODS}
    match_conditions = {
        method: code.isNotNull() for method, code in matched_codes.items()
    }
    return (
        spellings.join(code_lookup, "co_municipio_prova", "left")
        .join(_get_unique_match(reference, "by_name"), _PLACE_KEYS, "left")
        .join(_get_unique_match(fuzzy_matches, "by_near_name"), _PLACE_KEYS, "left")
        .select(
            *_CITY_SPELLING_COLUMNS,
            "row_count",
            first_true_label(match_conditions, "none").alias("matched_by"),
            F.coalesce(*matched_codes.values()).alias("co_municipio"),
        )
    )


def _get_unique_match(matches: DataFrame, output_col: str) -> DataFrame:
    min_code = F.min("co_municipio")
    max_code = F.max("co_municipio")
    return matches.groupBy(*_PLACE_KEYS).agg(
        F.when(min_code == max_code, min_code).alias(output_col)
    )


def _match_at_edit_distance_one(cities: DataFrame, reference: DataFrame) -> DataFrame:
    """Join cities to municipalities in the same state whose name is at edit distance exactly 1.

    A single edit leaves either the first or the second half of a reference name intact, so the
    halves serve as blocking keys: only names that share one are compared.
    """
    name, length = F.col("name"), F.length("name")
    keyed_reference = reference.select(
        "co_municipio",
        "state",
        name.alias("registered_name"),
        F.explode(F.array(*_hash_name_halves(name, length))).alias("half"),
    )
    blocking_keys = (
        key for delta in (-1, 0, 1) for key in _hash_name_halves(name, length + delta)
    )
    return (
        cities.withColumn("half", F.explode(F.array(*blocking_keys)))
        .join(keyed_reference, ["state", "half"])
        .filter(F.levenshtein("name", "registered_name", 1) == 1)
    )


def _hash_name_halves(name: Column, length: Column) -> tuple[Column, Column]:
    """Hash a name's prefix and suffix, sized as the halves of a name of the given length."""
    midpoint = F.shiftright(length, 1)
    return (
        F.xxhash64(F.lit("start"), length, F.left(name, midpoint)),
        F.xxhash64(F.lit("end"), length, F.right(name, length - midpoint)),
    )


def city_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each spelling of an exam city to one municipality."""
    return match_cities(
        read_year(spark, data_dir), read_source(spark, data_dir, "municipalities")
    )
