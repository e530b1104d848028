"""Detection of near-duplicate answer sheets within an exam city, including shared wrong answers.

Identical sheets are first deduplicated into answer patterns, so only distinct ones are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.aggregates import count_by
from examlake.operators.cleaning import drop_incomplete
from examlake.operators.components import connected_components
from examlake.operators.hamming import near_pairs
from examlake.operators.skew import lookup_join, parallelism
from examlake.plans.answers.marking import OPTIONS, grade_sheets
from examlake.schema import SHEET_LENGTH
from examlake.sources.dataset import read_source, read_year
from examlake.sources.scratch import materialize

# Mostly blank and high-scoring sheets are naturally similar and would be false positives.
MIN_MARKED_ANSWERS = 40
MAX_CORRECT_ANSWERS = 30
MAX_DIFFERENCES = 3

# Approximate bucket size used when pairing the registrations that share a pattern.
HOLDERS_PER_LIST = 500

_SITTING_KEYS = ["co_municipio_prova", "co_prova_mt"]
_ANSWERS_COLUMN = "tx_respostas_mt"
_PATTERN_KEYS = [*_SITTING_KEYS, _ANSWERS_COLUMN]


def find_similar_pairs(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Return all pairs of registrations with similar sheets, and their minimum `differences`.

    The output is quadratic in the size of a copying group; `find_similar_groups` avoids this.
    """
    patterns = _distinct_answer_patterns(records, booklet_keys)
    pattern_pairs = _find_similar_patterns(patterns, spanning=False)
    return (
        _pair_holders(
            pattern_pairs, _get_pattern_registrations(records, patterns, pattern_pairs)
        )
        .filter(F.col("holder_a") != F.col("holder_b"))
        .groupBy(
            F.least("holder_a", "holder_b").alias("inscricao_a"),
            F.greatest("holder_a", "holder_b").alias("inscricao_b"),
        )
        .agg(F.min("distance").alias("differences"))
    )


def find_similar_groups(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Group registrations with similar sheets into connected components.

    Each registration is linked to its pattern's representative, the lowest registration number.
    Representatives get only enough edges to connect them, which avoids generating all pairs.
    """
    patterns = _distinct_answer_patterns(records, booklet_keys)
    pattern_pairs = _find_similar_patterns(patterns, spanning=True)
    registrations = _get_pattern_registrations(records, patterns, pattern_pairs)
    representatives = materialize(
        registrations.groupBy("id").agg(F.min("nu_inscricao").alias("first"))
    )

    same_pattern_edges = lookup_join(registrations, representatives, ["id"]).select(
        "nu_inscricao", "first"
    )
    cross_pattern_edges = pattern_pairs.filter(F.col("distance") > 0)
    for side in "ab":
        cross_pattern_edges = lookup_join(
            cross_pattern_edges, representatives.toDF(side, f"first_{side}"), [side]
        )
    edges = same_pattern_edges.union(cross_pattern_edges.select("first_a", "first_b"))
    return connected_components(edges).toDF("nu_inscricao", "group_id", "group_size")


def _select_answer_sheets(records: DataFrame) -> DataFrame:
    columns = [*_PATTERN_KEYS, "nu_inscricao"]
    return drop_incomplete(records, columns).select(*columns)


def _distinct_answer_patterns(records: DataFrame, booklet_keys: DataFrame) -> DataFrame:
    """Deduplicate eligible sheets per city and booklet, adding an `id` and a `rows` count."""
    invalid_answer_count = F.regexp_count(_ANSWERS_COLUMN, F.lit(f"[^{OPTIONS}]"))
    eligible_sheets = grade_sheets(
        _select_answer_sheets(records), booklet_keys, "co_municipio_prova"
    ).filter(
        (invalid_answer_count <= SHEET_LENGTH - MIN_MARKED_ANSWERS)
        & (F.col("right_count") <= MAX_CORRECT_ANSWERS)
    )
    pattern_counts = count_by(eligible_sheets, _PATTERN_KEYS, "rows")
    return materialize(pattern_counts.withColumn("id", F.monotonically_increasing_id()))


def _find_similar_patterns(patterns: DataFrame, spanning: bool) -> DataFrame:
    """Return ID pairs (`a`, `b`) of similar patterns, plus self-pairs for duplicated patterns."""
    pattern_pairs = near_pairs(
        patterns,
        _SITTING_KEYS,
        _ANSWERS_COLUMN,
        SHEET_LENGTH,
        MAX_DIFFERENCES,
        spanning,
    )
    return materialize(
        pattern_pairs.union(
            patterns.filter(F.col("rows") > 1).select("id", "id", F.lit(0))
        )
    )


def _get_pattern_registrations(
    records: DataFrame, patterns: DataFrame, alike: DataFrame
) -> DataFrame:
    """Return the registrations for each paired pattern, with the pattern's `id` and `rows`."""
    paired_ids = alike.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    paired_patterns = materialize(patterns.join(paired_ids, "id", "left_semi"))
    matched_sheets = lookup_join(
        _select_answer_sheets(records), paired_patterns, _PATTERN_KEYS, "inner"
    )
    return materialize(matched_sheets.select("id", "rows", "nu_inscricao").distinct())


def _pair_holders(alike: DataFrame, holders: DataFrame) -> DataFrame:
    """Expand each pattern pair (`a`, `b`) into all registration pairs (`holder_a`, `holder_b`).

    Registrations are bucketed, and bucket pairs are repartitioned before being exploded. This
    avoids skew from a sheet with many exact or near duplicates.
    """
    bucket_id = F.pmod(F.xxhash64("nu_inscricao"), F.col("lists")).alias("list")
    buckets = materialize(
        holders.withColumn("lists", F.ceil(F.col("rows") / HOLDERS_PER_LIST))
        .groupBy("id", "lists", bucket_id)
        .agg(F.collect_list("nu_inscricao").alias("holders"))
    )
    pairs = alike
    bucket_counts = buckets.select("id", "lists").distinct()
    for side in "ab":
        join_keys = [side, f"list_{side}"]
        all_bucket_ids = F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias(
            join_keys[1]
        )
        pairs = lookup_join(pairs, bucket_counts.toDF(side, "lists"), [side]).select(
            *pairs.columns, all_bucket_ids
        )
        partition_cols = pairs.drop("holders_a").columns
        pairs = lookup_join(
            pairs,
            buckets.drop("lists").toDF(*join_keys, f"holders_{side}"),
            join_keys,
            "inner",
        )
        pairs = pairs.repartition(parallelism(pairs), *partition_cols)
    return pairs.withColumn("holder_a", F.explode("holders_a")).select(
        "holder_a", F.explode("holders_b").alias("holder_b"), "distance"
    )


def similar_answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of candidates in the same exam city whose answer sheets are nearly identical."""
    booklet_keys = read_source(spark, data_dir, "booklet_keys")
    return find_similar_pairs(read_year(spark, data_dir), booklet_keys)


def similar_answer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candidates with nearly identical answer sheets into suspected copying groups."""
    booklet_keys = read_source(spark, data_dir, "booklet_keys")
    return find_similar_groups(read_year(spark, data_dir), booklet_keys)
