"""Load deliveries, skipping files that are exact or truncated copies of another file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.skew import lookup_join
from examlake.plans.deliveries.fingerprints import (
    fingerprint_prefixes,
    find_duplicate_candidates,
)
from examlake.plans.deliveries.headers import get_first_lines
from examlake.plans.deliveries.parsing import (
    map_fields_to_columns,
    quarantine_lines,
    filter_valid_lines,
)
from examlake.plans.layers.silver import store_silver
from examlake.schema import CORE_COLUMNS
from examlake.sources.dataset import read_source
from examlake.sources.lake import Lake
from examlake.sources.scratch import materialize

_LINE_KEYS = ["file_name", "line_no"]


def find_redundant_files(lines: DataFrame) -> DataFrame:
    """Find files that are a byte-for-byte duplicate or prefix of another file.

    A transfer can be truncated mid-line, so the last line only has to be a prefix of the other
    file's corresponding line. All earlier lines must match exactly. `contained_in` is the longest
    matching file, with ties broken by name; that file is never reported as redundant itself.
    """
    candidates = materialize(_find_prefix_match_candidates(lines))
    last_lines = candidates.filter(F.col("line_no") == F.col("last_line_no"))
    # The size of each set is bounded by the byte length of the longest line.
    lengths = last_lines.groupBy("before").agg(
        F.collect_set(F.length("raw_line")).alias("lengths")
    )
    line_prefix = F.substring("raw_line", 1, F.col("length"))
    longest_first = F.struct(
        (-F.col("line_count")).alias("shortness"), -F.col("byte_count"), "file_name"
    )
    longest_matches = (
        lookup_join(candidates, materialize(lengths), ["before"], "inner")
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("raw_line"))
        .groupBy("before", F.sha2(line_prefix, 256).alias("ending"))
        .agg(F.min(longest_first).alias("container"))
    )
    return (
        lookup_join(
            last_lines.withColumn("ending", F.sha2("raw_line", 256)),
            materialize(longest_matches),
            ["before", "ending"],
        )
        .filter(F.col("file_name") != F.col("container.file_name"))
        .select(
            "file_name",
            "line_count",
            F.col("container.file_name").alias("contained_in"),
            (-F.col("container.shortness") - F.col("line_count")).alias(
                "lines_lacking"
            ),
        )
    )


def _find_prefix_match_candidates(lines: DataFrame) -> DataFrame:
    """Return lines that share a `before` fingerprint with any file's last line, plus file sizes.

    If a file's first data line is unique, its remaining lines are pruned before fingerprinting.
    """
    file_stats = materialize(
        lines.groupBy("file_name").agg(
            F.min("line_no").alias("line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("line_count"),
            F.sum(F.length("raw_line")).alias("byte_count"),
        )
    )
    first_data_lines = materialize(
        get_first_lines(
            lookup_join(lines, file_stats.select(_LINE_KEYS), _LINE_KEYS, "left_anti")
        )
    )
    unique_lines = first_data_lines.join(
        find_duplicate_candidates(first_data_lines, ["raw_line"]),
        "file_name",
        "left_anti",
    )
    limits = materialize(
        unique_lines.select("file_name", F.col("line_no").alias("limit"))
    )
    pruned_lines = lookup_join(lines, limits, ["file_name"]).filter(
        "limit IS NULL OR line_no <= limit"
    )

    prefixes = lookup_join(
        fingerprint_prefixes(pruned_lines), file_stats.drop("line_no"), ["file_name"]
    )
    prefixes = materialize(prefixes)
    last_prefixes = (
        prefixes.filter(F.col("line_no") == F.col("last_line_no"))
        .select("before")
        .distinct()
    )
    matches = materialize(
        lookup_join(prefixes, materialize(last_prefixes), ["before"], "left_semi")
    )
    return lookup_join(lines, matches, _LINE_KEYS, "inner")


def filter_loadable_lines(lines: DataFrame) -> DataFrame:
    """Return the valid data lines, excluding those from redundant files."""
    redundant_files = materialize(find_redundant_files(lines).select("file_name"))
    return filter_valid_lines(
        lookup_join(lines, redundant_files, ["file_name"], "left_anti")
    )


def delivery_redundant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact or truncated copies of delivered files that would produce duplicate rows."""
    return find_redundant_files(read_source(spark, data_dir, "delivery_lines"))


def delivery_silver_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load delivered records that have an essay score into silver, skipping redundant files.

    Malformed lines are written to the line quarantine table instead.
    """
    lake = lake or Lake.scratch(spark)
    lines = read_source(spark, data_dir, "delivery_lines")
    quarantine_lines(lake, lines)
    records = map_fields_to_columns(
        filter_loadable_lines(lines), CORE_COLUMNS, *_LINE_KEYS
    )
    return store_silver(lake.table(lake.silver, "silver_delivered"), records).read()
