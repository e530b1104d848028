"""Build a manifest of delivered files, linking each duplicate to its first copy by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.logic import first_true_label
from examlake.functions.text import is_ascii, is_utf8
from examlake.operators.skew import lookup_join
from examlake.plans.deliveries.fingerprints import (
    fingerprint_files,
    find_duplicate_candidates,
)
from examlake.sources.dataset import read_source
from examlake.sources.scratch import materialize

_FILE_SUMMARY_COLUMNS = ("line_count", "byte_count", "checksum")


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return each file's size, encoding and, for duplicates, the first identical file (`copy_of`).

    A cheap first pass computes each file's size and checksum. Only files that match on these can
    be duplicates, so only their lines are numbered and fingerprinted.
    """
    files = materialize(_summarize_files(lines))
    candidates = materialize(find_duplicate_candidates(files, _FILE_SUMMARY_COLUMNS))
    fingerprints = materialize(
        fingerprint_files(lookup_join(lines, candidates, ["file_name"], "left_semi"))
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("file_name").alias("copy_of")
    )
    duplicates = fingerprints.join(originals, "fingerprint").filter(
        F.col("copy_of") < F.col("file_name")
    )
    return files.join(duplicates, "file_name", "left").drop("checksum", "fingerprint")


def _summarize_files(lines: DataFrame) -> DataFrame:
    raw_line = F.col("raw_line")
    encodings = {
        "ascii": F.every(is_ascii(raw_line)),
        "utf-8": F.every(is_utf8(raw_line)),
    }
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.sum(F.length(raw_line)).alias("byte_count"),
        first_true_label(encodings, "iso-8859-1").alias("charset"),
        F.bit_xor(F.xxhash64(raw_line)).alias("checksum"),
    )


def delivery_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files with their size and encoding, and flag duplicates."""
    return build_file_manifest(read_source(spark, data_dir, "delivery_lines"))
