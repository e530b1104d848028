"""Fingerprint file contents without shuffling a whole file into one partition.

Each line is hashed with its position in the file. The hashes can be combined in any order, so one
file can be processed by many tasks, and gaps in its line numbers do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.aggregates import count_by
from examlake.operators.ordered import running_totals
from examlake.sources.scratch import materialize

_LINE_NUMBER_BITS_PER_SLICE = 16
# Split the SHA-256 digest into words of 15 hex digits so that each fits in a bigint.
_HASH_WORD_COLUMNS = ("word_1", "word_2", "word_3")
_DIGITS_PER_WORD = 15


def find_duplicate_candidates(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the names of files that match another file on all `keys` columns."""
    duplicate_keys = count_by(files, keys).filter(F.col("count") > 1)
    return files.join(duplicate_keys, list(keys), "left_semi").select("file_name")


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive, 180-bit `fingerprint` of each file's lines."""
    fingerprint = F.array(*map(F.bit_xor, _HASH_WORD_COLUMNS)).alias("fingerprint")
    return _hash_lines_with_position(lines).groupBy("file_name").agg(fingerprint)


def fingerprint_prefixes(lines: DataFrame) -> DataFrame:
    """Return `file_name`, `line_no` and a fingerprint of all preceding lines as `before`."""
    decimal_words = {
        word: F.col(word).cast("decimal(19,0)") for word in _HASH_WORD_COLUMNS
    }
    prefix_sums = _running_totals_by_file(
        materialize(_hash_lines_with_position(lines)).withColumns(decimal_words),
        _HASH_WORD_COLUMNS,
    )
    prefix_hash = F.concat_ws(
        ":", *(F.col(f"{word}_through") - F.col(word) for word in _HASH_WORD_COLUMNS)
    )
    return prefix_sums.select("file_name", "line_no", prefix_hash.alias("before"))


def _hash_lines_with_position(lines: DataFrame) -> DataFrame:
    digests = lines.select(
        "file_name",
        "line_no",
        F.sha2("raw_line", 256).alias("digest"),
        F.lit(1).alias("lines"),
    )
    positional_digests = _running_totals_by_file(digests, ["lines"]).withColumn(
        "digest", F.sha2(F.concat_ws(":", "lines_through", "digest"), 256)
    )
    hex_words = {
        word: F.substring("digest", 1 + index * _DIGITS_PER_WORD, _DIGITS_PER_WORD)
        for index, word in enumerate(_HASH_WORD_COLUMNS)
    }
    return positional_digests.select(
        "file_name",
        "line_no",
        *(
            F.conv(hex_words[word], 16, 10).cast("bigint").alias(word)
            for word in _HASH_WORD_COLUMNS
        ),
    )


def _running_totals_by_file(
    lines: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    slice_no = F.shiftright("line_no", _LINE_NUMBER_BITS_PER_SLICE)
    return running_totals(lines, ["file_name"], ["line_no"], value_columns, slice_no)
