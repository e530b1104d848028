"""Joins and row replication that keep tasks balanced when keys are skewed."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from examlake.functions.exact import integer_divide
from examlake.functions.quoting import identifier
from examlake.operators.sieve import bloom_semi_join, bloom_anti_join

logger = logging.getLogger(__name__)

BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS = 50_000
PAIRS_PER_TILE = 250_000

_CELL_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_SAMPLED_ROWS_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 2_000
_COPIES_PER_CHUNK = 100_000
_TILES_PER_TASK = 4


def parallelism(rows: DataFrame) -> int:
    """Return the larger of the session's default parallelism and shuffle partition count."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and check whether its uncompressed size is within `BROADCAST_BYTES`."""
    row_size_sql = " + ".join(_field_size_sql(field) for field in table.schema)
    total_size_sql = f"coalesce(sum({row_size_sql} + {_ROW_OVERHEAD_BYTES}), 0)"
    return table.selectExpr(total_size_sql).collect()[0][0] <= BROADCAST_BYTES


def _field_size_sql(field: StructField) -> str:
    quoted_name = identifier(field.name)
    if isinstance(field.dataType, NumericType):
        return f"{_CELL_BYTES}"
    return f"{_CELL_BYTES} + coalesce(octet_length(CAST({quoted_name} AS string)), 0L)"


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with about `HOT_KEY_ROWS` rows or more, or None if none exist.

    Hot keys are estimated from a sample. They only affect partitioning, never the result. Keys
    outside the `_MAX_HOT_KEYS` most frequent have too small a share of the rows to cause skew.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([key.digest for key in hot_keys]) if hot_keys else None


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, using null-safe equality.

    A small table is broadcast to avoid shuffling `rows`. Otherwise both sides are shuffled and hot
    keys are salted. The size check scans `table` and hot key detection scans `rows`, so
    materialize either input if it is expensive to compute.

    `how` is "left", "inner", "left_semi" or "left_anti".
    """
    if fits_broadcast(table):
        return _null_safe_join(rows, F.broadcast(table), keys, how)
    logger.info(
        "the table for %s is too large to broadcast, so both sides are shuffled", keys
    )
    return salted_join(rows, table, keys, find_hot_keys(rows, keys), how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "left",
) -> DataFrame:
    """Run a sort-merge join, salting the keys that match `is_hot` across all tasks."""
    if is_hot is None:
        return _null_safe_join(rows, table.hint("merge"), keys, how)
    num_salts = parallelism(rows)
    # Hashing the partition ID also spreads duplicate rows, and is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts))
    salted = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated = table.withColumn("_salt", F.explode(salt_values))
    return _null_safe_join(
        salted, replicated.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `rows` on all columns of `excluded_keys`. Suited to wide rows with few matches.

    If the keys are too large to broadcast, only rows that pass a Bloom filter are shuffled.
    """
    keys = excluded_keys.columns
    if fits_broadcast(excluded_keys):
        return _null_safe_join(rows, F.broadcast(excluded_keys), keys, "left_anti")
    possible_matches = bloom_semi_join(rows, excluded_keys, *keys)
    is_hot = find_hot_keys(rows, keys)
    false_positives = salted_join(
        possible_matches, excluded_keys, keys, is_hot, "left_anti"
    )
    return bloom_anti_join(rows, excluded_keys, *keys).union(false_positives)


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col`, splitting large counts across tasks."""
    num_copies = F.col(count_col)
    chunk_ids = F.sequence(F.lit(0), integer_divide(num_copies - 1, _COPIES_PER_CHUNK))
    chunks = rows.filter(num_copies > 0).withColumn("_chunk", F.explode(chunk_ids))
    chunk_size = F.least(
        num_copies - F.col("_chunk") * _COPIES_PER_CHUNK, F.lit(_COPIES_PER_CHUNK)
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_chunk", "_copy")
    )


def tile_counts(left_count: Column, right_count: Column) -> Column:
    """Return the `left` and `right` bucket counts for `tiled_join`, given a key's row counts."""
    rows_per_bucket = math.isqrt(PAIRS_PER_TILE)
    left, right = (
        F.greatest(F.ceil(n / rows_per_bucket), F.lit(1))
        for n in (left_count, right_count)
    )
    return F.struct(left.alias("left"), right.alias("right"))


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join that splits both sides of a hot key across tasks.

    Both sides must have the key's bucket counts in `tiles`. Each row is hashed into one bucket of
    its own side and replicated for every bucket of the other; each pair of buckets is a tile. More
    than a few tiles per task gives no benefit, so beyond that both bucket counts are scaled down
    proportionally. The partition count is fixed because Spark would otherwise derive it from the
    input size rather than the output size.
    """
    num_partitions = parallelism(left)
    join_keys = [*keys, "_left", "_right"]
    max_tiles = F.lit(num_partitions * _TILES_PER_TASK)
    requested = F.col("tiles")
    left_buckets = F.least(
        requested["left"],
        max_tiles,
        F.ceil(F.sqrt(max_tiles * requested["left"] / requested["right"])),
    )
    bucket_counts = {
        "_left": left_buckets,
        "_right": F.least(requested["right"], F.ceil(max_tiles / left_buckets)),
    }

    def partition_by_tile(
        rows: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        return (
            rows.withColumn(
                bucket_col, F.pmod(F.xxhash64(*rows.columns), bucket_counts[bucket_col])
            )
            .withColumn(
                other_bucket_col,
                F.explode(F.sequence(F.lit(0), bucket_counts[other_bucket_col] - 1)),
            )
            .drop("tiles")
            .repartition(num_partitions, *join_keys)
        )

    left = partition_by_tile(left, "_left", "_right")
    right = partition_by_tile(right, "_right", "_left")
    return left.join(right.hint("merge"), join_keys).drop(*bucket_counts)
