"""Find all near-duplicate strings by Hamming distance without comparing every pair.

If two strings differ in at most d positions and are split into d + 1 blocks, at least one block is
identical (the pigeonhole principle). Strings are therefore bucketed by block and compared only
within a bucket. The same holds for their remaining characters, so an oversized bucket is split
again as long as that shrinks it. Small buckets are then self-joined; larger ones are compared in
tiles of bounded size that emit only matches. There are no false negatives.

A bucketed row carries only its id and its remaining characters, `rest`. To avoid duplicates, a pair
is assigned to its first matching block, so it must differ in every `earlier` block. These blocks
are stored as bitmasks of positions in `rest`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.exact import integer_divide
from examlake.functions.positions import prefix_mask, matching_positions_mask
from examlake.operators.aggregates import count_by
from examlake.operators.cleaning import union_all, with_computed
from examlake.operators.skew import lookup_join, parallelism
from examlake.sources.scratch import materialize

SMALL_BUCKET = 32
CROWDED_BUCKET = 1000

# A split creates several buckets, so it saves comparisons only if it halves their size. Stop after
# this many consecutive splits that do not: such strings are so similar that many of them match.
_MAX_INEFFECTIVE_SPLITS = 2
# Buckets above this size are split regardless, which bounds the comparisons per string.
LARGEST_TILED_BUCKET = 50_000
_INTERLEAVED_PIECES = 16
_GOLDEN_RATIO = 0.6180339887


def near_pairs(
    rows: DataFrame,
    keys: Sequence[str],
    text: str,
    length: int,
    max_distance: int,
    spanning: bool = False,
) -> DataFrame:
    """Find row pairs with equal keys whose strings are within Hamming distance `max_distance`.

    Every row must have a unique bigint `id` and a string of `length` characters. Returns each pair
    once, with the smaller id `a`, the larger id `b`, and `distance`. The input is read twice.

    With `spanning`, a pair may be omitted if the returned pairs connect its rows transitively.
    This avoids quadratic output for dense clusters.
    """
    pending = rows.select(
        "id",
        F.xxhash64(F.to_json(F.struct(*keys))).alias("bucket"),
        _interleave(text, length).alias("rest"),
        F.array().cast("array<bigint>").alias("earlier"),
        F.lit(None).cast("bigint").alias("size"),
        F.lit(0).alias("fruitless"),
    )
    size = F.col("size")
    stall_count = F.when(2 * size > F.col("before"), F.col("fruitless") + 1).otherwise(
        0
    )
    is_small = size <= SMALL_BUCKET
    is_stalled = (F.col("fruitless") >= _MAX_INEFFECTIVE_SPLITS) & (
        size <= LARGEST_TILED_BUCKET
    )
    all_match = F.length("rest") <= max_distance
    is_leaf = is_small | (size <= CROWDED_BUCKET) | is_stalled | all_match
    pair_dfs, any_pending = [], True
    while any_pending:
        bucketed = _split_buckets(pending, max_distance + 1).withColumnRenamed(
            "size", "before"
        )
        sizes = materialize(count_by(bucketed, ["bucket"], "size").filter(size > 1))
        candidates = lookup_join(bucketed, sizes, ["bucket"], "inner").withColumn(
            "fruitless", stall_count
        )
        candidates = materialize(candidates.drop("before"))
        any_large, any_pending = candidates.agg(
            F.bool_or(~is_small), F.bool_or(~is_leaf)
        ).first()
        pair_dfs.append(
            _compare_by_join(candidates.filter(is_small), length, max_distance)
        )
        if any_large:
            large_buckets = candidates.filter(is_leaf & ~is_small)
            pair_dfs.append(
                _compare_in_tiles(large_buckets, length, max_distance, spanning)
            )
        pending = candidates.filter(~is_leaf)
    return union_all(pair_dfs)


def _interleave(text: str, length: int) -> Column:
    """Reorder short chunks of the string so that consecutive chunks sample it evenly.

    This keeps strings that share only a prefix or suffix from having a block in common.
    """
    width = math.ceil(length / _INTERLEAVED_PIECES)
    chunk_order = sorted(
        range(math.ceil(length / width)), key=lambda i: i * _GOLDEN_RATIO % 1
    )
    return F.concat(*(F.substring(text, 1 + i * width, width) for i in chunk_order))


def _split_buckets(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Explode each row into one new bucket per block of `rest`, removing that block from `rest`.

    Buckets where an earlier block has no positions left to differ yield no pairs and are pruned.
    """
    block = F.col("block")
    remainder = F.col("rest")
    bounds = F.col("edges")
    start, end = bounds[block], bounds[block + 1]

    def remove_block(mask: Column) -> Column:
        high_bits = F.call_function(
            "shiftleft", F.call_function("shiftright", mask, end), start
        )
        return mask.bitwiseAND(prefix_mask(start)) + high_bits

    block_masks = (
        prefix_mask(bounds[i + 1]) - prefix_mask(bounds[i]) for i in range(num_blocks)
    )
    preceding_masks = F.slice(F.array(*block_masks), 1, block)
    updated_cols = {
        "bucket": F.xxhash64(
            "bucket", block, F.substr(remainder, start + 1, end - start)
        ),
        "rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
        "earlier": F.concat(F.transform("earlier", remove_block), preceding_masks),
    }
    offsets = (
        integer_divide(F.length(remainder) * i, num_blocks).cast("int")
        for i in range(num_blocks + 1)
    )
    return (
        rows.withColumn("edges", F.array(*offsets))
        .withColumn("block", F.explode(F.lit(list(range(num_blocks)))))
        .filter(F.forall("earlier", lambda mask: remove_block(mask) != 0))
        .withColumns(updated_cols)
        .drop("edges", "block")
    )


def _compare_by_join(buckets: DataFrame, length: int, max_distance: int) -> DataFrame:
    left = buckets.select("bucket", F.col("id").alias("a"), "rest", "earlier")
    right = buckets.select(
        "bucket", F.col("id").alias("b"), F.col("rest").alias("other")
    )
    match_mask = matching_positions_mask(F.col("rest"), F.col("other"), length)
    mismatch_mask = F.col("differing")
    return (
        left.join(right.hint("merge"), "bucket")
        .filter(F.col("a") < F.col("b"))
        .transform(with_computed, "differing", prefix_mask(F.lit(length)) - match_mask)
        .filter(F.forall("earlier", lambda mask: mask.bitwiseAND(mismatch_mask) != 0))
        .select("a", "b", F.bit_count(mismatch_mask).alias("distance"))
        .filter(F.col("distance") <= max_distance)
    )


def _compare_in_tiles(
    buckets: DataFrame, length: int, max_distance: int, spanning: bool
) -> DataFrame:
    """Hash each bucket into parts of about `CROWDED_BUCKET` rows and compare the parts pairwise."""

    # Nested functions are pickled by value, so executors do not need the library installed.
    def build_spanning_forest(adjacency: np.ndarray) -> np.ndarray:
        forest = np.zeros_like(adjacency)
        unvisited = adjacency.any(axis=1)
        while unvisited.any():
            queue = [unvisited.argmax()]
            unvisited[queue] = False
            for node in queue:
                neighbours = np.flatnonzero(adjacency[node] & unvisited)
                forest[node, neighbours] = forest[neighbours, node] = True
                unvisited[neighbours] = False
                queue.extend(neighbours)
        return forest

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, part, other_part = (
            tile[name].to_numpy() for name in ("id", "part", "other")
        )
        remainders = np.array(tile["rest"].to_pylist(), f"U{length}")
        chars_by_pos = remainders.view(np.uint32).reshape(-1, length).T
        rows = np.flatnonzero(part <= other_part)
        columns = np.flatnonzero(part >= other_part)
        block_diffs = {mask: False for mask in tile["earlier"][0].as_py()}
        distances = np.zeros((len(rows), len(columns)), np.uint8)
        for pos in np.flatnonzero(np.ptp(chars_by_pos, axis=1)).tolist():
            differs = chars_by_pos[pos, rows, None] != chars_by_pos[pos, columns]
            distances += differs
            block_diffs |= {
                mask: acc | differs
                for mask, acc in block_diffs.items()
                if mask >> pos & 1
            }
        is_match = distances <= max_distance
        for block_differs in block_diffs.values():
            is_match &= block_differs

        adjacency = np.zeros((len(tile), len(tile)), bool)
        match_rows, match_columns = np.nonzero(is_match)
        a, b = rows[match_rows], columns[match_columns]
        adjacency[a, b] = adjacency[b, a] = True
        a, b = np.nonzero(build_spanning_forest(adjacency) if spanning else adjacency)
        a, b = a[ids[a] < ids[b]], b[ids[a] < ids[b]]
        distance = sum(chars[a] != chars[b] for chars in chars_by_pos).astype(np.int32)
        return pa.table({"a": ids[a], "b": ids[b], "distance": distance})

    num_parts = F.ceil(F.col("size") / CROWDED_BUCKET)
    tile_key = F.struct("bucket", F.least("part", "other"), F.greatest("part", "other"))
    return (
        buckets.withColumn("part", F.pmod(F.xxhash64("id"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select(tile_key.alias("tile"), "part", "other", "id", "rest", "earlier")
        .repartition(parallelism(buckets), "tile")
        .groupBy("tile")
        .applyInArrow(compare_tile, "a bigint, b bigint, distance int")
    )
