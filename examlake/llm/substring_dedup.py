"""Exact substring deduplication across a corpus, by merging per-shard suffix orders.

A window is a substring of the given length. Identical windows are adjacent in suffix order, but the
suffix order of a whole corpus does not fit in one task. Windows are therefore partitioned into
bins first, so that identical windows are co-located:

1. Each window gets a content-defined anchor (a minimizer), so identical windows share an anchor.
   Windows whose anchor occurs only once in the corpus cannot be duplicates and are filtered out.
2. The rest are keyed by `home`, the first document that contains their anchor. Adjacent windows
   usually have the same home and are shuffled as a single passage.
3. A home with too much text for one task is re-keyed by anchor, and an oversized anchor group by
   longer anchors. The longest anchor is the whole window, so this always terminates.

Each shard of a bin is then sorted into a Burrows-Wheeler transform (BWT), and the BWTs are merged
per bin. Duplicates are determined solely from the intervals of the merged suffix order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, map_blocks
from examlake.llm.bwt import find_repeated_ranges, transform
from examlake.llm.corpus import select_texts
from examlake.llm.hashing import LOW_BYTE_MASKS, sliding_uint64, mix64
from examlake.llm.ragged import is_run_start, from_strings, concat_ranges
from examlake.llm.spans import slice_span, merge_spans, spans_by_document
from examlake.operators.sieve import attach, bloom_semi_join
from examlake.operators.skew import find_hot_keys, lookup_join, parallelism, salted_join
from examlake.sources.scratch import materialize

_SHARDS_PER_BIN = 4
_BINS_PER_FULL_SHARD = 4
_WINDOWS_PER_SCAN = 1 << 18
_WINDOWS_PER_PASSAGE = 1 << 13
_ORDER_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = np.uint64(0xFFFFFFFF)


def remove_repeats(
    docs: DataFrame, length: int = 200, home_bytes: int = 1 << 19
) -> DataFrame:
    """Return `n_bytes`, the removed byte `spans` and the `remaining` bytes for each document.

    A byte is removed if it lies in a `length`-byte substring that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. Spans may split a character, so `remaining` is binary.
    `home_bytes` bounds per-task memory and does not affect the result.

    Null and short texts are unchanged. Rows with a null id are dropped, duplicate ids keep their
    greatest text, and other columns are ignored.
    """
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    passages = _passages_by_first_document(texts, length, next(_anchor_lengths(length)))
    passages = _split_oversized_shards(passages, length, home_bytes)
    duplicate_ranges = _merge_bins(passages, length, home_bytes // _BINS_PER_FULL_SHARD)

    offsets = passages.select("doc_id", "offset", "digest")
    spans = salted_join(
        offsets,
        duplicate_ranges,
        ["digest"],
        find_hot_keys(offsets, ["digest"]),
        "inner",
    )
    spans = spans.withColumns(
        {name: F.col("offset") + F.col(name) for name in ("start", "end")}
    )
    return attach(texts, materialize(spans_by_document(spans)), "doc_id").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.isnull("spans"), F.col("text"))
        .otherwise(_text_outside_spans())
        .alias("remaining"),
    )


def _anchor_lengths(length: int) -> Iterator[int]:
    """Yield increasing anchor lengths, from half the window length to the full length."""
    slack = length // 2
    yield length - slack
    while slack:
        slack //= 5
        yield length - slack


def _anchor_runs(
    block: Block, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's row index, start and end window, anchor hash and anchor occurrence count.
    A window's anchor starts at its minimum 8-byte hash, with ties broken by leftmost position.
    """
    prefixes = sliding_uint64(block.data) & LOW_BYTE_MASKS[min(anchor_length, 8)]
    minima = prefixes * _ORDER_MULTIPLIER & ~_POSITION_BITS | np.arange(
        len(prefixes), dtype=np.uint64
    )
    covered = 1
    n_candidates = length - anchor_length + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    anchor_starts = (minima & _POSITION_BITS).view(np.int64)
    tail_lengths = np.minimum(np.diff(block.bounds), length - 1)
    anchor_starts[concat_ranges(block.bounds[1:] - tail_lengths, tail_lengths)] = -1

    run_bounds = np.append(
        np.flatnonzero(is_run_start(anchor_starts)), len(anchor_starts)
    )
    is_valid = anchor_starts[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][is_valid]
    ends = run_bounds[1:][is_valid]
    anchors = np.zeros(len(starts), np.uint64)
    positions = anchor_starts[starts]
    for offset in [*range(0, anchor_length - 8, 8), max(anchor_length - 8, 0)]:
        anchors = mix64(anchors + prefixes[positions + offset])

    # Merge adjacent runs: in periodic text, each window has the same anchor at a new position.
    row_ids = block.owners(starts)
    merged = np.flatnonzero(is_run_start(anchors) | is_run_start(row_ids))
    counts = np.diff(merged, append=len(starts))
    anchors = anchors.view(np.int64)
    return (
        row_ids[merged],
        starts[merged],
        ends[merged + counts - 1],
        anchors[merged],
        counts,
    )


def _passages_by_first_document(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return candidate duplicate passages: `doc_id`, `home`, `occurrences`, `offset`, `text`."""

    def extract_runs(block: Block) -> Columns:
        row_ids, starts, ends, anchors, counts = _anchor_runs(
            block, length, anchor_length
        )
        shift = (block["offset"] - block.bounds[:-1])[row_ids]
        return block["doc_id"][row_ids], starts + shift, ends + shift, anchors, counts

    chunks = _split_passages(
        texts.withColumn("offset", F.lit(0)), length, _WINDOWS_PER_SCAN
    )
    schema = "doc_id long, start int, end int, anchor long, occurrences int"
    runs = materialize(map_blocks(chunks, extract_runs, schema, 1 << 16))
    first_docs = materialize(
        runs.groupBy("anchor")
        .agg(F.min("doc_id").alias("home"), F.sum("occurrences").alias("total"))
        .filter("total > 1")
        .drop("total")
    )
    is_hot = find_hot_keys(runs, ["anchor"])
    joined = salted_join(
        bloom_semi_join(runs, first_docs, "anchor"),
        first_docs,
        ["anchor"],
        is_hot,
        "inner",
    )
    spans = materialize(
        merge_spans(joined.repartition("doc_id"), "doc_id", "home")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("home", "start", "end")).alias("stretches"))
    )

    def build_passage(span: Column) -> Column:
        return F.struct(
            span.home.alias("home"),
            F.lit(2).alias("occurrences"),
            span.start.alias("offset"),
            slice_span(F.col("text"), span.start, span.end + length - 1).alias("text"),
        )

    matched_docs = bloom_semi_join(texts, spans, "doc_id").join(
        spans.hint("merge"), "doc_id"
    )
    passages = matched_docs.select(
        "doc_id", F.inline(F.transform("stretches", build_passage))
    )
    return _split_passages(passages, length, _WINDOWS_PER_PASSAGE)


def _split_passages(passages: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split passages into chunks of at most `max_windows` windows.

    Chunks overlap so that each window falls in exactly one.
    """

    def build_chunk(start: Column) -> Column:
        text = slice_span(F.col("text"), start, start + max_windows + length - 1)
        return F.struct((F.col("offset") + start).alias("offset"), text.alias("text"))

    last_start = F.length("text") - length
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(max_windows))
    )
    other_columns = (
        name for name in passages.columns if name not in ("offset", "text")
    )
    return passages.select(*other_columns, F.inline(F.transform(starts, build_chunk)))


def _split_oversized_shards(
    passages: DataFrame, length: int, home_bytes: int
) -> DataFrame:
    """Add a `digest` and split passages so no `home` exceeds `home_bytes` of distinct passages."""
    finalized = []
    anchor_lengths = _anchor_lengths(length)
    while True:
        metadata_columns = {
            "digest": F.unhex(F.sha2("text", 256)),
            "size": F.length("text"),
        }
        passages = materialize(passages.withColumns(metadata_columns))
        groups = materialize(
            passages.groupBy("home", "digest", "size")
            .agg(F.sum("occurrences").alias("total"))
            .groupBy("home")
            .agg(
                (F.sum("size") > home_bytes).alias("crowded"),
                F.sum("total").alias("total"),
            )
            .filter("total > 1")
            .drop("total")
        )
        candidates = lookup_join(passages, groups, ["home"], "inner")
        anchor_length = next(anchor_lengths, None)
        if anchor_length is None or groups.filter("crowded").isEmpty():
            return reduce(DataFrame.unionByName, finalized, candidates)
        finalized.append(candidates.filter("NOT crowded"))
        passages = _passages_by_anchor(
            candidates.filter("crowded"), length, anchor_length
        )


def _passages_by_anchor(
    passages: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Regroup the same windows into passages that use their anchor as the `home` key."""

    def split_by_anchor(block: Block) -> Columns:
        row_ids, starts, ends, anchors, counts = _anchor_runs(
            block, length, anchor_length
        )
        offsets = starts + (block["offset"] - block.bounds[:-1])[row_ids]
        texts = [
            block.data[start : end + length - 1].tobytes()
            for start, end in zip(starts, ends)
        ]
        return block["doc_id"][row_ids], anchors, counts, offsets, texts

    schema = "doc_id long, home long, occurrences int, offset int, text binary"
    runs = map_blocks(
        passages.select("doc_id", "offset", "text"), split_by_anchor, schema, 1 << 16
    )
    # Only periodic text has runs over `length` windows. Splitting them leaves few distinct lengths.
    return _split_passages(runs, length, length)


def _merge_bins(passages: DataFrame, length: int, bin_bytes: int) -> DataFrame:
    """Return `digest`, `start` and `end` for the duplicate ranges in each distinct passage."""

    def build_shard_bwt(shard: pa.Table) -> pa.Table:
        bwt = transform(*from_strings(shard["text"].combine_chunks()))
        list_columns = {
            name: [shard[name].to_pylist()] for name in ("digest", "copies")
        }
        return pa.table(
            {"bin": shard["bin"][:1], **list_columns, "transform": [bwt.tobytes()]}
        )

    def merge_shards(shards: pa.Table) -> pa.Table:
        bwts = [
            np.frombuffer(data, np.uint16) for data in shards["transform"].to_pylist()
        ]
        digests, copies = (
            shards[name].combine_chunks().flatten() for name in ("digest", "copies")
        )
        row_ids, starts, ends = find_repeated_ranges(bwts, copies.to_numpy(), length)
        return pa.table({"digest": digests.take(row_ids), "start": starts, "end": ends})

    n_bins = math.ceil((passages.agg(F.sum("size")).first()[0] or 1) / bin_bytes)
    n_partitions = parallelism(passages)
    return (
        passages.groupBy(
            F.pmod(F.xxhash64("home"), F.lit(n_bins)).alias("bin"), "digest", "text"
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(_SHARDS_PER_BIN)))
        .repartition(n_partitions, "bin", "shard")
        .groupBy("bin", "shard")
        .applyInArrow(
            build_shard_bwt,
            "bin long, digest array<binary>, copies array<long>, transform binary",
        )
        .repartition(n_partitions, "bin")
        .groupBy("bin")
        .applyInArrow(merge_shards, "digest binary, start long, end long")
    )


def _text_outside_spans() -> Column:
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("text")))
    gaps = F.zip_with(
        starts, ends, lambda start, end: slice_span(F.col("text"), start, end)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")
