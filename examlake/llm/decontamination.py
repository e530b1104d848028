"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each benchmark window is a set of short shingles, all of which must appear in a matching document.
With shingles ordered by ascending corpus frequency, the prefix filter therefore needs only the
rarest one. Only occurrences of those shingles are joined with the windows. Candidates then pass
through length and position filters and are finally verified word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, map_blocks, map_partitions
from examlake.llm.corpus import select_texts
from examlake.llm.hashing import hash_sequences
from examlake.llm.ragged import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    unique_counts,
    to_lists,
)
from examlake.llm.spans import spans_by_document, total_length
from examlake.llm.words import NON_ALPHANUMERIC, Words, split_words
from examlake.operators.sieve import build_bloom_filter
from examlake.operators.skew import lookup_join
from examlake.sources.scratch import materialize

_SHINGLE_WORDS = 3
_BLOCK_BYTES = 1 << 18


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return `n_words`, matched word `spans`, their word count `n_hit` and `item_ids` per document.

    `benchmark` must have `item_id` and `text`. A window is `window_words` consecutive words of an
    item, or the whole item if shorter. A word matches if it falls within an occurrence of a window.
    Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased. `item_ids` are
    distinct and sorted as strings; an item with a null id still matches but is not listed.

    Null texts on either side have no words. Rows with a null `doc_id` are dropped, duplicate ids
    keep their greatest text, and other columns are ignored.
    """
    texts = select_texts(docs)
    item_windows = materialize(_build_windows(benchmark, window_words))
    windows = materialize(item_windows.drop("item_id").distinct())
    width_col = F.least(F.size("words"), F.lit(_SHINGLE_WORDS))
    widths = [width for (width,) in windows.select(width_col).distinct().collect()]

    prefixes = materialize(_select_rarest_shingles(windows, texts, widths))
    probes = materialize(
        _probe_documents(
            texts, build_bloom_filter(prefixes, "shingle"), widths, window_words
        )
    )
    matches = materialize(
        _verify_matches(probes.filter("shingle IS NOT NULL"), prefixes)
    )
    matched_windows = matches.select("doc_id", "window").distinct()
    matched_items = (
        lookup_join(
            matched_windows,
            item_windows.select("window", "item_id"),
            ["window"],
            "inner",
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        probes.filter("shingle IS NULL")
        .select("doc_id", "n_words")
        .join(spans_by_document(matches), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("n_hit", total_length("spans"))
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return `item_id`, `words`, `shingles` and a `window` digest for each benchmark window."""

    def extract_windows(block: Block) -> Columns:
        words = split_words(block, NON_ALPHANUMERIC)
        window_starts, window_ends, bounds = words.shingles(
            window_words, short_texts=True
        )
        widths = np.minimum(window_ends - window_starts, _SHINGLE_WORDS)
        counts = window_ends - window_starts - widths + 1
        starts = concat_ranges(window_starts, counts)
        shingles = hash_sequences(
            words.hashes(), starts, starts + np.repeat(widths, counts)
        )
        return (
            block.rows["item_id"].take(parent_indices(bounds)),
            _word_lists(words, window_starts, window_ends),
            to_lists(shingles, lengths_to_bounds(counts)),
        )

    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    schema = "item_id string, words array<binary>, shingles array<long>"
    windows = map_blocks(
        items.filter("text IS NOT NULL").distinct(),
        extract_windows,
        schema,
        _BLOCK_BYTES,
    )
    window_text = F.array_join(F.col("words").cast("array<string>"), " ")
    return windows.withColumn("window", F.unhex(F.sha2(window_text, 256)))


def _select_rarest_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each window with its rarest `shingle` in the corpus and that shingle's `offset`."""
    shingles = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    might_contain = build_bloom_filter(shingles, "shingle")

    def count_shingles(blocks: Iterator[Block]) -> Iterator[Columns]:
        for block in blocks:
            for _, _, hashes in _iter_candidate_shingles(
                split_words(block, NON_ALPHANUMERIC), might_contain, widths
            ):
                yield unique_counts(hashes)

    partial_counts = map_partitions(
        texts.select("text"), count_shingles, "shingle long, count long", _BLOCK_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset")
    return (
        lookup_join(shingles, counts, ["shingle"])
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
        .join(windows, "window")
        .select("window", "words", "rarest.shingle", "rarest.offset")
    )


def _probe_documents(
    texts: DataFrame,
    might_contain: Callable[[np.ndarray], np.ndarray],
    widths: list[int],
    window_words: int,
) -> DataFrame:
    """Emit one row per document, plus one with a `shingle` per candidate prefix occurrence.

    Candidate rows include the `context`: every word that a window at that position could cover.
    """

    def probe(blocks: Iterator[Block]) -> Iterator[Columns]:
        for block in blocks:
            words = split_words(block, NON_ALPHANUMERIC)
            word_counts = np.diff(words.bounds)
            yield block["doc_id"], word_counts, *[pa.nulls(len(block))] * 4
            for width, starts, hashes in _iter_candidate_shingles(
                words, might_contain, widths
            ):
                doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
                doc_starts = words.bounds[doc_indices]
                doc_ends = words.bounds[doc_indices + 1]
                margin = window_words - width if width == _SHINGLE_WORDS else 0
                context_starts = np.maximum(starts - margin, doc_starts)
                context = _word_lists(
                    words, context_starts, np.minimum(starts + width + margin, doc_ends)
                )
                offsets = (starts - doc_starts, context_starts - doc_starts)
                yield block["doc_id"][doc_indices], word_counts[
                    doc_indices
                ], hashes, *offsets, context

    schema = (
        "doc_id long, n_words long, shingle long, position long, "
        "context_start long, context array<binary>"
    )
    return map_partitions(texts, probe, schema, _BLOCK_BYTES)


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return `doc_id`, `window`, `start` and `end` for each candidate that matches exactly."""
    length = F.size("words")
    start = F.col("position") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    candidate_words = F.slice(
        "context", (start - F.col("context_start") + 1).cast("int"), length
    )
    return (
        lookup_join(probes, prefixes, ["shingle"], "inner")
        .filter(F.when(in_bounds, candidate_words == F.col("words")))
        .select("doc_id", "window", start.alias("start"), (start + length).alias("end"))
    )


def _iter_candidate_shingles(
    words: Words, might_contain: Callable[[np.ndarray], np.ndarray], widths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start indices and hashes of shingles that pass the Bloom filter."""
    word_hashes = words.hashes()
    for width in widths:
        starts, ends, _ = words.shingles(width, short_texts=False)
        hashes = hash_sequences(word_hashes, starts, ends)
        is_candidate = might_contain(hashes)
        yield width, starts[is_candidate], hashes[is_candidate]


def _word_lists(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return to_lists(
        words.strings().take(concat_ranges(starts, ends - starts)),
        lengths_to_bounds(ends - starts),
    )
