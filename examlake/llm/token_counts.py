"""Count tokens without computing token ids.

A BPE model tokenizes each pre-token independently, so a document's token count is the sum of
frequency times subword count over its pre-tokens. The model runs once per distinct pre-token in
the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from examlake.llm.blocks import Block, Columns, map_blocks
from examlake.llm.corpus import select_utf8_texts
from examlake.llm.ragged import list_bounds, to_lists, to_strings
from examlake.llm.segments import (
    SegmentCache,
    load_tokenizer,
    make_plain_word_pre_tokenizer,
    make_pre_tokenizer,
    segment_bounds,
)
from examlake.llm.vocabulary import Splitter, Terms, count_terms, sum_over_terms
from examlake.sources.scratch import materialize

# Sentinel for any added token, which counts as one token. Real pre-tokens are never empty.
_ADDED_TOKEN = ""


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `n_bytes` (UTF-8) and the tokenizer's `n_pre_tokens` and `n_tokens` per document.

    No special tokens are added, and one that appears literally in a text counts as one token. Null
    and empty texts have no tokens, and long texts are not truncated. Rows with a null id are
    dropped, duplicate ids keep their greatest text, and other columns are ignored.
    """
    texts = select_utf8_texts(docs)
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))
    vocabulary = materialize(
        _count_pieces(_count_pre_tokens(texts, tokenizer), tokenizer)
    )
    return sum_over_terms(
        texts, _make_pre_token_splitter(tokenizer), vocabulary, ["pieces"]
    ).select(
        "doc_id",
        "n_bytes",
        F.col("n_terms").alias("n_pre_tokens"),
        F.col("pieces").cast("long").alias("n_tokens"),
    )


def _count_pre_tokens(texts: DataFrame, tokenizer: Broadcast[Tokenizer]) -> DataFrame:
    """Return each distinct pre-token's `text` and `count`, computed from the distinct segments."""
    pre_tokenize = _make_batch_pre_tokenizer(tokenizer)

    def split(block: Block) -> Columns:
        return pre_tokenize(block.rows["text"].to_pylist()), block["count"]

    segments = count_terms(texts, _segments).withColumn(
        "text", F.col("term").cast("string")
    )
    return (
        map_blocks(
            segments.drop("term"),
            split,
            "pre_tokens array<string>, count long",
            1 << 18,
        )
        .select(F.explode("pre_tokens").alias("text"), "count")
        .groupBy("text")
        .agg(F.sum("count").alias("count"))
    )


def _count_pieces(pre_tokens: DataFrame, tokenizer: Broadcast[Tokenizer]) -> DataFrame:
    def count_subwords(block: Block) -> Columns:
        tokenize = tokenizer.value.model.tokenize
        terms = block.rows["text"]
        n_pieces = [
            1 if term == _ADDED_TOKEN else len(tokenize(term))
            for term in terms.to_pylist()
        ]
        return terms, block["count"], n_pieces

    return map_blocks(
        pre_tokens, count_subwords, "term binary, count long, pieces long"
    )


def _segments(block: Block) -> Terms:
    bounds = segment_bounds(block.data, block.bounds)
    return Terms.of(
        to_strings(block.data, bounds), np.searchsorted(bounds, block.bounds)
    )


def _make_pre_token_splitter(tokenizer: Broadcast[Tokenizer]) -> Splitter:
    pre_tokenize = SegmentCache(
        _make_batch_pre_tokenizer(tokenizer), pa.list_(pa.string())
    )

    def split(block: Block) -> Terms:
        segments = _segments(block)
        pre_tokens = pre_tokenize(segments.distinct)
        encoded = Terms.of(pre_tokens.flatten(), list_bounds(pre_tokens))
        ordered_codes = to_lists(encoded.codes, encoded.bounds).take(segments.codes)
        bounds = list_bounds(ordered_codes)[segments.bounds]
        return Terms(encoded.distinct, ordered_codes.flatten().to_numpy(), bounds)

    return split


def _make_batch_pre_tokenizer(
    tokenizer: Broadcast[Tokenizer],
) -> Callable[[list[str]], list[list[str]]]:
    """Build a function that extracts added tokens, then normalises and pre-tokenizes segments."""
    added_tokens = tokenizer.value.get_added_tokens_decoder().values()
    if any(token.normalized or token.single_word for token in added_tokens):
        raise ValueError("added tokens must match as written, anywhere in a text")
    longest_first = sorted(
        (token.content for token in added_tokens), key=len, reverse=True
    )
    added_token_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    fast_path = make_plain_word_pre_tokenizer(tokenizer.value)

    def pre_tokenize_batch(segments: list[str]) -> list[list[str]]:
        split = make_pre_tokenizer(tokenizer.value)

        def pre_tokenize(segment: str) -> list[str]:
            parts = (
                [*split(part), _ADDED_TOKEN]
                for part in added_token_pattern.split(segment)
            )
            return [pre_token for part in parts for pre_token in part][:-1]

        return [
            [word] if (word := fast_path(text)) else pre_tokenize(text)
            for text in segments
        ]

    return pre_tokenize_batch
