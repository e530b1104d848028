"""Byte-level BPE encoding and decoding, with deduplication of chunks shared across documents.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the preceding
bytes only, so a passage splits the same way wherever it appears. Each chunk that repeats in the
corpus is encoded once. A boundary may fall inside a word, so the surrounding segments are then
re-encoded, expanding outward until the token ids match those from the chunks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from examlake.llm.blocks import Block, Columns, map_blocks
from examlake.llm.corpus import select_utf8_texts
from examlake.llm.hashing import mix64
from examlake.llm.ragged import (
    lengths_to_bounds,
    from_strings,
    list_bounds,
    parent_indices,
    to_lists,
    to_strings,
)
from examlake.llm.segments import (
    SegmentCache,
    load_tokenizer,
    make_plain_word_pre_tokenizer,
    segment_bounds,
)
from examlake.llm.spans import slice_span
from examlake.operators.sieve import attach, bloom_semi_join
from examlake.operators.skew import find_hot_keys, salted_join
from examlake.sources.scratch import materialize

_BLOCK_BYTES = 1 << 19
_CACHE_BYTES = 2 << 20
_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Return each document's token `ids` and its count of reused chunks, `n_reused`.

    The ids match the tokenizer's output exactly. With `round_trip`, a `decoded` column is computed
    in the same pass. This is equivalent to `make_decoder` but avoids a second Python worker per task.

    `chunk_bytes` is the target chunk size and never affects the ids. No special tokens are added,
    but any that appear in the text are encoded as their ids. Null and empty texts produce no ids,
    and long texts are not truncated. Rows with a null `doc_id` are dropped, duplicate `doc_id`
    values are resolved by keeping the maximum text, and other columns are ignored.
    """
    encoder = _Encoder(docs.sparkSession, load_tokenizer(tokenizer_file))
    texts = select_utf8_texts(docs).withColumn("text", F.col("text").cast("binary"))

    chunks = materialize(_list_chunks(texts, chunk_bytes))
    shared_chunks = materialize(
        chunks.groupBy("digest")
        .agg(
            F.count("*").alias("uses"),
            F.min(F.struct("doc_id", "start", "end")).alias("first"),
        )
        .filter("uses > 1")
        .select("digest", "first.*")
    )
    occurrences = bloom_semi_join(chunks.drop("end"), shared_chunks, "digest")
    encoded = _encode_shared_chunks(texts, shared_chunks, encoder)
    reused = (
        salted_join(
            occurrences, encoded, ["digest"], find_hot_keys(chunks, ["digest"]), "inner"
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "ids")).alias("reused"))
    )
    ddl = "doc_id long, ids array<int>, n_reused long" + (
        ", decoded string" if round_trip else ""
    )

    def encode(block: Block) -> Columns:
        ids, n_reused = _encode_block(block, encoder, chunk_bytes)
        decoded = [_decode(ids, encoder.tokens)] if round_trip else []
        return block["doc_id"], ids, n_reused, *decoded

    return map_blocks(
        attach(texts, reused, "doc_id", keys=occurrences), encode, ddl, _BLOCK_BYTES
    )


def make_decoder(tokenizer_file: str) -> Callable[[Column | str], Column]:
    """Build a column function that decodes token ids like the tokenizer, keeping special tokens.

    Invalid UTF-8 is replaced with U+FFFD, null and unknown ids are skipped, and a null list
    decodes to an empty string.
    """
    vocab = _token_bytes(load_tokenizer(tokenizer_file))

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, vocab).cast(pa.binary())

    return lambda ids: F.make_valid_utf8(decode(ids).cast("string"))


def _decode(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocab)))
    data, bounds = from_strings(vocab.take(valid_ids).fill_null(b""))
    return to_strings(data, bounds[list_bounds(id_lists)])


def chunk_bounds(block: Block, chunk_bytes: int) -> np.ndarray:
    """Return the bounds of non-empty, content-defined chunks, using a 16-byte gear hash window."""
    hashes = _GEAR_TABLE[block.data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    offsets = np.flatnonzero(hashes[:-1] <= 0xFFFF // chunk_bytes) + 1
    is_char_boundary = block.data[offsets] & 0xC0 != 0x80
    has_full_window = offsets - block.bounds[block.owners(offsets)] >= _WINDOW_BYTES
    offsets = offsets[is_char_boundary & has_full_window]
    # Enforce a minimum gap, since periodic text could otherwise be split after every byte.
    return np.union1d(
        offsets[np.diff(offsets, prepend=0) >= _WINDOW_BYTES], block.bounds
    )


def _list_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    def hash_chunks(block: Block) -> Columns:
        offsets = chunk_bounds(block, chunk_bytes)
        row_idx = block.owners(offsets[:-1])
        chunks = to_strings(block.data, offsets).to_pylist()
        return (
            block["doc_id"][row_idx],
            offsets[:-1] - block.bounds[row_idx],
            offsets[1:] - block.bounds[row_idx],
            [xxhash.xxh3_128_digest(chunk) for chunk in chunks],
        )

    return map_blocks(
        texts, hash_chunks, "doc_id long, start int, end int, digest binary"
    )


def _encode_shared_chunks(
    texts: DataFrame, shared_chunks: DataFrame, encoder: _Encoder
) -> DataFrame:
    """Return `digest` and `ids` for each shared chunk, encoded from its first occurrence."""
    chunks_by_doc = shared_chunks.groupBy("doc_id").agg(
        F.collect_list(F.struct("digest", "start", "end")).alias("chunks")
    )

    def with_text(chunk: Column) -> Column:
        text = slice_span(F.col("text"), chunk.start, chunk.end)
        return F.struct(chunk.digest.alias("digest"), text.alias("text"))

    source_docs = bloom_semi_join(texts, shared_chunks, "doc_id").join(
        chunks_by_doc.hint("merge"), "doc_id"
    )
    return map_blocks(
        source_docs.select(F.inline(F.transform("chunks", with_text))),
        lambda block: (block.rows["digest"], encoder.encode(block.rows["text"])),
        "digest binary, ids array<int>",
        _BLOCK_BYTES,
    )


def _encode_block(
    block: Block, encoder: _Encoder, chunk_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the token ids and the number of reused chunks for each text."""
    offsets = chunk_bounds(block, chunk_bytes)
    reused = block.rows["reused"].flatten()
    reused_bounds = list_bounds(block.rows["reused"])
    starts = (
        block.bounds[parent_indices(reused_bounds)] + reused.field("start").to_numpy()
    )
    reused_idx = np.searchsorted(offsets, starts)
    new_idx = np.setdiff1d(np.arange(len(offsets) - 1), reused_idx)
    encoded = encoder.encode(to_strings(block.data, offsets).take(new_idx))
    chunks = pa.concat_arrays([reused.field("ids").cast(encoded.type), encoded])
    flat_ids = (
        chunks.take(np.argsort(np.concatenate([reused_idx, new_idx])))
        .flatten()
        .to_numpy()
    )
    ids = _repair_chunk_boundaries(
        block, flat_ids, np.setdiff1d(offsets, block.bounds), encoder
    )
    return ids, np.diff(reused_bounds)


def _repair_chunk_boundaries(
    block: Block, flat_ids: np.ndarray, boundaries: np.ndarray, encoder: _Encoder
) -> pa.ListArray:
    """Correct the tokenization at chunk boundaries and return the token ids of each text.

    Re-encodes the segments on both sides of each boundary, then the neighbours of any that
    changed, until convergence. A segment that touches no boundary was intact within its chunk.
    """
    offsets = segment_bounds(block.data, block.bounds)
    segments = to_strings(block.data, offsets)
    encodings = to_lists(
        flat_ids, np.searchsorted(lengths_to_bounds(encoder.lengths[flat_ids]), offsets)
    )
    encoding_idx = np.arange(len(segments))
    pending = np.unique(
        np.searchsorted(offsets, [boundaries - 1, boundaries], "right") - 1
    )
    while len(pending):
        reencoded = encoder.encode(segments.take(pending))
        changed = pending[_lists_differ(reencoded, encodings.take(pending))]
        encoding_idx[pending] = len(encodings) + np.arange(len(pending))
        encodings = pa.concat_arrays([encodings, reencoded])
        neighbours = np.unique(
            np.clip([changed - 1, changed + 1], 0, len(segments) - 1)
        )
        pending = neighbours[encoding_idx[neighbours] == neighbours]
    repaired = encodings.take(encoding_idx)
    return to_lists(
        repaired.flatten(),
        list_bounds(repaired)[np.searchsorted(offsets, block.bounds)],
    )


def _lists_differ(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    as_bytes = (
        to_strings(
            id_lists.flatten().to_numpy().view(np.uint8), 4 * list_bounds(id_lists)
        )
        for id_lists in (left, right)
    )
    return np.not_equal(
        *(strings.to_numpy(zero_copy_only=False) for strings in as_bytes)
    )


class _Encoder:
    """Batch encoder that tokenizes each input text independently."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        self.tokens = _token_bytes(tokenizer)
        self.lengths = np.diff(from_strings(self.tokens)[1]).astype(np.int32)
        tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
        pre_tokenize = make_plain_word_pre_tokenizer(tokenizer)

        def encode_segments(segments: list[str]) -> list[list[int]]:
            tokenize = tokenizer_bc.value.model.tokenize
            encode = tokenizer_bc.value.encode
            return [
                (
                    [token.id for token in tokenize(word)]
                    if (word := pre_tokenize(segment))
                    else encode(segment, add_special_tokens=False).ids
                )
                for segment in segments
            ]

        self._encode_segments = SegmentCache(
            encode_segments, pa.list_(pa.int32()), _CACHE_BYTES
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, bounds = from_strings(texts)
        offsets = segment_bounds(data, bounds)
        segments = to_strings(data, offsets).dictionary_encode()
        ids = self._encode_segments(segments.dictionary).take(segments.indices)
        return to_lists(
            ids.flatten(), list_bounds(ids)[np.searchsorted(offsets, bounds)]
        )


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token, indexed by token id."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        raise ValueError(
            "chunks can only be joined for a lossless byte-level tokenizer"
        )
    # Printable bytes map to themselves; the rest map to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token in tokens
    ]
    return pa.array(token_bytes, pa.large_binary())
