"""Exact deduplication with composable polynomial fingerprints.

A text's fingerprint is the sum of `byte[i] * base ** i` modulo a prime, for two primes. A chunk
at offset `k` contributes its own fingerprint times `base ** k`, so the chunks of a large text can
be hashed in separate tasks and summed. Matching fingerprints only identify candidates: each one
is then compared, chunk by chunk, with the canonical document that would replace it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.blocks import Block, Columns, map_blocks
from examlake.llm.corpus import select_texts
from examlake.operators.sieve import bloom_semi_join
from examlake.operators.skew import find_hot_keys, lookup_join, salted_join
from examlake.sources.scratch import materialize

# Up to this length, the dot product of a chunk's bytes and the powers fits in 64 bits.
MAX_CHUNK_BYTES = 1 << 24

# Two primes below 2 ** 31, each with an arbitrary base.
POLYNOMIALS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_132_489_760))

_FINGERPRINT_KEYS = ["n_bytes", "fingerprint"]


def exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1 << 16,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return `keep_id` (the largest id with identical bytes), `group_size` and `kept` per document.

    Null and empty texts are treated as equal. Rows with a null id are dropped, duplicate ids keep
    their greatest text, and other columns are ignored. The result does not depend on `chunk_bytes`
    or on `polynomials`, a sequence of (prime, base) pairs.
    """
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    fingerprints = unresolved = materialize(
        compute_fingerprints(texts, chunk_bytes, polynomials)
    )
    duplicates = fingerprints.select("doc_id", F.col("doc_id").alias("keep_id")).limit(
        0
    )
    # After a hash collision, the mismatched texts are paired with each other in the next iteration.
    while not unresolved.isEmpty():
        compared = materialize(
            _compare_pairs(_pair_with_max_id(unresolved), texts, chunk_bytes)
        )
        duplicates = duplicates.union(
            compared.filter("equal").select("doc_id", "keep_id")
        )
        unresolved = compared.filter("NOT equal").select(fingerprints.columns)

    sizes = materialize(
        duplicates.groupBy("keep_id").agg((F.count("*") + 1).alias("group_size"))
    )
    assignments = fingerprints.join(duplicates, "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id")
    )
    return lookup_join(assignments, sizes, ["keep_id"]).withColumns(
        {
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": F.col("doc_id") == F.col("keep_id"),
        }
    )


def compute_fingerprints(
    texts: DataFrame,
    chunk_bytes: int,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `fingerprint` for binary texts, independent of chunk size."""
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {MAX_CHUNK_BYTES}")
    powers = np.stack(
        [_modular_powers(prime, base, chunk_bytes) for prime, base in polynomials]
    )

    def hash_chunks(block: Block) -> Columns:
        chunks = np.split(block.data, block.bounds[1:-1])
        sums = ((powers[:, : len(chunk)] @ chunk).tolist() for chunk in chunks)
        shifted_hashes = [
            [
                h * pow(base, offset, prime) % prime
                for h, (prime, base) in zip(row, polynomials)
            ]
            for row, offset in zip(sums, block["offset"].tolist())
        ]
        return block["doc_id"], np.diff(block.bounds), shifted_hashes

    head_chunks = texts.select(
        "doc_id", _chunk_at(F.lit(0), chunk_bytes).alias("chunk")
    )
    tail_chunks = _split_into_chunks(
        texts.filter(F.length("text") > chunk_bytes), chunk_bytes
    ).filter("offset > 0")
    chunks = head_chunks.select("doc_id", "chunk.*").union(
        tail_chunks.repartition("doc_id", "offset")
    )
    totals = (
        F.sum(F.col("hashes")[i]) % prime for i, (prime, _) in enumerate(polynomials)
    )
    return (
        map_blocks(chunks, hash_chunks, "doc_id long, n_bytes long, hashes array<long>")
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.array(*totals).alias("fingerprint"))
    )


def _modular_powers(prime: int, base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers[:count]


def _chunk_at(offset: Column, chunk_bytes: int) -> Column:
    text = F.substring("text", offset + 1, F.lit(chunk_bytes))
    return F.struct(offset.alias("offset"), text.alias("text"))


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return `doc_id`, `offset` and `text` for each chunk. An empty text yields one chunk."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.length("text") - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    chunks = F.transform(offsets, lambda offset: _chunk_at(offset, chunk_bytes))
    return texts.select("doc_id", F.inline(chunks))


def _pair_with_max_id(fingerprints: DataFrame) -> DataFrame:
    """Pair documents with `keep_id`, the largest id per fingerprint, excluding self-pairs."""
    groups = (
        fingerprints.groupBy(_FINGERPRINT_KEYS)
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    pairs = lookup_join(fingerprints, materialize(groups), _FINGERPRINT_KEYS, "inner")
    return materialize(pairs.filter("doc_id != keep_id"))


def _compare_pairs(pairs: DataFrame, texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add an `equal` flag to each pair, joining by chunk so that no task holds two full texts."""
    canonical_ids = pairs.select(F.col("keep_id").alias("doc_id"))
    chunks = _split_into_chunks(
        bloom_semi_join(texts, pairs, "doc_id"), chunk_bytes
    ).join(pairs.hint("merge"), "doc_id")
    canonical_chunks = _split_into_chunks(
        bloom_semi_join(texts, canonical_ids, "doc_id"), chunk_bytes
    ).toDF("keep_id", "offset", "kept")
    return (
        salted_join(
            chunks,
            canonical_chunks,
            ["keep_id", "offset"],
            find_hot_keys(pairs, ["keep_id"]),
            "inner",
        )
        .groupBy(pairs.columns)
        .agg(F.bool_and(F.col("text") == F.col("kept")).alias("equal"))
    )
