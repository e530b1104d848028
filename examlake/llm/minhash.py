"""Circulant MinHash sketches of word shingle sets.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation", ICML 2022. An
initial permutation randomises a set's positions in the universe. Coordinate `k` of the signature
is the minimum of a second permutation, circularly shifted by `k`, over those positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from examlake.llm.blocks import Block, Columns, map_blocks
from examlake.llm.hashing import mix64, hash_sequences
from examlake.llm.ragged import is_run_start
from examlake.llm.words import WHITE_SPACE, split_words

UNIVERSE_SIZE = 1 << 20
PARITY_WORDS = 16

_MEMBERS_PER_BATCH = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """A C-MinHash hasher, defined by two permutations and the signature length `coordinates`."""

    scatter: np.ndarray
    wrapped: np.ndarray
    coordinates: int

    @classmethod
    def draw(
        cls, coordinates: int, seed: int, universe: int = UNIVERSE_SIZE
    ) -> CirculantMinHash:
        """Generate two random permutations, prefixing the second with its tail for wraparound."""
        rng = np.random.default_rng(seed)
        initial, circulant = (
            rng.permutation(universe).astype(np.uint32) for _ in range(2)
        )
        return cls(
            initial, np.concatenate([circulant[-coordinates:], circulant]), coordinates
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set of hashes. A member's shifts are contiguous in memory."""
        shifts = sliding_window_view(self.wrapped, self.coordinates)
        min_hashes = np.full(
            (len(sets), self.coordinates), len(self.scatter), np.uint32
        )
        for row, members in zip(min_hashes, sets):
            positions = self.scatter[members % len(self.scatter)]
            for i in range(0, len(positions), _MEMBERS_PER_BATCH):
                np.minimum(
                    row,
                    shifts[positions[i : i + _MEMBERS_PER_BATCH]].min(axis=0),
                    out=row,
                )
        return min_hashes[:, ::-1]


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(block, WHITE_SPACE)
    starts, ends, bounds = words.shingles(width, short_texts=True)
    sorted_hashes = map(
        np.sort, np.split(hash_sequences(words.hashes(), starts, ends), bounds[1:-1])
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def sketch_documents(
    texts: DataFrame, width: int, bands: int, band_rows: int, seed: int
) -> DataFrame:
    """Compute each document's shingle set `size`, `digest`, `parity` and per-band LSH `buckets`.

    Each shingle flips one parity bit, so the Hamming distance between two parities is a lower
    bound on the size of the sets' symmetric difference.
    """
    minhash = CirculantMinHash.draw(bands * band_rows, seed)

    def sketch_block(block: Block) -> Columns:
        sets = shingle_sets(block, width)
        signatures = minhash.signatures(sets).reshape(len(sets), bands, band_rows)
        buckets = mix64(np.arange(bands))
        for row in range(band_rows):
            buckets = mix64(buckets + signatures[:, :, row])
        return (
            block["doc_id"],
            [len(members) for members in sets],
            [xxhash.xxh3_128_digest(members) for members in sets],
            [_parity(members) for members in sets],
            list(buckets.view(np.int64)),
        )

    schema = (
        "doc_id long, size long, digest binary, parity array<long>, buckets array<long>"
    )
    return map_blocks(texts, sketch_block, schema, 1 << 18)


def _parity(members: np.ndarray) -> np.ndarray:
    num_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount(members & (num_bits - 1), minlength=num_bits) & 1
    ).view(np.int64)
