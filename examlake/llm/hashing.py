"""Vectorised 64-bit hashing of byte spans and word sequences."""

from __future__ import annotations

import numpy as np

from examlake.llm.ragged import lengths_to_bounds, concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]`. Spans must be non-empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    limb_counts = (ends - starts + 7) >> 3
    limb_indices = concat_ranges(0, limb_counts)
    offsets = np.repeat(starts, limb_counts) + 8 * limb_indices
    values = (
        sliding_uint64(data)[offsets]
        & LOW_BYTE_MASKS[np.minimum(np.repeat(ends, limb_counts) - offsets, 8)]
    )
    values += limb_indices.view(np.uint64) * np.uint64(_GOLDEN_GAMMA)
    sums = np.add.reduceat(mix64(values), lengths_to_bounds(limb_counts)[:-1])
    return mix64(sums + (ends - starts).view(np.uint64))


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive, signed 64-bit hash of each `hashes[start:end]`."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 1 << 64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)
