"""Multi-string Burrows-Wheeler transforms (BWTs) and repeat detection by BWT merging.

A BWT has one row per suffix of its strings, in sorted order. Merging does not re-sort those
suffixes. It only refines the interleave, which records the source BWT of each merged row. See Holt
and McMillan, "Merging of multi-string BWTs with applications", 2014, and Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm", 2017. Those algorithms extend the sorted
prefix by one symbol per pass. Here a pass can also double it, so 200 symbols take nine passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from examlake.llm.ragged import is_run_start, lengths_to_bounds

# Terminates every string; byte `b` is encoded as symbol `b + 1`. Sentinels are treated as
# distinct and sort by string index.
_SENTINEL = 0


def transform(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the BWT of the strings: the symbol preceding each suffix, in sorted suffix order."""
    symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], _SENTINEL)
    return symbols[_build_suffix_array(symbols) - 1]


@dataclass(frozen=True)
class Shards:
    """The concatenated rows of several BWTs.

    `first` is the rank of the first symbol of each row's suffix. `following` is the row of the
    suffix with that symbol removed (the inverse LF mapping). Sentinel rows point to themselves.
    """

    first: np.ndarray
    following: np.ndarray

    @classmethod
    def of(cls, bwts: Sequence[np.ndarray]) -> Shards:
        """Build from BWTs, where equal symbols share their order in the first and last columns."""
        offsets = lengths_to_bounds([len(symbols) for symbols in bwts])
        following = np.concatenate(
            [
                offset + np.argsort(symbols, kind="stable")
                for offset, symbols in zip(offsets, bwts)
            ]
        )
        symbols = np.concatenate(bwts)[following]
        sentinel_rows = np.flatnonzero(symbols == _SENTINEL)
        following[sentinel_rows] = sentinel_rows
        return cls(_symbol_ranks(symbols), following)

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted by their first `depth` symbols, and their common prefix lengths.

        Each length (LCP) is the greatest visited depth at which a row matches the previous row.
        """
        lcp = np.zeros(len(self.first), np.int32)

        def refine(keys: np.ndarray, prefix_len: int) -> tuple[np.ndarray, np.ndarray]:
            # Keys are already sorted within each shard, so the stable sort only merges runs.
            interleave = np.argsort(keys, kind="stable")
            run_starts = is_run_start(keys[interleave])
            np.putmask(lcp, ~run_starts, prefix_len)
            ranks = np.empty_like(interleave)
            ranks[interleave] = np.cumsum(run_starts)
            return interleave, ranks

        prefix_len, jumps = 1, self.following
        interleave, ranks = refine(self.first, prefix_len)
        for bit in f"{depth:b}"[1:]:
            prefix_len *= 2
            interleave, ranks = refine(ranks << 32 | ranks[jumps], prefix_len)
            jumps = jumps[jumps]
            if bit == "1":
                prefix_len += 1
                interleave, ranks = refine(
                    self.first << 32 | ranks[self.following], prefix_len
                )
                jumps = jumps[self.following]
        return interleave, lcp

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and suffix length of each row."""
        jumps = self.following
        lengths = (jumps != np.arange(len(jumps))).astype(np.int32)
        while (increments := lengths[jumps]).any():
            lengths = lengths + increments
            jumps = jumps[jumps]
        return self.first[jumps], lengths


def find_repeated_ranges(
    bwts: Sequence[np.ndarray], copy_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of ranges covered by repeated substrings of `length`.

    Strings are indexed across all BWTs, and each is weighted by its entry in `copy_counts`.
    """
    shards = Shards.of(bwts)
    interleave, lcp = shards.merge(length)
    string_ids, suffix_lens = (values[interleave] for values in shards.locate())
    interval_ids = np.cumsum(lcp < length)
    occurrences = np.bincount(interval_ids, copy_counts[string_ids])[interval_ids]

    bounds = lengths_to_bounds(np.bincount(string_ids))
    is_repeat = np.zeros(len(string_ids), np.int8)
    is_repeat[bounds[string_ids + 1] - 1 - suffix_lens] = (occurrences > 1) & (
        suffix_lens >= length
    )
    starts, stops = np.flatnonzero(np.diff(is_repeat, prepend=0)).reshape(-1, 2).T
    parent_ids = np.searchsorted(bounds, starts, "right") - 1
    return (
        parent_ids,
        starts - bounds[parent_ids],
        stops - bounds[parent_ids] + length - 1,
    )


def _symbol_ranks(symbols: np.ndarray) -> np.ndarray:
    is_end = symbols == _SENTINEL
    return np.where(
        is_end, np.cumsum(is_end) - 1, symbols.astype(np.int64) + is_end.sum()
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, skipping suffixes once their rank is unique."""
    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    keys, depth = _symbol_ranks(symbols), 1
    while len(rows):
        order = _fast_argsort(keys)
        suffixes = suffixes[order]
        run_starts = is_run_start(keys[order])
        suffix_array[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * run_starts)
        is_tied = ~(run_starts & np.append(run_starts[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort `keys`, packing key and index into one integer for a 3x speedup when they fit."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        return np.argsort(keys)
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)
