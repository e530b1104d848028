"""Split a block of texts into words, lowercasing ASCII letters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from examlake.llm.blocks import Block
from examlake.llm.hashing import hash_spans
from examlake.llm.ragged import lengths_to_bounds, concat_ranges, to_strings

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """A block's words: word `w` is `data[starts[w]:ends[w]]`, and `bounds` delimit each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_strings(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def shingles(
        self, width: int, short_texts: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end word indices of all `width`-word shingles, and the text bounds.

        If `short_texts` is set, a text with 1 to `width - 1` words yields a single shingle.
        """
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - width + 1, short_texts & (lengths > 0))
        starts = concat_ranges(self.bounds[:-1], counts)
        return (
            starts,
            starts + np.repeat(np.minimum(lengths, width), counts),
            lengths_to_bounds(counts),
        )


def split_words(block: Block, separators: bytes) -> Words:
    """Split each text into maximal runs of non-separator bytes."""
    lowercased = block.data.tobytes().lower()
    word_byte_table = np.ones(256, bool)
    word_byte_table[list(separators)] = False
    is_word_byte = np.frombuffer(lowercased.translate(word_byte_table.tobytes()), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[block.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    data = np.frombuffer(lowercased, np.uint8)
    return Words(data, starts, ends, np.searchsorted(starts, block.bounds))
