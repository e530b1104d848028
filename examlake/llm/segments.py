"""Split texts at guaranteed token boundaries so that each distinct segment is tokenized once.

A segment starts where whitespace follows non-whitespace, or where punctuation follows an ASCII
letter. Common BPE split patterns never merge across or look behind these boundaries, and neither
do Unicode normalisation or lowercasing. Tokenizing the segments therefore gives the same tokens as
tokenizing the full text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from examlake.llm.ragged import from_strings, to_strings

_CACHE_BYTES = 12 << 20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
_PROBE_TEXT = "It's 12.5 km, Zoë  said:\n\n\tÉ́ no!?   ΟΔΟΣ. 漢字 ,x 'll \r\nend "
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")


def load_tokenizer(path: str) -> Tokenizer:
    """Load a `tokenizers` file with truncation and padding disabled.

    Relative paths are resolved against `TOKENIZER_DIR`. Raises `ValueError` if a probe text shows
    that tokens span segment boundaries.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _PROBE_TEXT.join(["", *added_tokens, ""])
    data, bounds = from_strings(pa.array([probe]))
    segments = (
        to_strings(data, segment_bounds(data, bounds))
        .cast(pa.large_string())
        .to_pylist()
    )
    full_encoding, *segment_encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in [probe, *segments]
    )
    if full_encoding.ids != [
        token for encoding in segment_encodings for token in encoding.ids
    ]:
        raise ValueError(f"the tokens of {path} reach across words")
    return tokenizer


def make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalises and pre-tokenizes a text containing no added tokens."""
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [pre_token for pre_token, _ in split(normalize(text))]


def make_plain_word_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Return a fast path that maps a plain word to its single pre-token and other segments to None.

    Most segments are a space followed by Latin letters. If probing shows that the tokenizer keeps
    these together and maps each character independently, a translation table is ten times faster.
    """
    pre_tokenize = make_pre_tokenizer(tokenizer)
    probe = f" {_LATIN_LETTERS}"
    table = {ord(character): "".join(pre_tokenize(character)) for character in probe}
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if pre_tokenize(probe) != [probe.translate(table)] or any(
        map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens)
    ):
        return lambda segment: None
    return lambda segment: (
        segment.translate(table) if _PLAIN_WORD_PATTERN.fullmatch(segment) else None
    )


def segment_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the segment bounds, including all text bounds. No segment is empty."""
    previous, current = data[:-1], data[1:]
    after_space = previous <= ord(" ")
    after_space[1:] |= (previous[1:] >= 0x80) & _isin(
        previous[:-1], _UNICODE_SPACE_BYTES
    )
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _isin(current, b" \t\n\r") & ~after_space
    is_boundary[1:-1] |= _isin(current, b".,;:!?") & after_letter
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in values])


class SegmentCache:
    """Per-task cache that memoizes a function of distinct segments, up to `most_bytes`.

    Each call copies and hashes the cache contents, so peak memory is several times that limit.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        most_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._most_bytes = most_bytes
        self._segments = pa.array([], pa.large_binary())
        self._results = pa.array([], kind)

    def __call__(self, segments: pa.Array) -> pa.Array:
        indices = pc.index_in(segments, self._segments).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        misses = segments.filter(is_miss)
        indices[is_miss] = len(self._segments) + np.arange(len(misses))
        computed = self._compute(misses.cast(pa.large_string()).to_pylist())
        results = pa.concat_arrays(
            [self._results, pa.array(computed, self._results.type)]
        )
        if self._segments.nbytes + misses.nbytes + results.nbytes <= self._most_bytes:
            self._segments, self._results = (
                pa.concat_arrays([self._segments, misses]),
                results,
            )
        return results.take(indices)
