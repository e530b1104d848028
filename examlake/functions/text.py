"""Decode, split and normalise text."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# The quantifiers are possessive so that matching a line of any length needs no backtracking stack.
_FIELD_PATTERN = r'(?:"[^"]*+"|[^";]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_FIELD_AND_SEPARATOR_PATTERN = r'"?+((?<=")[^"]*+|[^";]*+)"?+;'


def is_utf8(raw: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(raw.cast("string"))


def is_ascii(raw: Column) -> Column:
    """Check whether every byte is ASCII (below 128)."""
    return is_utf8(raw) & (F.length(raw.cast("string")) == F.length(raw))


def decode_line(raw: Column) -> Column:
    """Decode bytes as UTF-8, falling back to ISO-8859-1. Strip any leading byte-order mark."""
    body = F.when(
        F.startswith(raw, F.lit(_BYTE_ORDER_MARK)),
        F.substr(raw, F.lit(len(_BYTE_ORDER_MARK) + 1)),
    ).otherwise(raw)
    return F.when(is_utf8(raw), body.cast("string")).otherwise(
        F.decode(body, "ISO-8859-1")
    )


def split_fields(line: Column) -> Column:
    """Split a ';'-delimited line into fields, returning null if its quoting is malformed.

    Double-quoted fields may contain ';' and are returned without their quotes.
    """
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        line.rlike(_VALID_LINE_PATTERN),
        F.regexp_extract_all(
            F.concat(line, F.lit(";")), F.lit(_FIELD_AND_SEPARATOR_PATTERN), 1
        ),
    )


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each precomposed lowercase Latin, Greek and Cyrillic letter to its base letter."""
    letters = filter(str.islower, map(chr, range(0x00C0, 0x2000)))
    decomposed = {letter: unicodedata.normalize("NFD", letter) for letter in letters}
    return {letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1}


def normalise_text(name: str) -> Column:
    """Lowercase the text, strip diacritics, collapse repeated spaces and trim."""
    base_letters = _build_base_letter_map()
    unaccented = F.translate(
        F.lower(name), "".join(base_letters), "".join(base_letters.values())
    )
    return F.trim(
        F.regexp_replace(F.regexp_replace(unaccented, r"\p{Mn}+", ""), " {2,}", " ")
    )
