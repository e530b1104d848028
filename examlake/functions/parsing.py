"""Strict parsers for source string columns. Invalid values return null instead of raising.

Spark's casts alone are too lenient: they accept 'NaN', '1e3', '5d' and values padded with tabs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCORE_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_YEAR_PATTERN = r"\A *[0-9]{4} *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"
_DIGITS_PATTERN = r"\A *[0-9]+ *\z"


def _cast_if_matches(name: str, pattern: str, data_type: str) -> Column:
    text = F.col(name)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def is_score(name: str) -> Column:
    """Check for a plain decimal number, ignoring surrounding spaces. Return null for null input."""
    return F.col(name).rlike(_SCORE_PATTERN)


def parse_score(name: str) -> Column:
    """Parse a plain decimal number of any size as a double."""
    return _cast_if_matches(name, _SCORE_PATTERN, "double")


def parse_year(name: str) -> Column:
    """Parse a four-digit year as an integer."""
    return _cast_if_matches(name, _YEAR_PATTERN, "int")


def parse_year_start(name: str) -> Column:
    """Parse a four-digit year as the date of 1 January of that year."""
    return F.make_date(parse_year(name), F.lit(1), F.lit(1))


def parse_integer(name: str) -> Column:
    """Parse an optionally signed integer of up to nine digits."""
    return _cast_if_matches(name, _INTEGER_PATTERN, "int")


def parse_digits(name: str) -> Column:
    """Parse an unsigned integer with any number of leading zeros."""
    return _cast_if_matches(name, _DIGITS_PATTERN, "int")
