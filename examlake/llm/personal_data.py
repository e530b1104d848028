"""Detect PII in a text: email addresses, IP addresses, card numbers and phone numbers.

Matches of each type are leftmost and non-overlapping, and those that fail validation are dropped.
All searches run in linear time, even on a single very long word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PII_TYPES = ("email", "ip", "card", "phone")

# Every PII match contains at least one of these characters.
PII_PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def find_personal_data(text: str) -> list[Span]:
    """Return `(type, start, end)` spans in code points, sorted by start, then `PII_TYPES` order."""
    spans = list(_find_emails(text))
    for pii_type, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card),
        (
            "phone",
            _PHONE_PATTERN,
            lambda match: 10 <= len(_extract_digits(match)) <= 15,
        ),
    ):
        spans += [
            (pii_type, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain first, then scanning back over the local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_valid_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
