"""Pattern-based detection of personal identifiers (PII). Every search is linear in the text length."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import regex

# Matches every text containing an identifier from ``IDENTIFIER_PATTERNS``, and behaves the same in Java and Python.
# It starts with a single character class, so ordinary prose is skipped with one check per character.
PREFILTER_PATTERN = r"[@+0-9](?:(?<=@)[A-Za-z0-9-]|(?<=\+)[0-9]|\.[0-9]++\.[0-9]++\.[0-9]|(?:[\x20-]?[0-9]){12})"


class Span(NamedTuple):
    """The location of an identifier. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class IdentifierPattern(NamedTuple):
    kind: str
    pattern: regex.Pattern
    accepts: Callable[[str], bool] = bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# The lookbehinds do not affect the results. They avoid retrying a long non-matching run at every character.
IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
    ),
    IdentifierPattern(
        "ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address
    ),
    IdentifierPattern(
        "card", regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"), _is_card_number
    ),
    IdentifierPattern(
        "phone", regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone_number
    ),
)


def build_name_pattern(names: Sequence[str]) -> IdentifierPattern:
    """Build a case-insensitive pattern that matches any of ``names`` as whole words."""
    return IdentifierPattern(
        "name",
        regex.compile(r"(?<!\w)\L<names>(?!\w)", regex.IGNORECASE, names=list(names)),
    )


def find_identifiers(
    text: str, patterns: Sequence[IdentifierPattern] = IDENTIFIER_PATTERNS
) -> list[Span]:
    """Return each pattern's leftmost, non-overlapping matches that pass validation. Rejected matches are not rescanned."""
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in patterns
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
