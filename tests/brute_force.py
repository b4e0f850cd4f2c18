"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date

_MONTHS = {
    name.lower(): month
    for names in (calendar.month_name, calendar.month_abbr)
    for month, name in enumerate(names)
}


def parse_date(text: str) -> date | None:
    """Parse a date in any supported format without regular expressions. Return None if it is invalid."""
    text = text.strip(" ")
    for time_pattern in ("99:99:99", "99:99"):
        if _mask_digits(text).endswith((f" {time_pattern}", f"T{time_pattern}")):
            hour, *minute_second = map(int, text[-len(time_pattern) :].split(":"))
            if hour > 23 or max(minute_second) > 59:
                return None
            text = text[: -len(time_pattern) - 1]
            break
    for year, month, day in _candidate_date_parts(text):
        if _mask_digits(year) == "9999" and {
            _mask_digits(month),
            _mask_digits(day),
        } <= {"9", "99"}:
            try:
                return date(int(year), int(month), int(day))
            except ValueError:
                return None
    return None


def _mask_digits(text: str) -> str:
    return "".join("9" if char in "0123456789" else char for char in text)


def _candidate_date_parts(text: str) -> Iterable[tuple[str, str, str]]:
    for parts in (text.split("-"), text.split("/")):
        if len(parts) == 3:
            yield parts[0], parts[1], parts[2]
            yield parts[2], parts[0], parts[1]
    if len(text) == 8:
        yield text[:4], text[4:6], text[6:]
    month_name, _, rest = text.partition(" ")
    day, _, year = rest.partition(", ")
    yield year, str(_MONTHS.get(month_name.lower())), day


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    is_candidate = (
        abs(len(a) - len(b)) <= max_edits and len(set(a) - set(b)) <= max_edits
    )
    return a == b or (is_candidate and edit_distance(a, b) <= max_edits)


def components(edges: Iterable[tuple[str, str]]) -> list[set[str]]:
    groups: list[set[str]] = []
    for edge in map(set, edges):
        groups = [group for group in groups if not group & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]
    return groups
