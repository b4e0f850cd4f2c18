"""Text helpers."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_lower_sql(text: str) -> str:
    """Build SQL that lowercases ASCII letters only. ``lower`` would also convert the Kelvin sign to k, for example."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def matches_search(text: Column, pattern: str) -> Column:
    """Check whether ``text`` contains ``pattern``, ignoring case.

    ``_`` matches any single character and ``%`` matches zero or more. All other characters match
    literally, so the search pattern cannot alter the query.
    """
    fragments = (
        ".".join(map(re.escape, fragment.split("_")))
        for fragment in pattern.split("%")
        if fragment
    )
    return text.rlike("(?isu)" + ".*".join(fragments))
