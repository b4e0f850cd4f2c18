"""Mixed-format date parsing, date arithmetic and load timestamp helpers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.text import ascii_lower_sql

# Transit time to impute when the delivery date is earlier than the ship date.
REPAIRED_TRANSIT_DAYS = 2

_MONTHS = "january february march april may june july august september october november december".split()
_MONTH_NAME = "(?i:" + "|".join(f"{month}|{month[:3]}" for month in _MONTHS) + ")"
_YEAR = r"((?!0000)\d{4})"
_TIME_SUFFIX = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"


def _anchored_pattern(*patterns: str) -> str:
    return rf"r'^ *(?:{'|'.join(patterns)}){_TIME_SUFFIX} *\z'"


_ISO_DATE_PATTERN = rf"r'^{_YEAR}-\d\d?-\d\d?\z'"
_NUMERIC_DATE_PATTERN = _anchored_pattern(
    rf"{_YEAR}([-/])(\d\d?)\2(\d\d?)",
    rf"(\d\d?)([-/])(\d\d?)\6{_YEAR}",
    rf"{_YEAR}(\d\d)(\d\d)",
)
# Year, month and day capture groups of the three numeric formats; groups of unmatched formats are empty.
_NUMERIC_TO_ISO_REPLACEMENT = "'$1$8$9-$3$5$10-$4$7$11'"
_MONTH_NAME_DATE_PATTERN = _anchored_pattern(rf"{_MONTH_NAME} (\d\d?), {_YEAR}")


def safe_date_sql(text: str) -> str:
    """Build SQL that parses the expression ``text`` as a date, returning null if it is invalid.

    Supported formats are Y-M-D, Y/M/D, M-D-Y, M/D/Y, YYYYMMDD and 'Month D, Y', with optional
    surrounding spaces and time suffix. Each is normalised to Y-M-D and then cast, which unlike ``to_date``
    does not depend on the session's parser policy. Keep the number of branches small: the JVM does
    not JIT-compile generated methods over 8,000 bytes, and a load parses two dates in one method.
    """
    abbreviations = ",".join(month[:3] for month in _MONTHS)
    month_no = f"find_in_set({ascii_lower_sql(f'substring(ltrim({text}), 1, 3)')}, '{abbreviations}')"
    return f"""try_cast(CASE
        WHEN {text} RLIKE {_ISO_DATE_PATTERN} THEN {text}
        WHEN {text} RLIKE {_NUMERIC_DATE_PATTERN} THEN regexp_replace({text}, {_NUMERIC_DATE_PATTERN}, {_NUMERIC_TO_ISO_REPLACEMENT})
        WHEN {text} RLIKE {_MONTH_NAME_DATE_PATTERN} THEN regexp_replace({text}, {_MONTH_NAME_DATE_PATTERN}, concat('$2-', {month_no}, '-$1'))
    END AS DATE)"""


def safe_date(column: str) -> Column:
    """Parse a string column as a date, returning null for invalid values instead of raising."""
    return F.expr(safe_date_sql(f"`{column}`"))


def repair_delivery_date(
    ship_date: Column, delivery_date: Column, days: int = REPAIRED_TRANSIT_DAYS
) -> Column:
    """Replace a delivery date strictly before the ship date with the ship date plus ``days``."""
    return F.when(delivery_date < ship_date, F.date_add(ship_date, days)).otherwise(
        delivery_date
    )


def transit_days() -> Column:
    """Return the days from ship_date to delivery_date, or null if either is null."""
    return F.datediff("delivery_date", "ship_date")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(
        F.sequence(F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 DAY"))
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Passing the datetime to ``lit`` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
