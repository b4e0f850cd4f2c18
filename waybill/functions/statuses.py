"""Normalise the feed's raw status values to four canonical statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "Delivered"
PENDING = "Pending"
FAILED = "Failed"
UNKNOWN = "NA"
STATUSES = (DELIVERED, PENDING, FAILED, UNKNOWN)

# Status rules as (prefix regex, status). Matching ignores ASCII case and does not trim whitespace.
STATUS_RULES = (("d", DELIVERED), ("p|in", PENDING), (r"fail\z", FAILED))


def canonical_status_sql(status: str) -> str:
    """Build SQL that normalises the raw expression ``status``. Unmatched values and nulls map to NA.

    The mapping is not idempotent ("Failed" itself maps to NA), so apply it only once, to raw values.
    """
    branches = " ".join(
        f"WHEN {status} RLIKE r'^(?i:{pattern})' THEN '{label}'"
        for pattern, label in STATUS_RULES
    )
    return f"CASE {branches} ELSE '{UNKNOWN}' END"


def canonical_status(column: str = "status") -> Column:
    """Return the canonical status for a raw status column."""
    return F.expr(canonical_status_sql(f"`{column}`"))


def is_delivered() -> Column:
    return F.col("status") == DELIVERED


def is_pending() -> Column:
    return F.col("status") == PENDING


def is_failed() -> Column:
    """Check whether the status is failed or unknown; reports count both as failed."""
    return F.col("status").isin(FAILED, UNKNOWN)
