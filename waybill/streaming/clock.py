"""Event-time tracking, so that a replay gives the same result as a live run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.sources.lake import Transaction


class OutOfOrderError(ValueError):
    """Raised when a job that requires ordered input receives rows older than its event-time watermark."""


def advance_event_time(
    txn: Transaction, stream_name: str, batch_df: DataFrame
) -> datetime | None:
    """Update and return the stream's watermark: the maximum landed_at seen so far, including ``batch_df``."""
    bookmark_key = f"{stream_name}.clock"
    watermark = (
        datetime.fromisoformat(txn.marks[bookmark_key])
        if bookmark_key in txn.marks
        else None
    )
    min_ts, max_ts = batch_df.agg(F.min("landed_at"), F.max("landed_at")).first()
    if max_ts is None:
        return watermark
    if watermark is not None and min_ts < watermark:
        raise OutOfOrderError(
            f"{stream_name} has reached {watermark}, but a row landed at {min_ts}"
        )
    txn.marks[bookmark_key] = max_ts.isoformat()
    return max_ts
