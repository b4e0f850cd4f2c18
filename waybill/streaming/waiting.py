"""Buffer shipment reports with a late-arriving carrier until the carrier lands or the wait times out.

Both streams are ordered by ``landed_at`` but may advance at different rates, so the carrier stream
drives the watermark. A report is resolved only after the watermark passes its carrier's arrival
time or its timeout, whichever is earlier.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.functions.carriers import canonical_carrier
from waybill.functions.dates import timestamp_ntz_literal
from waybill.operators.keyed import earliest_per_key
from waybill.operators.lookup import lookup
from waybill.sources.lake import Transaction, Lake
from waybill.streaming.clock import advance_event_time
from waybill.streaming.instalments import LakeWriter
from waybill.tables import RAW_CARRIERS, ARRIVAL_SCHEMA, Table

MAX_CARRIER_WAIT = timedelta(days=30)

FIRST_CARRIER_ROWS = Table(
    "streams.first_carrier_rows", RAW_CARRIERS.types, key="carrier_id"
)
HELD_REPORTS = Table(
    "streams.held_reports",
    {**ARRIVAL_SCHEMA, "shipment_id": "string", "carrier_id": "string"},
)
RELEASED_REPORTS = Table(
    "feeds.released_reports",
    {**HELD_REPORTS.types, "resolved_at": "timestamp_ntz", "carrier_name": "string"},
)


def build_late_carrier_writer(
    reports: DataFrame,
    carriers: DataFrame,
    lake: Lake,
    max_carrier_lag: timedelta | None = None,
) -> LakeWriter:
    """Build a writer that appends reports that landed before their carrier to ``RELEASED_REPORTS``.

    A report is enriched with the carrier name if the carrier arrives within ``MAX_CARRIER_WAIT``.

    Carrier rows are infrequent. If they are known to lag the reports by at most ``max_carrier_lag``,
    reports also advance the watermark, so they can be resolved without waiting for the next carrier row.
    """
    combined_stream = (
        HELD_REPORTS.conform(reports)
        .dropna()
        .unionByName(carriers, allowMissingColumns=True)
    )
    return LakeWriter(
        combined_stream,
        lake,
        "waiting",
        partial(_match_micro_batch, max_carrier_lag=max_carrier_lag),
    )


def flush_held_reports(lake: Lake) -> None:
    """Release all remaining buffered reports. Call this after both streams have ended."""
    with lake.publishing() as txn:
        _release_or_hold_reports(txn, txn.read(HELD_REPORTS), F.lit(True))


def _match_micro_batch(
    txn: Transaction, batch_df: DataFrame, max_carrier_lag: timedelta | None
) -> None:
    carriers = RAW_CARRIERS.conform(batch_df.where("shipment_id IS NULL"))
    reports = HELD_REPORTS.conform(batch_df.where("shipment_id IS NOT NULL"))
    earliest_carriers = earliest_per_key(
        txn.read(FIRST_CARRIER_ROWS).union(carriers), "carrier_id"
    )
    watermark, _ = run_concurrently(
        txn.spark,
        lambda: _get_carrier_watermark(txn, carriers, reports, max_carrier_lag),
        lambda: txn.replace(FIRST_CARRIER_ROWS, earliest_carriers),
    )
    should_release = F.least(
        "carrier_landed_at", F.col("landed_at") + MAX_CARRIER_WAIT
    ) < timestamp_ntz_literal(watermark)
    _release_or_hold_reports(txn, txn.read(HELD_REPORTS).union(reports), should_release)


def _get_carrier_watermark(
    txn: Transaction, carriers: DataFrame, reports: DataFrame, max_lag: timedelta | None
) -> datetime:
    """Advance and return the watermark, the event time before which all carrier rows have been seen."""
    carrier_time = advance_event_time(txn, "waiting.carriers", carriers) or datetime.min
    if max_lag is not None and (
        report_time := advance_event_time(txn, "waiting.reports", reports)
    ):
        return max(carrier_time, report_time - max_lag)
    return carrier_time


def _release_or_hold_reports(
    txn: Transaction, reports: DataFrame, should_release: Column
) -> None:
    carriers = txn.read(FIRST_CARRIER_ROWS).select(
        "carrier_id",
        F.col("landed_at").alias("carrier_landed_at"),
        canonical_carrier("carrier_name").alias("carrier_name"),
    )
    early_reports = (
        lookup(reports, carriers, "carrier_id", spread_by="arrival_no")
        .where("carrier_landed_at IS NULL OR carrier_landed_at > landed_at")
        .distinct()
    )
    is_within_timeout = (
        F.col("carrier_landed_at") <= F.col("landed_at") + MAX_CARRIER_WAIT
    )
    released = early_reports.where(should_release).withColumns(
        {
            "resolved_at": F.when(is_within_timeout, F.col("carrier_landed_at")),
            "carrier_name": F.when(is_within_timeout, F.col("carrier_name")),
        }
    )
    # A duplicate of a released report may arrive in a later micro-batch, with the same landed_at.
    already_released = txn.read(RELEASED_REPORTS).where(
        F.col("landed_at") >= reports.agg(F.min("landed_at")).scalar()
    )
    released = released.join(already_released, "arrival_no", "left_anti")
    run_concurrently(
        txn.spark,
        lambda: txn.append(RELEASED_REPORTS, released),
        lambda: txn.replace(HELD_REPORTS, early_reports.where(~should_release)),
    )
