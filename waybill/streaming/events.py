"""Streaming jobs for per-shipment status events and overdue alerts.

Both jobs require micro-batches in arrival order. They fail on an out-of-order batch rather
than emit events that cannot be retracted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.functions.dates import timestamp_ntz_literal
from waybill.functions.statuses import PENDING, canonical_status
from waybill.history.versions import status_changes
from waybill.operators.keyed import latest, prune_by_keys
from waybill.operators.timelines import Timelines
from waybill.sources.lake import Transaction, Lake
from waybill.sources.scratch import materialize
from waybill.streaming.clock import advance_event_time
from waybill.streaming.instalments import LakeWriter
from waybill.tables import ARRIVAL_SCHEMA, Table

PENDING_TIMEOUT = timedelta(hours=168)

_REQUIRED_COLUMNS = (*ARRIVAL_SCHEMA, "shipment_id", "status")
_REPORT_SCHEMA = {"arrival_no": "bigint", "shipment_id": "string"}
STATUS_EVENTS = Table(
    "feeds.status_events",
    {
        **_REPORT_SCHEMA,
        "changed_at": "timestamp_ntz",
        "from_status": "string",
        "to_status": "string",
    },
)
LAST_STATUSES = Table(
    "streams.last_statuses",
    {"shipment_id": "string", "to_status": "string"},
    key="shipment_id",
    bucketed=True,
    sort_by="shipment_id",
)
OVERDUE_ALERTS = Table(
    "feeds.overdue_alerts",
    {**_REPORT_SCHEMA, "pending_at": "timestamp_ntz", "due_at": "timestamp_ntz"},
)
OPEN_DEADLINES = Table(
    "streams.open_deadlines", {**ARRIVAL_SCHEMA, "shipment_id": "string"}
)


def status_event_writer(reports_df: DataFrame, lake: Lake) -> LakeWriter:
    """Build a writer that appends each shipment's first report and canonical status changes to ``STATUS_EVENTS``."""
    return LakeWriter(
        reports_df.select(*_REQUIRED_COLUMNS),
        lake,
        "status_events",
        _emit_status_events,
    )


def _emit_status_events(txn: Transaction, reports_df: DataFrame) -> None:
    advance_event_time(txn, "status_events", reports_df)
    changes_df = (
        status_changes(reports_df).rows().withColumnRenamed("landed_at", "changed_at")
    )
    # Only a shipment's first report in the micro-batch needs the stored status, so this join is one-to-one.
    state_df = prune_by_keys(
        txn.read(LAST_STATUSES), reports_df, key="shipment_id"
    ).toDF("shipment_id", "from_status")
    first_reports_df = txn.colocate(
        LAST_STATUSES, changes_df.where("from_status IS NULL").drop("from_status")
    )
    first_changes_df = first_reports_df.join(state_df, "shipment_id", "left").where(
        "NOT from_status <=> to_status"
    )
    events_df = txn.append(
        STATUS_EVENTS,
        changes_df.where("from_status IS NOT NULL").unionByName(first_changes_df),
    )
    txn.upsert(
        LAST_STATUSES,
        latest(events_df, "shipment_id", order=("changed_at", "arrival_no")),
    )


def overdue_writer(reports_df: DataFrame, lake: Lake) -> LakeWriter:
    """Build a writer that appends to ``OVERDUE_ALERTS`` when a pending shipment has no new report for a week."""
    return LakeWriter(
        reports_df.select(*_REQUIRED_COLUMNS), lake, "overdue", _emit_overdue_alerts
    )


def _emit_overdue_alerts(txn: Transaction, reports_df: DataFrame) -> None:
    incoming_df = reports_df.select(
        *OPEN_DEADLINES.columns, (canonical_status() == PENDING).alias("is_pending")
    )
    combined_df = (
        txn.read(OPEN_DEADLINES)
        .withColumn("is_pending", F.lit(True))
        .unionByName(incoming_df)
    )
    watermark, unresolved_df = run_concurrently(
        txn.spark,
        lambda: advance_event_time(txn, "overdue", reports_df),
        lambda: _find_unresolved_pending(combined_df),
    )
    is_due = F.col("due_at") < timestamp_ntz_literal(watermark or datetime.min)
    run_concurrently(
        txn.spark,
        lambda: txn.append(
            OVERDUE_ALERTS,
            unresolved_df.where(is_due).withColumnRenamed("landed_at", "pending_at"),
        ),
        lambda: txn.replace(OPEN_DEADLINES, unresolved_df.where(~is_due)),
    )


def _find_unresolved_pending(reports_df: DataFrame) -> DataFrame:
    """Return pending reports with no follow-up report by their deadline, based on the data seen so far."""
    with_next_df = (
        Timelines.of(reports_df, "shipment_id")
        .with_next("next_at", F.col("landed_at"))
        .rows()
    )
    pending_df = with_next_df.where("is_pending").withColumn(
        "due_at", F.col("landed_at") + PENDING_TIMEOUT
    )
    return materialize(
        pending_df.where("next_at IS NULL OR next_at > due_at"), "unanswered"
    )
