"""Shipment change tracking: version history, status transitions and batch reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.statuses import canonical_status
from waybill.operators.timelines import Timelines
from waybill.tables import ARRIVAL_ORDER, SHIPMENT_VALUES_SCHEMA, Table

SHIPMENT_HISTORY = Table(
    "history.shipments",
    {
        "shipment_id": "string",
        "version_no": "int",
        **SHIPMENT_VALUES_SCHEMA,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)


def _values_struct() -> Column:
    return F.struct(*SHIPMENT_VALUES_SCHEMA)


def _with_previous_values(raw_df: DataFrame) -> Timelines:
    return Timelines.of(raw_df, "shipment_id").with_previous(
        "previous", _values_struct()
    )


def _is_unchanged() -> Column:
    return _values_struct().eqNullSafe(F.col("previous"))


def shipment_versions(raw_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing a shipment's consecutive records with equal raw values into one version."""
    changes = _with_previous_values(raw_df).where(~_is_unchanged())
    versions_df = (
        changes.with_number("version_no")
        .with_next("valid_to", F.col("landed_at"))
        .rows()
    )
    return SHIPMENT_HISTORY.conform(
        versions_df.withColumnRenamed("landed_at", "valid_from")
    )


def status_changes(raw_df: DataFrame) -> Timelines:
    """Return each shipment's first record and its canonical status changes, with from_status and to_status."""
    statuses_df = raw_df.select(
        "shipment_id", *ARRIVAL_ORDER, canonical_status().alias("to_status")
    )
    timelines = Timelines.of(statuses_df, "shipment_id").with_previous(
        "from_status", F.col("to_status")
    )
    return timelines.where(~F.col("from_status").eqNullSafe(F.col("to_status")))


def transition_counts(raw_df: DataFrame) -> DataFrame:
    """Count transitions per status pair and average the hours spent in the previous status."""
    transitions_df = (
        status_changes(raw_df).with_previous("entered_at", F.col("landed_at")).rows()
    )
    # Subtracting timestamp_ntz values is not affected by daylight saving time in the session time zone.
    duration_seconds = (
        (F.col("landed_at") - F.col("entered_at")).cast("decimal(18,6)").cast("double")
    )
    return (
        transitions_df.where("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("shipment_id").alias("n_shipments"),
            (F.avg(duration_seconds) / 3600).alias("avg_hours"),
        )
    )


def reconcile_batches(raw_df: DataFrame) -> DataFrame:
    """Break down each batch's row count into duplicate, null-key, new, resent and changed rows."""
    conditions = {
        "n_new": F.isnull("previous"),
        "n_resent": _is_unchanged(),
        "n_changed": F.isnotnull("previous") & ~_is_unchanged(),
    }
    by_batch = _with_previous_values(raw_df).rows().groupBy("landed_at")
    category_counts_df = by_batch.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    null_key_count = F.count_distinct(
        F.when(F.isnull("shipment_id"), F.col("arrival_no"))
    )
    totals_df = raw_df.groupBy("landed_at").agg(
        F.count("*").alias("n_rows"), null_key_count.alias("n_keyless")
    )
    count_cols = ("n_keyless", *conditions)
    duplicate_count = (F.col("n_rows") - sum(map(F.col, count_cols))).alias("n_copies")
    return (
        totals_df.join(category_counts_df, "landed_at", "left")
        .fillna(0)
        .select("landed_at", "n_rows", duplicate_count, *count_cols)
    )
