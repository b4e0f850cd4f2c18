"""Bronze layer: deduplicate raw reports to one uncleaned row per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import timestamp_ntz_literal
from waybill.operators.keyed import earliest_per_key, latest
from waybill.tables import ARRIVAL_ORDER


def current_shipments(
    reports: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest report for each shipment, including any null values."""
    return latest(reports, "shipment_id", order=order)


def current_carriers(
    reports: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest name for each carrier account."""
    return latest(reports, "carrier_id", order=order).select(
        "carrier_id", "carrier_name"
    )


def current_warehouses(
    reports: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each warehouse's first reported region, even if null, as its region is immutable."""
    return earliest_per_key(reports, "warehouse_id", order=order).select(
        "warehouse_id", "region"
    )


def landed_before(reports: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the raw rows that landed before ``cutoff``, or all rows if it is None."""
    return (
        reports
        if cutoff is None
        else reports.where(F.col("landed_at") < timestamp_ntz_literal(cutoff))
    )


def landed_since(reports: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the raw rows that landed at or after ``cutoff``."""
    return reports.where(F.col("landed_at") >= timestamp_ntz_literal(cutoff))


def with_load_timestamp(df: DataFrame, load_timestamp: datetime) -> DataFrame:
    """Add the load timestamp as copied_at."""
    return df.withColumn("copied_at", timestamp_ntz_literal(load_timestamp))


def with_shipment_counts(carriers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add n_shipments to carrier accounts, aggregating first so the join has one row per account."""
    counts = shipments.groupBy("carrier_id").agg(F.count("*").alias("n_shipments"))
    return carriers.join(counts, "carrier_id", "left").fillna({"n_shipments": 0})
