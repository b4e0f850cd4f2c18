"""Streaming aggregations: KPIs per region and data quality defect counts per time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.functions.measures import KPIS, PARTIAL_AGGREGATES, kpi_aggregates
from waybill.operators.keyed import prune_by_keys, get_new_or_updated_rows
from waybill.operators.totals import update_tallies
from waybill.plans.bronze import current_shipments, current_warehouses
from waybill.plans.gold import filter_has_ship_date
from waybill.plans.silver import clean_shipments
from waybill.quality.defects import with_value_defects
from waybill.sources.lake import Transaction, Lake
from waybill.sources.scratch import materialize
from waybill.streaming.instalments import LakeWriter
from waybill.tables import RAW_WAREHOUSES, ARRIVAL_SCHEMA, SILVER_SHIPMENTS, Table

_COUNTED_COLUMNS = (
    "shipment_id",
    "warehouse_id",
    "ship_date",
    "delivery_date",
    "status",
    "weight",
)
COUNTED_SHIPMENTS = Table(
    "streams.counted_shipments",
    {column: SILVER_SHIPMENTS.types[column] for column in _COUNTED_COLUMNS}
    | ARRIVAL_SCHEMA,
    key="shipment_id",
    bucketed=True,
    sort_by="shipment_id",
)
WAREHOUSE_TALLIES = Table(
    "streams.warehouse_tallies", {"warehouse_id": "string", **PARTIAL_AGGREGATES}
)
REGION_KPIS = Table("summaries.region_kpis", {"region": "string", **KPIS})

_DEFECT_COUNTS = {
    "n_rows": "true",
    "n_keyless": "shipment_id IS NULL",
    "n_bad_dates": "bad_ship_date OR bad_delivery_date",
    "n_unknown_status": "unknown_status",
    "n_bad_weights": "bad_weight",
}
DEFECT_WINDOWS = Table(
    "summaries.defect_windows",
    {"window_start": "timestamp_ntz", **dict.fromkeys(_DEFECT_COUNTS, "bigint")},
    key="window_start",
)


def region_kpi_writer(reports: DataFrame, lake: Lake) -> LakeWriter:
    """Build a writer that incrementally updates ``REGION_KPIS``.

    Reports may arrive out of order. Regions come from the lake's raw warehouse table.
    """
    return LakeWriter(
        reports.select(COUNTED_SHIPMENTS.columns),
        lake,
        "region_kpis",
        _update_region_kpis,
    )


def _update_region_kpis(txn: Transaction, reports: DataFrame) -> None:
    existing = prune_by_keys(txn.read(COUNTED_SHIPMENTS), reports, key="shipment_id")
    incoming = txn.colocate(COUNTED_SHIPMENTS, current_shipments(reports))
    updates = materialize(
        clean_shipments(get_new_or_updated_rows(incoming, existing, key="shipment_id")),
        "counted-updates",
    )
    added = COUNTED_SHIPMENTS.conform(updates)
    retracted = updates.select("superseded.*")
    # Aggregate per warehouse so that a late-arriving warehouse's earlier shipments roll up to its region.
    updated_totals = update_tallies(
        txn.read(WAREHOUSE_TALLIES),
        filter_has_ship_date(added),
        filter_has_ship_date(retracted),
        ["warehouse_id"],
    )
    warehouse_totals, _ = run_concurrently(
        txn.spark,
        lambda: txn.replace(WAREHOUSE_TALLIES, updated_totals),
        lambda: txn.upsert(COUNTED_SHIPMENTS, added),
    )
    totals_with_region = warehouse_totals.join(
        current_warehouses(txn.read(RAW_WAREHOUSES)), "warehouse_id", "left"
    )
    txn.replace(
        REGION_KPIS, totals_with_region.groupBy("region").agg(*kpi_aggregates())
    )


def defect_window_writer(reports: DataFrame, lake: Lake) -> LakeWriter:
    """Build a writer that upserts sliding-window defect counts into ``DEFECT_WINDOWS``.

    Windows span 48 hours of ``landed_at`` and start every midnight. The state is only one small row
    per day, so no watermark is set and late rows are never dropped.
    """
    count_exprs = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in _DEFECT_COUNTS.items()
    )
    windowed_counts = (
        with_value_defects(reports)
        .groupBy(F.window("landed_at", "48 hours", "24 hours"))
        .agg(*count_exprs)
    )
    updates = DEFECT_WINDOWS.conform(
        windowed_counts.withColumn("window_start", F.col("window.start"))
    )
    return LakeWriter(
        updates, lake, "defect_windows", _upsert_defect_windows, state_partitions=2
    )


def _upsert_defect_windows(txn: Transaction, updates: DataFrame) -> None:
    txn.upsert(DEFECT_WINDOWS, updates)
