"""Backfill carrier and warehouse dimension changes into the shipments that reference them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.jobs import loads
from waybill.jobs.catalog import publishing_layers
from waybill.jobs.changes import gold_changes
from waybill.jobs.ingest import receive
from waybill.operators.keyed import get_changed_keys
from waybill.operators.lookup import lookup
from waybill.plans.bronze import current_warehouses
from waybill.plans.silver import canonicalize_carriers
from waybill.sources.lake import Transaction, Lake
from waybill.sources.scratch import materialize
from waybill.tables import (
    BRONZE_CARRIERS,
    BRONZE_SHIPMENTS,
    GOLD_SHIPMENTS,
    LINE_ORDER,
    RAW_CARRIERS,
    RAW_WAREHOUSES,
    SILVER_WAREHOUSES,
)


def backfill_dimensions(
    lake: Lake, carriers_df: DataFrame, warehouses_df: DataFrame, stamp: datetime
) -> DataFrame:
    """Upsert all incoming carrier and warehouse rows and return the resulting changes to gold.

    The scheduled run skips rows with existing IDs. This job renames existing carriers and fills null
    regions of existing warehouses. Only affected shipments are rewritten with a new load timestamp.
    """
    with publishing_layers(lake) as txn:
        run_concurrently(
            lake.spark,
            lambda: _upsert_carriers(txn, carriers_df, stamp),
            lambda: _upsert_warehouses(txn, warehouses_df, stamp),
        )
        rewritten_df = loads.propagate_to_gold(txn, find_affected_shipments(txn), stamp)
        return gold_changes(txn.published.read(GOLD_SHIPMENTS), rewritten_df)


def find_affected_shipments(txn: Transaction) -> DataFrame:
    """Return the bronze shipments whose carrier name or region differs between ``txn`` and the committed snapshot."""
    snapshots = (txn.published, txn)
    carrier_dfs = (
        canonicalize_carriers(snapshot.read(BRONZE_CARRIERS)) for snapshot in snapshots
    )
    warehouse_dfs = (snapshot.read(SILVER_WAREHOUSES) for snapshot in snapshots)
    name_changes_df = get_changed_keys(
        *carrier_dfs, key="carrier_id", column="carrier_name"
    ).withColumn("renamed", F.lit(True))
    region_changes_df = get_changed_keys(
        *warehouse_dfs, key="warehouse_id", column="region"
    ).withColumn("located", F.lit(True))
    name_changes_df, region_changes_df = run_concurrently(
        txn.spark,
        lambda: materialize(name_changes_df, "renamed-carriers"),
        lambda: materialize(region_changes_df, "new-regions"),
    )
    shipments_df = lookup(
        txn.read(BRONZE_SHIPMENTS),
        name_changes_df,
        "carrier_id",
        spread_by="shipment_id",
    )
    shipments_df = lookup(
        shipments_df, region_changes_df, "warehouse_id", spread_by="shipment_id"
    )
    return shipments_df.where("renamed OR located").drop("renamed", "located")


def _upsert_carriers(txn: Transaction, incoming_df: DataFrame, stamp: datetime) -> None:
    # Append to raw as well, otherwise the next run would restore the old names.
    receive(txn, RAW_CARRIERS, incoming_df, stamp)
    loads.load_bronze_carriers(txn, incoming_df, LINE_ORDER)
    loads.load_silver_carriers(txn, txn.read(BRONZE_CARRIERS), stamp)


def _upsert_warehouses(
    txn: Transaction, incoming_df: DataFrame, stamp: datetime
) -> None:
    receive(txn, RAW_WAREHOUSES, incoming_df, stamp)
    loads.load_bronze_warehouses(txn, incoming_df, LINE_ORDER)
    loads.load_silver_warehouses(
        txn, current_warehouses(incoming_df, LINE_ORDER), stamp
    )
