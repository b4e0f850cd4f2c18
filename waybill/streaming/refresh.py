"""Incrementally refresh bronze, silver and gold from shipment landing files, rewriting only changed data."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from waybill.concurrency import run_concurrently
from waybill.jobs import loads
from waybill.jobs.backfill import find_affected_shipments
from waybill.jobs.catalog import publishing_layers
from waybill.sources.lake import Transaction, Lake
from waybill.streaming.instalments import LakeWriter
from waybill.tables import (
    BRONZE_CARRIERS,
    BRONZE_SHIPMENTS,
    BRONZE_WAREHOUSES,
    LAYER_TABLES,
    RAW_CARRIERS,
    RAW_WAREHOUSES,
)

_DIMENSIONS_LOADED_BOOKMARK = "refresh.dimensions_loaded"


def refresh_writer(reports: DataFrame, lake: Lake) -> LakeWriter:
    """Build a writer that upserts shipment reports, in any order, into bronze, silver and gold.

    Carriers and warehouses come from the lake's raw tables. Dimension changes are applied immediately,
    since there may be no new shipment file to trigger a micro-batch, and again before every micro-batch.
    """
    with publishing_layers(lake) as txn:
        txn.create(LAYER_TABLES)
        _refresh_dimensions(txn)
    return LakeWriter(reports, lake, "refresh", _load_micro_batch)


def _load_micro_batch(txn: Transaction, reports: DataFrame) -> None:
    _refresh_dimensions(txn)
    load_ts = _next_load_timestamp(txn)
    loads.propagate_to_gold(
        txn, loads.load_bronze_shipments(txn, reports, load_ts), load_ts
    )


def _refresh_dimensions(txn: Transaction) -> None:
    loaded_version = txn.marks.get(_DIMENSIONS_LOADED_BOOKMARK, 0)
    if not (
        txn.was_written(RAW_CARRIERS, loaded_version)
        or txn.was_written(RAW_WAREHOUSES, loaded_version)
    ):
        return
    load_ts = _next_load_timestamp(txn)

    def load_carriers() -> None:
        loads.load_bronze_carriers(txn, txn.read(RAW_CARRIERS))
        loads.load_silver_carriers(txn, txn.read(BRONZE_CARRIERS), load_ts)

    def load_warehouses() -> None:
        loads.load_bronze_warehouses(txn, txn.read(RAW_WAREHOUSES))
        loads.load_silver_warehouses(txn, txn.read(BRONZE_WAREHOUSES), load_ts)

    run_concurrently(txn.spark, load_carriers, load_warehouses)
    if txn.was_written(BRONZE_SHIPMENTS):
        loads.propagate_to_gold(txn, find_affected_shipments(txn), load_ts)
    txn.marks[_DIMENSIONS_LOADED_BOOKMARK] = txn.version


def _next_load_timestamp(txn: Transaction) -> datetime:
    """Return the current UTC time, or the last load timestamp plus one microsecond if that is later."""
    now = datetime.now(UTC).replace(tzinfo=None)
    last_load_ts = loads.get_last_stamp(txn)
    return (
        now
        if last_load_ts is None
        else max(now, last_load_ts + timedelta(microseconds=1))
    )
