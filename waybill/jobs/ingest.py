"""Ingest data into the append-only raw layer."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.functions.dates import timestamp_ntz_literal
from waybill.operators.ordering import with_running_total
from waybill.sources.feed import FILE_NAMES, IncomingBatch, Feed
from waybill.sources.lake import Transaction, Lake, Snapshot
from waybill.tables import (
    LAYER_TABLES,
    RAW,
    RAW_CARRIERS,
    RAW_SHIPMENTS,
    RAW_WAREHOUSES,
    Table,
)

_RENUMBERING_BLOCKS = 1 << 14


class StampConflictError(ValueError):
    """Raised when a different batch has already been ingested with the same load timestamp."""


def attach_raw(lake: Lake, feed: Feed, tables: tuple[Table, ...] = RAW) -> None:
    """Initialize the lake's raw layer from existing raw tables without copying them."""
    with lake.publishing() as txn:
        txn.create(LAYER_TABLES)
        for table in tables:
            txn.attach(table, feed.path(table))


def copy_raw(lake: Lake, dfs_by_table: dict[Table, DataFrame]) -> None:
    """Append rows that already have ingestion metadata to the raw tables."""
    with lake.publishing() as txn:
        txn.create(LAYER_TABLES)
        run_concurrently(
            lake.spark,
            *(partial(txn.append, table, df) for table, df in dfs_by_table.items()),
        )


def land_delivery(lake: Lake, delivery: IncomingBatch, stamp: datetime) -> None:
    """Append all shipment rows, plus the carrier and warehouse rows whose ID is not yet in raw.

    A batch checksum is stored for each load timestamp. This makes retries idempotent, and a
    different batch that reuses a timestamp is rejected rather than silently dropped.
    """
    with lake.publishing() as txn:
        if has_landed(txn, delivery, stamp):
            return
        txn.create(LAYER_TABLES)
        dfs_by_table = {
            RAW_SHIPMENTS: delivery.shipments,
            RAW_CARRIERS: filter_new_rows(
                delivery.carriers, txn.read(RAW_CARRIERS), "carrier_id"
            ),
            RAW_WAREHOUSES: filter_new_rows(
                delivery.warehouses, txn.read(RAW_WAREHOUSES), "warehouse_id"
            ),
        }
        append_tasks = (
            partial(receive, txn, table, df, stamp)
            for table, df in dfs_by_table.items()
        )
        txn.marks[_delivery_marker_key(stamp)], *_ = run_concurrently(
            lake.spark, partial(_delivery_checksum, delivery), *append_tasks
        )


def has_landed(snapshot: Snapshot, delivery: IncomingBatch, stamp: datetime) -> bool:
    """Return whether this batch was ingested at ``stamp``. Raise ``StampConflictError`` if a different one was."""
    stored_checksum = snapshot.marks.get(_delivery_marker_key(stamp))
    if stored_checksum is not None and stored_checksum != _delivery_checksum(delivery):
        raise StampConflictError(f"a different delivery has already landed at {stamp}")
    return stored_checksum is not None


def _delivery_marker_key(stamp: datetime) -> str:
    return f"delivery.{stamp.isoformat()}"


def _delivery_checksum(delivery: IncomingBatch) -> str:
    """Compute an order-independent checksum from the batch's row count and the sum of its row hashes."""
    dfs = (delivery.shipments, delivery.carriers, delivery.warehouses)
    hash_dfs = (
        df.select(F.xxhash64(F.to_json(F.struct(*sorted(df.columns)))).alias("hash"))
        for df in dfs
    )
    row_count, hash_sum = (
        reduce(DataFrame.union, hash_dfs)
        .agg(F.count("*"), F.sum(F.col("hash").cast("decimal(28)")))
        .first()
    )
    return f"{row_count}/{hash_sum}"


def filter_new_rows(lines: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Null keys never match, so they always count as new."""
    return lines.join(existing_df.select(key).distinct(), key, "left_anti")


def receive(txn: Transaction, table: Table, lines: DataFrame, stamp: datetime) -> None:
    """Append ``lines`` to a raw table, assigning the next arrival numbers in ``line_no`` order."""
    (min_line_no, max_line_no), max_arrival_no = run_concurrently(
        txn.spark,
        lines.agg(F.min("line_no"), F.max("line_no")).first,
        partial(txn.greatest, table, "arrival_no"),
    )
    if min_line_no is None:
        return
    block_id = F.call_function(
        "div",
        F.col("line_no"),
        F.lit((max_line_no - min_line_no) // _RENUMBERING_BLOCKS + 1),
    )
    numbered_df = with_running_total(
        lines, "place", F.lit(1), order="line_no", block=block_id
    )
    metadata_cols = {
        "arrival_no": F.col("place") + (max_arrival_no or 0),
        "landed_at": timestamp_ntz_literal(stamp),
    }
    txn.append(table, numbered_df.withColumns(metadata_cols))


def ingest_report(
    before: Snapshot, after: Snapshot, delivery: IncomingBatch
) -> DataFrame:
    """Report incoming and appended row counts per raw table, with the totals before and after ingestion."""

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    def build_table_report(table: Table, key: str, incoming_df: DataFrame) -> DataFrame:
        totals_df = after.read(table).agg(
            F.count("*").alias("rows_after"), F.count_distinct(key).alias("ids_after")
        )
        return totals_df.select(
            F.lit(FILE_NAMES[table]).alias("table_name"),
            count_rows(before.read(table)).alias("rows_before"),
            count_rows(incoming_df).alias("rows_offered"),
            count_rows(after.read_appended(table, before.version)).alias(
                "rows_appended"
            ),
            "rows_after",
            "ids_after",
        )

    report_dfs = [
        build_table_report(RAW_SHIPMENTS, "shipment_id", delivery.shipments),
        build_table_report(RAW_CARRIERS, "carrier_id", delivery.carriers),
        build_table_report(RAW_WAREHOUSES, "warehouse_id", delivery.warehouses),
    ]
    return reduce(DataFrame.unionByName, report_dfs)
