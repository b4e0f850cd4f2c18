"""Load steps for the bronze, silver and gold tables. Each writes to a transaction that the calling job commits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.operators import keyed
from waybill.operators.constraints import (
    enforce,
    key_violations,
    primary_key_violations,
)
from waybill.operators.sizes import largest_source_bytes
from waybill.plans.bronze import (
    current_carriers,
    current_shipments,
    current_warehouses,
    with_load_timestamp,
)
from waybill.plans.gold import (
    filter_above_high_water_mark,
    get_high_water_mark,
    with_region,
)
from waybill.plans.silver import distinct_carrier_names, build_silver_shipments
from waybill.session import use_small_splits, tuned
from waybill.sources.lake import Transaction, Snapshot
from waybill.tables import (
    ARRIVAL_ORDER,
    BRONZE_CARRIERS,
    BRONZE_SHIPMENTS,
    BRONZE_WAREHOUSES,
    GOLD_SHIPMENTS,
    REJECTED_CARRIERS,
    REJECTED_SHIPMENTS,
    REJECTED_WAREHOUSES,
    SILVER_CARRIERS,
    SILVER_SHIPMENTS,
    SILVER_WAREHOUSES,
    Table,
)

_SILVER_STAMP_KEY = "silver_stamp"
_GOLD_STAMP_KEY = "gold_stamp"
# Key order compresses worse than arrival order. Without headroom, silver would outgrow the buckets and be reshuffled.
_RAW_SIZE_MULTIPLIER = 2


class StaleStampError(ValueError):
    """Raised when a load timestamp would not exceed gold's high-water mark, so its rows would never reach gold."""


def quarantine_null_keys(
    txn: Transaction, reject_table: Table, raw_df: DataFrame, key: str
) -> None:
    """Append distinct null-key records to the reject table, skipping those already quarantined."""
    null_key_df = reject_table.empty(txn.spark).unionByName(
        raw_df.where(F.col(key).isNull()), allowMissingColumns=True
    )
    txn.append(reject_table, null_key_df.distinct().subtract(txn.read(reject_table)))


def load_bronze_carriers(
    txn: Transaction, raw_df: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> None:
    """Upsert carrier accounts, overwriting the names of existing ones."""
    merged_df = keyed.upsert(
        txn.read(BRONZE_CARRIERS), current_carriers(raw_df, order_by), key="carrier_id"
    )
    run_concurrently(
        txn.spark,
        lambda: txn.replace(BRONZE_CARRIERS, merged_df),
        lambda: quarantine_null_keys(txn, REJECTED_CARRIERS, raw_df, "carrier_id"),
    )


def load_bronze_warehouses(
    txn: Transaction, raw_df: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> None:
    """Insert the first record of each new warehouse. Existing warehouses are never updated."""
    merged_df = keyed.insert_new(
        txn.read(BRONZE_WAREHOUSES),
        current_warehouses(raw_df, order_by),
        key="warehouse_id",
    )
    run_concurrently(
        txn.spark,
        lambda: txn.replace(BRONZE_WAREHOUSES, merged_df),
        lambda: quarantine_null_keys(txn, REJECTED_WAREHOUSES, raw_df, "warehouse_id"),
    )


def load_bronze_shipments(
    txn: Transaction, raw_df: DataFrame, stamp: datetime
) -> DataFrame:
    """Upsert and return the new or updated shipments in ``raw_df``. Other shipments keep their load timestamps."""
    incoming_df = txn.colocate(BRONZE_SHIPMENTS, current_shipments(raw_df))
    existing_df = txn.read(BRONZE_SHIPMENTS).select("shipment_id", *ARRIVAL_ORDER)
    updates_df = keyed.get_new_or_updated_rows(
        incoming_df,
        keyed.prune_by_keys(existing_df, raw_df, key="shipment_id"),
        key="shipment_id",
    )
    with use_small_splits(raw_df.sparkSession):
        upserted_df, _ = run_concurrently(
            txn.spark,
            lambda: txn.upsert(
                BRONZE_SHIPMENTS, with_load_timestamp(updates_df, stamp)
            ),
            lambda: quarantine_null_keys(
                txn, REJECTED_SHIPMENTS, raw_df, "shipment_id"
            ),
        )
    return upserted_df


def reload_bronze_shipments(
    txn: Transaction, raw_df: DataFrame, stamp: datetime
) -> None:
    """Merge ``raw_df`` and update all load timestamps. Bronze is shuffled only if it outgrows its buckets."""
    load_fn = (
        _merge_bronze_shipments
        if txn.was_written(BRONZE_SHIPMENTS)
        else _initial_load_bronze_shipments
    )
    run_concurrently(
        txn.spark,
        lambda: load_fn(txn, raw_df, stamp),
        lambda: quarantine_null_keys(txn, REJECTED_SHIPMENTS, raw_df, "shipment_id"),
    )


def load_silver_carriers(
    txn: Transaction, carriers_df: DataFrame, stamp: datetime
) -> None:
    """Insert new canonical carrier names. Existing names keep their original load timestamp."""
    names_df = with_load_timestamp(distinct_carrier_names(carriers_df), stamp)
    txn.replace(
        SILVER_CARRIERS,
        keyed.insert_new(txn.read(SILVER_CARRIERS), names_df, key="carrier_name"),
    )


def load_silver_warehouses(
    txn: Transaction, warehouses_df: DataFrame, stamp: datetime
) -> None:
    """Insert new warehouses and fill null regions. Existing regions and load timestamps are never overwritten."""
    existing_df = txn.read(SILVER_WAREHOUSES)
    incoming_df = with_load_timestamp(warehouses_df, stamp)
    txn.replace(
        SILVER_WAREHOUSES,
        keyed.fill_nulls(existing_df, incoming_df, key="warehouse_id", column="region"),
    )


def reload_silver_shipments(txn: Transaction, stamp: datetime) -> None:
    """Rebuild silver with a new load timestamp. Bronze never drops keys, so overwriting is equivalent to merging."""
    _record_silver_stamp(txn, stamp)
    silver_df = build_silver_shipments(
        txn.read(BRONZE_SHIPMENTS), txn.read(BRONZE_CARRIERS)
    )
    txn.replace(SILVER_SHIPMENTS, with_load_timestamp(silver_df, stamp))


def load_gold(txn: Transaction) -> DataFrame:
    """Upsert the silver shipments loaded after gold's high-water mark and return them as gold rows."""
    return txn.upsert(
        GOLD_SHIPMENTS, _prepare_gold_rows(txn, _read_silver_above_watermark(txn))
    )


def reload_gold(txn: Transaction) -> None:
    """Upsert into gold by rewriting it. Use after a full silver reload, when a patch would be as large as the table."""
    updates_df = GOLD_SHIPMENTS.conform(
        _prepare_gold_rows(txn, _read_silver_above_watermark(txn))
    )
    txn.replace(
        GOLD_SHIPMENTS,
        keyed.upsert(txn.read(GOLD_SHIPMENTS), updates_df, key="shipment_id"),
    )


def propagate_to_gold(
    txn: Transaction, bronze_df: DataFrame, stamp: datetime
) -> DataFrame:
    """Clean the given bronze shipments, upsert them into silver and gold, and return the gold rows written."""
    gold_was_stale = is_gold_stale(txn)
    _record_silver_stamp(txn, stamp)
    silver_df = build_silver_shipments(bronze_df, txn.read(BRONZE_CARRIERS))
    upserted_df = txn.upsert(SILVER_SHIPMENTS, with_load_timestamp(silver_df, stamp))
    # The new timestamp advances the high-water mark, so rows pending from an interrupted run must be loaded now too.
    return (
        load_gold(txn)
        if gold_was_stale
        else txn.upsert(GOLD_SHIPMENTS, _prepare_gold_rows(txn, upserted_df))
    )


def validate_key_constraints(txn: Transaction, *tables: Table) -> None:
    """Raise if a table's primary key, or the carrier foreign key of silver shipments, is violated."""
    checks = {
        table.name: primary_key_violations(txn.read(table), table.key)
        for table in tables
    }
    if SILVER_SHIPMENTS in tables:
        shipments_df = txn.read(SILVER_SHIPMENTS)
        carriers_df = txn.read(SILVER_CARRIERS)
        checks[SILVER_SHIPMENTS.name] = key_violations(
            shipments_df, "shipment_id", carriers_df, "carrier_name"
        )
    enforce(checks)


def get_last_stamp(snapshot: Snapshot) -> datetime | None:
    """Return the timestamp of the latest load into silver shipments, if any."""
    stamp = snapshot.marks.get(_SILVER_STAMP_KEY)
    return datetime.fromisoformat(stamp) if stamp else None


def require_new_stamp(snapshot: Snapshot, stamp: datetime) -> None:
    last_stamp = get_last_stamp(snapshot)
    if last_stamp is not None and stamp <= last_stamp:
        raise StaleStampError(
            f"the stamp {stamp} is not after that of the last load, {last_stamp}"
        )


def is_gold_stale(snapshot: Snapshot) -> bool:
    return snapshot.marks.get(_GOLD_STAMP_KEY) != snapshot.marks.get(_SILVER_STAMP_KEY)


def mark_gold_synced(txn: Transaction) -> None:
    txn.marks[_GOLD_STAMP_KEY] = txn.marks.get(_SILVER_STAMP_KEY)


def _initial_load_bronze_shipments(
    txn: Transaction, raw_df: DataFrame, stamp: datetime
) -> None:
    num_buckets = txn.make_room(_RAW_SIZE_MULTIPLIER * largest_source_bytes(raw_df))
    # With one partition per bucket, the deduplication shuffle also distributes the rows into buckets.
    with tuned(raw_df.sparkSession, "spark.sql.shuffle.partitions", num_buckets):
        txn.replace(
            BRONZE_SHIPMENTS, with_load_timestamp(current_shipments(raw_df), stamp)
        )


def _merge_bronze_shipments(
    txn: Transaction, raw_df: DataFrame, stamp: datetime
) -> None:
    # A task holds a bucket's existing and incoming rows at once, so size the buckets for both combined.
    txn.make_room(
        txn.size(BRONZE_SHIPMENTS) + _RAW_SIZE_MULTIPLIER * largest_source_bytes(raw_df)
    )
    existing_df = txn.read_colocated(BRONZE_SHIPMENTS).drop("copied_at")
    incoming_df = txn.colocate(BRONZE_SHIPMENTS, current_shipments(raw_df))
    txn.replace(
        BRONZE_SHIPMENTS,
        with_load_timestamp(
            current_shipments(existing_df.unionByName(incoming_df)), stamp
        ),
    )


def _record_silver_stamp(txn: Transaction, stamp: datetime) -> None:
    require_new_stamp(txn, stamp)
    txn.marks[_SILVER_STAMP_KEY] = stamp.isoformat()


def _read_silver_above_watermark(txn: Transaction) -> DataFrame:
    return filter_above_high_water_mark(
        txn.read(SILVER_SHIPMENTS), get_high_water_mark(txn.read(GOLD_SHIPMENTS))
    )


def _prepare_gold_rows(txn: Transaction, silver_df: DataFrame) -> DataFrame:
    """Add regions to the silver rows pending for gold, and mark gold as in sync with silver."""
    mark_gold_synced(txn)
    return with_region(silver_df, txn.read(SILVER_WAREHOUSES))
