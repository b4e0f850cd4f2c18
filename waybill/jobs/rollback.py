"""Roll back batches that are found to be invalid after loading."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.functions.dates import timestamp_ntz_literal
from waybill.jobs import loads
from waybill.jobs.catalog import publishing_layers
from waybill.jobs.compaction import move_reports
from waybill.jobs.strict import unrefused_reports
from waybill.operators.constraints import ConstraintViolation
from waybill.operators.lookup import lookup
from waybill.plans.bronze import current_shipments, with_load_timestamp
from waybill.session import use_small_splits
from waybill.sources.lake import Transaction, Lake
from waybill.sources.scratch import materialize
from waybill.tables import (
    ARCHIVED_SHIPMENTS,
    BRONZE_SHIPMENTS,
    GOLD_SHIPMENTS,
    RAW_SHIPMENTS,
    SILVER_SHIPMENTS,
    Table,
)

WITHDRAWN_SHIPMENTS = Table("rejects.withdrawn_shipments", RAW_SHIPMENTS.types)
_LAYERS = (BRONZE_SHIPMENTS, SILVER_SHIPMENTS, GOLD_SHIPMENTS)


def roll_back(
    spark: SparkSession,
    root: str,
    start: datetime,
    end: datetime,
    load_timestamp: datetime,
) -> DataFrame:
    """Withdraw shipment reports that landed between ``start`` and ``end`` (inclusive) and return the gold table.

    The reports are moved from the raw and archive tables to ``WITHDRAWN_SHIPMENTS``. A shipment whose
    current row came from one of them is reloaded from its latest remaining report with
    ``load_timestamp``, or deleted from all layers if no report remains. Other shipments keep their load
    timestamps. The rollback is atomic and idempotent.

    Raises ``ConstraintViolation`` if an affected row was streamed directly into bronze, bypassing raw,
    because the lake then has neither the report to withdraw nor the history to restore from.
    """
    lake = Lake(spark, root)
    in_period = F.col("landed_at").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    with use_small_splits(spark), publishing_layers(lake) as txn:
        for table in (RAW_SHIPMENTS, ARCHIVED_SHIPMENTS):
            if not txn.read(table).where(in_period).isEmpty():
                move_reports(
                    txn, table, WITHDRAWN_SHIPMENTS, txn.read(table), in_period
                )
        bronze_in_period = txn.read(BRONZE_SHIPMENTS).where(in_period)
        affected = materialize(
            bronze_in_period.select("shipment_id", "arrival_no"), "affected"
        )
        if not affected.isEmpty():
            _require_withdrawn(affected, txn.read(WITHDRAWN_SHIPMENTS).where(in_period))
            _reload_affected_shipments(
                txn, affected.select("shipment_id"), load_timestamp
            )
    return lake.browse(GOLD_SHIPMENTS)


def _require_withdrawn(affected: DataFrame, withdrawn: DataFrame) -> None:
    if missing := affected.join(
        withdrawn.select("arrival_no").distinct(), "arrival_no", "left_anti"
    ).first():
        raise ConstraintViolation(
            f"shipment {missing.shipment_id!r} was loaded from a report that raw does not hold"
        )


def _reload_affected_shipments(
    txn: Transaction, affected: DataFrame, load_timestamp: datetime
) -> None:
    def delete_affected_rows(table: Table) -> None:
        txn.replace(table, txn.read(table).join(affected, "shipment_id", "left_anti"))

    run_concurrently(
        txn.spark, *(partial(delete_affected_rows, table) for table in _LAYERS)
    )
    remaining_reports = lookup(
        unrefused_reports(txn),
        affected,
        "shipment_id",
        spread_by="arrival_no",
        how="left_semi",
    )
    restored = with_load_timestamp(current_shipments(remaining_reports), load_timestamp)
    loads.propagate_to_gold(txn, txn.upsert(BRONZE_SHIPMENTS, restored), load_timestamp)
