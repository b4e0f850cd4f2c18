"""Ingest an at-least-once feed into the raw layer, storing each report exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.plans.bronze import landed_since
from waybill.sources.lake import Transaction, Lake, Snapshot
from waybill.streaming.instalments import LakeWriter
from waybill.tables import REJECTED_SHIPMENTS, RAW_SHIPMENTS, Table

_ROUTES = {
    RAW_SHIPMENTS: "shipment_id IS NOT NULL",
    REJECTED_SHIPMENTS: "shipment_id IS NULL",
}


def landing_writer(reports: DataFrame, lake: Lake) -> LakeWriter:
    """Build a writer that deduplicates reports by ``arrival_no`` and appends them to ``RAW_SHIPMENTS``.

    Rows with a null ``shipment_id`` go to ``REJECTED_SHIPMENTS`` instead.
    """
    return LakeWriter(reports, lake, "landing", _land_micro_batch)


def _land_micro_batch(txn: Transaction, reports: DataFrame) -> None:
    min_batch_landed_at = reports.agg(F.min("landed_at")).first()[0]
    if min_batch_landed_at is None:
        return

    def append_new_rows(table: Table, condition: str) -> None:
        new_rows = reports.where(condition).distinct()
        # Duplicates have the same landed_at, so stored rows older than this micro-batch need not be checked.
        max_stored_landed_at = txn.greatest(table, "landed_at")
        if (
            max_stored_landed_at is not None
            and max_stored_landed_at >= min_batch_landed_at
        ):
            new_rows = new_rows.join(
                landed_since(txn.read(table), min_batch_landed_at),
                "arrival_no",
                "left_anti",
            )
        txn.append(table, new_rows)

    run_concurrently(
        txn.spark, *(partial(append_new_rows, *route) for route in _ROUTES.items())
    )


def landed_per_day(snapshot: Snapshot) -> DataFrame:
    """Count the stored and rejected rows per landing date."""
    all_reports = snapshot.read(RAW_SHIPMENTS).unionByName(
        snapshot.read(REJECTED_SHIPMENTS)
    )
    return all_reports.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.count("shipment_id").alias("n_stored"),
        F.count_if(F.col("shipment_id").isNull()).alias("n_rejected"),
    )
