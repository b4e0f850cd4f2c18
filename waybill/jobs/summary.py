"""Incrementally maintained summary table, grouped by ship date, region and status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import PARTIAL_AGGREGATES, total
from waybill.functions.weights import total_weight
from waybill.operators.totals import update_tallies
from waybill.sources.lake import Transaction, Lake, Snapshot
from waybill.tables import GOLD_SHIPMENTS, Table

_GROUP_KEY_TYPES = {"ship_date": "date", "region": "string", "status": "string"}
_WEIGHT_DECIMAL_PLACES = 15

DAILY_SUMMARY = Table(
    "summaries.daily",
    _GROUP_KEY_TYPES
    | PARTIAL_AGGREGATES
    | {"scaled_kg": f"decimal(38,{_WEIGHT_DECIMAL_PLACES})"},
)
# Each shipment's current contribution to the summary, stored so it can be subtracted when the shipment changes.
SUMMARISED_SHIPMENTS = Table(
    "summaries.daily_shipments",
    {
        "shipment_id": "string",
        **_GROUP_KEY_TYPES,
        "delivery_date": "date",
        "weight": "double",
    },
    key="shipment_id",
    bucketed=True,
)


def update_summary(lake: Lake, shipments: DataFrame) -> None:
    """Apply cleaned shipments to the summary, replacing their previous contributions. The update is idempotent."""
    with lake.publishing() as txn:
        previous = txn.read(SUMMARISED_SHIPMENTS)
        upserted = txn.upsert(SUMMARISED_SHIPMENTS, shipments)
        _apply_summary_delta(
            txn, upserted, previous.join(upserted, "shipment_id", "left_semi")
        )


def summarise_gold(lake: Lake) -> None:
    """Sync the summary with the gold table, regardless of which jobs modified gold."""
    with lake.publishing() as txn:
        previous = txn.read(SUMMARISED_SHIPMENTS)
        current = txn.replace(SUMMARISED_SHIPMENTS, txn.read(GOLD_SHIPMENTS))
        _apply_summary_delta(
            txn, _subtract_rows(current, previous), _subtract_rows(previous, current)
        )


def _subtract_rows(shipments: DataFrame, other_shipments: DataFrame) -> DataFrame:
    joined = shipments.join(
        other_shipments.select("shipment_id", F.struct("*").alias("other")),
        "shipment_id",
        "left",
    )
    return joined.where(~F.struct(*shipments.columns).eqNullSafe(F.col("other"))).drop(
        "other"
    )


def _apply_summary_delta(
    txn: Transaction, added: DataFrame, removed: DataFrame
) -> None:
    updated = update_tallies(
        txn.read(DAILY_SUMMARY),
        added,
        removed,
        list(_GROUP_KEY_TYPES),
        _WEIGHT_DECIMAL_PLACES,
    )
    txn.replace(DAILY_SUMMARY, updated)


def read_summary(snapshot: Snapshot) -> DataFrame:
    """Return each group's shipment count, count of shipments with both dates, total transit days and total weight."""
    totals = (
        total(name).alias(name) for name in ("n_shipments", "n_timed", "transit_days")
    )
    return (
        snapshot.read(DAILY_SUMMARY)
        .groupBy(*_GROUP_KEY_TYPES)
        .agg(*totals, total_weight(_WEIGHT_DECIMAL_PLACES).alias("weight_kg"))
    )
