"""Gold layer: build the denormalised reporting table from silver rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import timestamp_ntz_literal, transit_days
from waybill.functions.statuses import is_delivered
from waybill.operators.lookup import lookup
from waybill.plans.bronze import current_carriers, current_shipments, current_warehouses
from waybill.plans.silver import clean_shipments, with_carrier_name

# The high-water mark of an empty gold table.
EPOCH = datetime(1970, 1, 1)


def with_region(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add the region of each shipment's warehouse; null for an unknown warehouse."""
    return lookup(
        shipments,
        warehouses.select("warehouse_id", "region"),
        "warehouse_id",
        spread_by="shipment_id",
    )


def get_high_water_mark(gold: DataFrame) -> datetime:
    """Return the latest load timestamp in gold, or ``EPOCH`` if there is none."""
    return gold.agg(F.max("copied_at")).first()[0] or EPOCH


def filter_above_high_water_mark(
    silver: DataFrame, high_water_mark: datetime
) -> DataFrame:
    """Return silver rows not yet loaded into gold. The predicate is pushed down to Parquet and database scans."""
    return silver.where(F.col("copied_at") > timestamp_ntz_literal(high_water_mark))


def build_gold_shipments(
    shipments: DataFrame,
    carriers: DataFrame | None = None,
    warehouses: DataFrame | None = None,
    *,
    without: Sequence[str] = (),
) -> DataFrame:
    """Build gold rows directly from raw tables, with one shuffle and without persisting any layer.

    carrier_name and region are added only if their table is given. Spark prunes unused columns
    automatically, except for the two dates: list one in ``without`` to avoid reading it. These rows
    have no load timestamp, so copied_at is the landed_at of the shipment's latest report.
    """
    current = current_shipments(shipments).withColumns(
        dict.fromkeys(without, F.lit(None).cast("string"))
    )
    gold = (
        clean_shipments(current)
        .drop(*without)
        .withColumn("copied_at", F.col("landed_at"))
    )
    if carriers is not None:
        gold = with_carrier_name(gold, current_carriers(carriers))
    if warehouses is not None:
        gold = with_region(gold, current_warehouses(warehouses))
    return gold


def filter_has_ship_date(gold: DataFrame) -> DataFrame:
    """Keep rows with a ship date, matching the dashboard's default date range."""
    return gold.where(F.col("ship_date").isNotNull())


def filter_has_transit_days(gold: DataFrame) -> DataFrame:
    """Keep rows with both ship and delivery dates, regardless of status, and add transit_days."""
    return (
        filter_has_ship_date(gold)
        .where(F.col("delivery_date").isNotNull())
        .withColumn("transit_days", transit_days())
    )


def filter_delivered(gold: DataFrame) -> DataFrame:
    """Keep delivered rows with both ship and delivery dates, and add transit_days."""
    return filter_has_transit_days(gold.where(is_delivered()))
