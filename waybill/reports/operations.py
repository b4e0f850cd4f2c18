"""Reports on volume, backlog and orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.dates import explode_date_range
from waybill.functions.statuses import DELIVERED, FAILED, PENDING, is_failed, is_pending
from waybill.plans.gold import filter_has_ship_date


def rolling_volume(
    gold: DataFrame, warehouses: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute zero-filled daily shipment counts and weight per known warehouse, with a rolling seven-day count."""
    lookback_start = first_day - timedelta(days=6)
    warehouse_ids = warehouses.select("warehouse_id").dropna().distinct()
    date_spine = warehouse_ids.withColumn(
        "ship_date", explode_date_range(lookback_start, last_day)
    )
    daily_totals = (
        gold.where(F.col("ship_date").between(lookback_start, last_day))
        .groupBy("warehouse_id", "ship_date")
        .agg(F.count("*").alias("n_shipments"), F.sum("weight").alias("weight_kg"))
    )
    filled_totals = date_spine.join(
        daily_totals, ["warehouse_id", "ship_date"], "left"
    ).fillna(0)
    rolling_window = (
        Window.partitionBy("warehouse_id").orderBy("ship_date").rowsBetween(-6, 0)
    )
    return filled_totals.withColumn(
        "shipments_7d", F.sum("n_shipments").over(rolling_window)
    ).where(F.col("ship_date") >= first_day)


def backlog_by_age(gold: DataFrame, today: date) -> DataFrame:
    """Aggregate pending shipments by region and age band (days since the ship date)."""
    age = F.datediff(F.lit(today), "ship_date")
    age_band = (
        F.when(age.isNull(), "unknown")
        .when(age < 0, "future")
        .when(age <= 2, "0-2")
        .when(age <= 7, "3-7")
        .when(age <= 30, "8-30")
        .otherwise("31+")
    )
    return (
        gold.where(is_pending())
        .groupBy("region", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("n_shipments"),
            F.sum("weight").alias("weight_kg"),
            F.min("ship_date").alias("oldest_ship_date"),
        )
    )


def daily_in_transit(gold: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count in-transit shipments per region and day, omitting days with none.

    A pending shipment with no delivery date stays in transit indefinitely. Each shipment produces one +1
    and one -1 event regardless of transit time, and only the running totals are exploded into days.
    """
    end_exclusive = F.lit(last_day + timedelta(days=1))
    intervals = (
        filter_has_ship_date(gold)
        .where(F.col("delivery_date").isNotNull() | is_pending())
        .select(
            "region",
            F.greatest("ship_date", F.lit(first_day)).alias("departs"),
            F.least("delivery_date", end_exclusive).alias("arrives"),
        )
        .where("departs < arrives")
    )
    events = intervals.selectExpr(
        "region", "stack(2, departs, 1, arrives, -1) AS (day, change)"
    )
    region_window = Window.partitionBy("region").orderBy("day")
    running_totals = (
        events.groupBy("region", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "n_in_transit": F.sum("change").over(region_window),
                "next_day": F.lead("day").over(region_window),
            }
        )
    )
    transit_date = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias(
        "transit_date"
    )
    return running_totals.where(F.col("n_in_transit") > 0).select(
        "region", transit_date, "n_in_transit"
    )


def orders(gold: DataFrame) -> DataFrame:
    """Aggregate shipments by order. An order is failed if any shipment failed, and delivered only if all were."""
    order_status = (
        F.when(F.bool_or(is_failed()), FAILED)
        .when(F.bool_or(is_pending()), PENDING)
        .otherwise(DELIVERED)
    )
    return (
        gold.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_shipments"),
            F.count_distinct("warehouse_id").alias("n_warehouses"),
            F.min("ship_date").alias("first_ship_date"),
            F.max("delivery_date").alias("last_delivery_date"),
            F.sum("weight").alias("weight_kg"),
            order_status.alias("order_status"),
        )
    )
