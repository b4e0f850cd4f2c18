"""Approximate distinct counts from HyperLogLog sketches, which can be merged without rescanning the source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.lookup import lookup
from waybill.plans.gold import filter_has_ship_date
from waybill.sources.lake import Lake
from waybill.tables import Table

# 2^14 registers: a standard error of 0.8%, in at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14

DAILY_SKETCHES = Table(
    "summaries.daily_sketches",
    {
        "landed_date": "date",
        "n_rows": "bigint",
        "last_arrival_no": "bigint",
        "shipments": "binary",
    },
)


def _build_sketch(column: str) -> Column:
    # Hash the ids first: HLL sketches ignore empty strings, which are valid ids here.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )


def _estimate_distinct(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches, True))


def estimate_distinct_orders(gold: DataFrame) -> DataFrame:
    """Count shipments and estimate distinct orders per region and month. A null month marks the region total."""
    monthly_sketches = (
        filter_has_ship_date(gold)
        .groupBy("region", F.trunc("ship_date", "month").alias("ship_month"))
        .agg(
            F.count("*").alias("n_shipments"), _build_sketch("order_id").alias("orders")
        )
    )
    return monthly_sketches.groupingSets(
        [["region", "ship_month"], ["region"]], "region", "ship_month"
    ).agg(
        F.sum("n_shipments").alias("n_shipments"),
        _estimate_distinct("orders").alias("approx_orders"),
    )


def update_daily_sketches(lake: Lake, reports: DataFrame) -> DataFrame:
    """Merge reports into ``DAILY_SKETCHES`` and return the updated table.

    Each day stores its highest arrival number as a high-water mark, and only reports above it are
    merged. The update is idempotent, so the same reports or the whole raw table can be replayed.
    """
    with lake.publishing() as txn:
        existing_sketches = txn.read(DAILY_SKETCHES)
        valid_reports = reports.where("shipment_id IS NOT NULL").withColumn(
            "landed_date", F.to_date("landed_at")
        )
        new_sketches = (
            lookup(
                valid_reports,
                existing_sketches.select("landed_date", "last_arrival_no"),
                "landed_date",
                spread_by="arrival_no",
            )
            .where("last_arrival_no IS NULL OR arrival_no > last_arrival_no")
            .groupBy("landed_date")
            .agg(F.count("*"), F.max("arrival_no"), _build_sketch("shipment_id"))
        )
        agg_exprs = (
            F.sum("n_rows"),
            F.max("last_arrival_no"),
            F.hll_union_agg("shipments"),
        )
        merged_sketches = (
            existing_sketches.union(new_sketches).groupBy("landed_date").agg(*agg_exprs)
        )
        return txn.replace(
            DAILY_SKETCHES, merged_sketches.toDF(*DAILY_SKETCHES.columns)
        )


def estimate_active_shipments(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct shipments over trailing calendar-day windows ending on each day that has reports."""
    exploded_sketches = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    estimates = (
        _estimate_distinct(F.when(F.col("age") < days, F.col("shipments"))).alias(
            f"shipments_{days}d"
        )
        for days in window_days
    )
    return (
        exploded_sketches.groupBy(F.date_add("landed_date", "age").alias("landed_date"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("n_rows"))).alias("n_rows"),
            *estimates,
        )
        .where("n_rows IS NOT NULL")
    )
