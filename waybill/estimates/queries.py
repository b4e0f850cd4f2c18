"""Predefined approximate queries over a feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.estimates import distinct, shares
from waybill.plans.bronze import current_shipments
from waybill.plans.gold import build_gold_shipments
from waybill.sources.feed import Feed
from waybill.sources.lake import Lake


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders per region, by month and overall."""
    feed = Feed(spark, data_dir)
    return distinct.estimate_distinct_orders(
        build_gold_shipments(
            feed.shipments(), warehouses=feed.warehouses(), without=["delivery_date"]
        )
    )


def approx_active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shipments reported over trailing 1, 7 and 28-day windows, using stored daily sketches."""
    daily_sketches = distinct.update_daily_sketches(
        Lake.in_scratch(spark), Feed(spark, data_dir).shipments()
    )
    return distinct.estimate_active_shipments(daily_sketches)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 shipment weights per carrier."""
    feed = Feed(spark, data_dir)
    return shares.weight_quantiles(
        build_gold_shipments(
            feed.shipments(), feed.carriers(), without=["ship_date", "delivery_date"]
        )
    )


def approx_busy_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lanes that carry at least 0.2 percent of all shipments."""
    return shares.busy_lanes(current_shipments(Feed(spark, data_dir).shipments()))


def sampled_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate status counts from a 10% sample of shipments."""
    return shares.estimate_status_counts(Feed(spark, data_dir).shipments())
