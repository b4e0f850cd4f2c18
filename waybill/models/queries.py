"""Predefined queries that run the models on a feed directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.models.adjustment import adjusted_transit
from waybill.models.forecast import forecast_volume
from waybill.models.outcomes import predict_failure, predict_transit
from waybill.models.segments import assign_segments, warehouse_features
from waybill.plans.gold import build_gold_shipments
from waybill.sources.feed import Feed

TRAINING_CUTOFF = date(2026, 5, 15)
FORECAST_START = date(2026, 6, 1)


def adjusted_carrier_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's transit time, controlling for the warehouses it serves."""
    feed = Feed(spark, data_dir)
    return adjusted_transit(build_gold_shipments(feed.shipments(), feed.carriers()))


def transit_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transit days for shipments outside the training set."""
    feed = Feed(spark, data_dir)
    return predict_transit(
        build_gold_shipments(feed.shipments(), feed.carriers(), feed.warehouses()),
        TRAINING_CUTOFF,
    )


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure risk for shipments outside the training set, including pending ones."""
    feed = Feed(spark, data_dir)
    gold = build_gold_shipments(
        feed.shipments(), feed.carriers(), feed.warehouses(), without=["delivery_date"]
    )
    return predict_failure(gold, TRAINING_CUTOFF)


def region_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily shipment counts per region for the first two weeks of June."""
    feed = Feed(spark, data_dir)
    gold = build_gold_shipments(
        feed.shipments(), warehouses=feed.warehouses(), without=["delivery_date"]
    )
    return forecast_volume(gold, FORECAST_START)


def warehouse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the known warehouses into four segments."""
    feed = Feed(spark, data_dir)
    return assign_segments(
        warehouse_features(build_gold_shipments(feed.shipments()), feed.warehouses())
    )
