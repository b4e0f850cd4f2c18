"""Query entry points that run the history reports on a feed directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.history import hindsight, versions
from waybill.plans.gold import build_gold_shipments
from waybill.sources.feed import Feed
from waybill.sources.lake import Lake


def shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history table: every shipment version with its validity interval."""
    history_df = versions.shipment_versions(Feed(spark, data_dir).shipments())
    return Lake.in_scratch(spark).store(versions.SHIPMENT_HISTORY, history_df)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and the average time spent in the previous status."""
    return versions.transition_counts(Feed(spark, data_dir).shipments())


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's raw row count, broken down by outcome."""
    return versions.reconcile_batches(Feed(spark, data_dir).shipments())


def kpis_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs as of each month end in the first half of 2026."""
    month_starts = [date(2026, month, 1) for month in range(2, 8)]
    return hindsight.compute_kpis_as_of(Feed(spark, data_dir).shipments(), month_starts)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay between shipping and a shipment's first raw record, per ship date."""
    return hindsight.reporting_delays(Feed(spark, data_dir).shipments())


def delivery_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of each carrier's initial delivery estimates."""
    feed = Feed(spark, data_dir)
    return hindsight.estimate_accuracy(
        feed.shipments(), build_gold_shipments(feed.shipments(), feed.carriers())
    )
