"""Shipment distributions by weight, lane and status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.statuses import STATUSES, canonical_status
from waybill.plans.bronze import current_shipments
from waybill.sources.scratch import materialize


def weight_quantiles(gold: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p50, p90 and p99 weights per carrier. Each is an observed value, with rank error up to 1 / ``accuracy``."""
    quantiles = {"p50_kg": 0.5, "p90_kg": 0.9, "p99_kg": 0.99}
    percentiles = F.percentile_approx("weight", list(quantiles.values()), accuracy)
    return (
        gold.where("weight IS NOT NULL")
        .groupBy("carrier_name")
        .agg(
            F.count("*").alias("n_weights"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def busy_lanes(shipments: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return the (warehouse, carrier account) pairs with at least 1 / ``share_denominator`` of current shipments.

    The counts are exact: they use map-side aggregation, where a counter per lane
    costs about as much as a frequent-items sketch would.
    """
    lanes = (
        shipments.select("warehouse_id", "carrier_id")
        .dropna()
        .groupBy("warehouse_id", "carrier_id")
    )
    counts = materialize(lanes.agg(F.count("*").alias("approx_shipments")), "lanes")
    total = counts.agg(F.sum("approx_shipments")).scalar()
    return counts.withColumn("total_shipments", total).where(
        f"approx_shipments * {share_denominator:d} >= total_shipments"
    )


def estimate_status_counts(reports: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Estimate status counts by sampling 1 / ``num_buckets`` of the shipments and scaling up.

    Sampling on the hash of the shipment id keeps all reports of each sampled shipment, is
    deterministic, and filters out all other rows before the shuffle.
    """
    sample = current_shipments(
        reports.where(F.pmod(F.xxhash64("shipment_id"), F.lit(num_buckets)) == 0)
    )
    counts = sample.agg(
        *(F.count_if(canonical_status() == status).alias(status) for status in STATUSES)
    )
    by_status = counts.unpivot([], list(STATUSES), "status", "n_sampled")
    return by_status.withColumn("approx_shipments", F.col("n_sampled") * num_buckets)
