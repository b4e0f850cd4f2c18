"""Reports that compare carriers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.dates import transit_days
from waybill.functions.statuses import is_delivered, is_pending
from waybill.operators.keyed import top_n_per_key
from waybill.operators.quantiles import exact_percentiles
from waybill.plans.gold import filter_delivered


def region_scorecard(gold: DataFrame) -> DataFrame:
    """Compute each carrier's volume, mean transit time, delivery success rate and speed rank per region."""
    shipments = gold.dropna(subset=["region", "carrier_name"])
    carrier_stats = shipments.groupBy("region", "carrier_name").agg(
        F.count("*").alias("n_shipments"),
        F.avg(transit_days()).alias("avg_days"),
        F.try_divide(F.count_if(is_delivered()) * 100, F.count_if(~is_pending())).alias(
            "success_rate"
        ),
    )
    region_window = Window.partitionBy("region")
    speed_rank = F.rank().over(region_window.orderBy(F.asc_nulls_last("avg_days")))
    return carrier_stats.select(
        "region",
        "carrier_name",
        "n_shipments",
        (F.col("n_shipments") / F.sum("n_shipments").over(region_window)).alias(
            "volume_share"
        ),
        "avg_days",
        "success_rate",
        F.when(F.col("avg_days").isNotNull(), speed_rank).alias("speed_rank"),
    )


def weekly_trend(
    gold: DataFrame, baseline_weeks: int = 4, slowdown_factor: Fraction = Fraction(5, 4)
) -> DataFrame:
    """Compute mean transit time per carrier and ship week, flagging weeks above ``slowdown_factor`` times the baseline.

    The baseline is the mean over the preceding ``baseline_weeks`` calendar weeks, whether or not they had deliveries.
    """
    weekly_totals = (
        filter_delivered(gold)
        .groupBy("carrier_name", F.trunc("ship_date", "week").alias("week_start"))
        .agg(F.count("*").alias("n_shipments"), F.sum("transit_days").alias("days"))
    )
    baseline_window = (
        Window.partitionBy("carrier_name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    total_days = F.col("days")
    n_shipments = F.col("n_shipments")
    baseline_total_days = F.sum(total_days).over(baseline_window)
    baseline_count = F.sum(n_shipments).over(baseline_window)
    # Compare the means by cross-multiplying, so that a week exactly at the threshold is not flagged.
    scaled_mean = (
        total_days.cast("decimal(19,0)") * baseline_count * slowdown_factor.denominator
    )
    scaled_threshold = (
        baseline_total_days.cast("decimal(19,0)")
        * n_shipments
        * slowdown_factor.numerator
    )
    return weekly_totals.select(
        "carrier_name",
        "week_start",
        "n_shipments",
        (total_days / n_shipments).alias("avg_days"),
        (baseline_total_days / baseline_count).alias("baseline_days"),
        (scaled_mean > scaled_threshold).eqNullSafe(True).alias("slowed"),
    )


def compute_transit_percentiles(gold: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum transit days per carrier."""
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100}
    carrier_percentiles = exact_percentiles(
        filter_delivered(gold), "carrier_name", "transit_days", percentiles
    )
    return carrier_percentiles.withColumnRenamed("n_rows", "n_shipments")


def slowest_deliveries(gold: DataFrame, n: int = 10) -> DataFrame:
    """Return each carrier's ``n`` slowest deliveries, breaking ties by shipment id."""
    longest_first = [F.desc("transit_days"), F.asc("shipment_id")]
    slowest = top_n_per_key(
        filter_delivered(gold), ["carrier_name"], longest_first, n, "sort_no"
    )
    return slowest.select(
        "shipment_id",
        "carrier_name",
        "ship_date",
        "delivery_date",
        "transit_days",
        "sort_no",
    )
