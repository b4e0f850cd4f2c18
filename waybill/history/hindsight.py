"""Point-in-time analysis: historical KPIs, delivery estimate accuracy and late-arriving shipments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.dates import safe_date
from waybill.functions.measures import kpi_aggregates, compute_partial_aggregates
from waybill.functions.statuses import is_pending
from waybill.operators.keyed import earliest_per_key, latest
from waybill.plans.gold import filter_has_ship_date, filter_delivered
from waybill.plans.silver import clean_shipments
from waybill.tables import ARRIVAL_ORDER


def compute_kpis_as_of(raw_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Compute the KPIs as the dashboard would have shown them at the start of each of ``as_of_dates``.

    Raw is scanned once, regardless of the number of dates. A record is valid from the first as-of
    date after it landed until a later record for the same shipment supersedes it. Records are
    pre-aggregated per validity interval, and only the aggregates are exploded to one row per date.
    """
    as_of_dates = sorted(set(as_of_dates))
    landed_date = F.to_date("landed_at")
    valid_from = F.coalesce(
        *(F.when(landed_date < as_of, as_of) for as_of in as_of_dates)
    )
    versions_df = latest(
        raw_df.withColumn("counts_from", valid_from), "shipment_id", "counts_from"
    )
    # After deduplication a shipment has at most one row per as-of date, so window partitions are small.
    valid_to = F.lead("counts_from").over(
        Window.partitionBy("shipment_id").orderBy("counts_from")
    )
    intervals_df = filter_has_ship_date(
        clean_shipments(versions_df.withColumn("replaced_on", valid_to))
    )
    aggregates_df = (
        compute_partial_aggregates(intervals_df, "counts_from", "replaced_on")
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .where("as_of >= counts_from AND (replaced_on IS NULL OR as_of < replaced_on)")
    )
    dates_df = raw_df.sparkSession.tvf.explode(F.lit(as_of_dates)).toDF("as_of")
    return (
        dates_df.join(aggregates_df, "as_of", "left")
        .groupBy("as_of")
        .agg(*kpi_aggregates())
    )


def estimate_accuracy(raw_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Compare actual delivery dates with the first valid estimate reported while pending, per carrier."""
    valid_df = clean_shipments(raw_df).where(
        is_pending() & F.col("delivery_date").isNotNull() & ~F.col("repaired")
    )
    estimates_df = earliest_per_key(valid_df, "shipment_id").select(
        "shipment_id", F.col("delivery_date").alias("estimate")
    )
    days_late = F.datediff("delivery_date", "estimate")
    return (
        filter_delivered(gold_df.where("NOT repaired"))
        .join(estimates_df, "shipment_id")
        .groupBy("carrier_name")
        .agg(
            F.count("*").alias("n_shipments"),
            F.avg((days_late <= 0).cast("int")).alias("on_time_share"),
            F.avg(days_late).alias("avg_days_late"),
            F.avg(F.abs(days_late)).alias("avg_days_off"),
        )
    )


def reporting_delays(raw_df: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the delay in days between shipping and a shipment's first raw record, per ship date."""
    shipments_df = (
        raw_df.where("shipment_id IS NOT NULL")
        .groupBy("shipment_id")
        .agg(
            F.min("landed_at").alias("first_seen"),
            F.max_by("ship_date", F.struct(*ARRIVAL_ORDER)).alias("text"),
        )
    )
    # Pre-aggregate so each date string is parsed once per first-seen date, not once per shipment.
    cohorts_df = shipments_df.groupBy(
        "text", F.to_date("first_seen").alias("seen_on")
    ).agg(F.count("*").alias("n"))
    delay_days = F.datediff("seen_on", "ship_date")
    cohort_size = F.col("n")
    return (
        filter_has_ship_date(
            cohorts_df.withColumn("ship_date", F.explode(F.array(safe_date("text"))))
        )
        .groupBy("ship_date")
        .agg(
            F.sum(cohort_size).alias("n_shipments"),
            F.sum(F.when(delay_days > late_after_days, cohort_size).otherwise(0)).alias(
                "n_late"
            ),
            (F.sum(delay_days * cohort_size) / F.sum(cohort_size)).alias(
                "avg_delay_days"
            ),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
