"""Audits of the cleaning rules: how each one maps raw values and how it biases the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.carriers import CARRIER_RULES, Rules, matching_rules
from waybill.functions.registry import register_sql_functions
from waybill.functions.statuses import canonical_status, is_delivered
from waybill.plans.bronze import current_shipments, with_shipment_counts
from waybill.plans.gold import filter_has_transit_days


def audit_date_parsing(raw_shipments: DataFrame) -> DataFrame:
    """Return each distinct date string with its frequency and the result of the SQL function ``safe_date``."""
    register_sql_functions(raw_shipments.sparkSession, "safe_date")
    date_strings = raw_shipments.select(
        F.explode(F.array("ship_date", "delivery_date")).alias("date_text")
    ).dropna()
    counts = date_strings.groupBy("date_text").agg(F.count("*").alias("n_values"))
    return counts.selectExpr(
        "date_text", "safe_date(date_text) AS parsed_date", "n_values"
    )


def audit_carrier_names(carriers: DataFrame) -> DataFrame:
    """Return each distinct carrier name with the result of the SQL function ``canonical_carrier``."""
    register_sql_functions(carriers.sparkSession, "canonical_carrier")
    names = carriers.select("carrier_name").dropna().distinct()
    return names.selectExpr(
        "carrier_name", "canonical_carrier(carrier_name) AS canonical_name"
    )


def audit_status_mapping(raw_shipments: DataFrame) -> DataFrame:
    """Return each raw status value with its canonical status, raw row count and current shipment count."""
    raw_statuses = raw_shipments.selectExpr(
        "status AS raw_status", "false AS is_shipment"
    )
    current_statuses = current_shipments(raw_shipments).selectExpr(
        "status AS raw_status", "true AS is_shipment"
    )
    counts = (
        raw_statuses.union(current_statuses)
        .groupBy("raw_status")
        .agg(
            F.count_if(~F.col("is_shipment")).alias("n_rows"),
            F.count_if("is_shipment").alias("n_shipments"),
        )
    )
    return counts.select(
        "raw_status",
        canonical_status("raw_status").alias("status"),
        "n_rows",
        "n_shipments",
    )


def audit_naming_rules(
    shipments: DataFrame, carriers: DataFrame, rules: Rules = CARRIER_RULES
) -> DataFrame:
    """Count the current carriers and shipments each rule resolves, and its carrier matches shadowed by earlier rules.

    Rule 0 represents names that match no rule.
    """
    named_carriers = with_shipment_counts(
        carriers.where("carrier_name IS NOT NULL"), shipments
    )
    rule_match = F.posexplode_outer(matching_rules("carrier_name", rules)).alias(
        "place", "rule_no"
    )
    is_first_match = F.col("place") == 0
    usage = (
        named_carriers.select("n_shipments", rule_match)
        .fillna(0)
        .groupBy("rule_no")
        .agg(
            F.count_if(is_first_match).alias("carriers_won"),
            F.count_if(~is_first_match).alias("carriers_lost"),
            F.sum(F.when(is_first_match, F.col("n_shipments"))).alias("n_shipments"),
        )
    )
    labels = F.lit([None, *(label for _, label in rules)])
    all_rules = carriers.sparkSession.tvf.posexplode(labels).toDF(
        "rule_no", "canonical_name"
    )
    return all_rules.join(usage, "rule_no", "left").fillna(0)


def measure_transit_bias(gold: DataFrame) -> DataFrame:
    """Compare each carrier's reported mean transit time with the mean for delivered shipments with unrepaired dates."""
    observed_days = F.when(is_delivered() & ~F.col("repaired"), F.col("transit_days"))
    return (
        filter_has_transit_days(gold)
        .groupBy("carrier_name")
        .agg(
            F.count("*").alias("n_shipments"),
            F.count_if("repaired").alias("n_repaired"),
            F.count(observed_days).alias("n_observed"),
            F.avg("transit_days").alias("reported_days"),
            F.avg(observed_days).alias("observed_days"),
        )
    )
