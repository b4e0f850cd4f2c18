"""Predefined data quality queries over a feed directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.bronze import current_carriers, current_shipments, current_warehouses
from waybill.plans.gold import build_gold_shipments
from waybill.quality import defects, drills, keys, rules
from waybill.quality.profile import profile_text_columns
from waybill.sources.feed import FILE_NAMES, Feed
from waybill.sources.lake import Lake
from waybill.tables import RAW


def sql_safe_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the SQL function ``safe_date`` parses each date string in the feed."""
    return rules.audit_date_parsing(Feed(spark, data_dir).shipments())


def sql_canonical_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the SQL function ``canonical_carrier`` maps each landed or incoming carrier name."""
    feed = Feed(spark, data_dir)
    return rules.audit_carrier_names(
        feed.carriers().unionByName(feed.incoming_carriers(), allowMissingColumns=True)
    )


def status_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the canonical status that each raw status value maps to."""
    return rules.audit_status_mapping(Feed(spark, data_dir).shipments())


def carrier_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the carriers and shipments resolved by each naming rule."""
    feed = Feed(spark, data_dir)
    return rules.audit_naming_rules(
        current_shipments(feed.shipments()), current_carriers(feed.carriers())
    )


def repair_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repaired dates and undelivered shipments bias each carrier's reported transit time."""
    feed = Feed(spark, data_dir)
    return rules.measure_transit_bias(
        build_gold_shipments(feed.shipments(), feed.carriers())
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate ids in the raw tables."""
    feed = Feed(spark, data_dir)
    return keys.find_primary_key_violations(
        feed.shipments(), feed.carriers(), feed.warehouses()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier and warehouse ids referenced by current shipments but missing from the dimensions."""
    feed = Feed(spark, data_dir)
    return keys.find_orphan_keys(
        current_shipments(feed.shipments()), feed.carriers(), feed.warehouses()
    )


def orphan_id_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan carrier and warehouse ids that differ from a dimension id only in case or surrounding spaces."""
    feed = Feed(spark, data_dir)
    return keys.suggest_id_corrections(
        current_shipments(feed.shipments()), feed.carriers(), feed.warehouses()
    )


def shipment_id_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments that are duplicated in gold because their id arrived in several variants."""
    return keys.find_near_duplicate_ids(
        build_gold_shipments(
            Feed(spark, data_dir).shipments(), without=["ship_date", "delivery_date"]
        )
    )


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carriers and warehouses that are new, changed or missing in the incoming batch."""
    feed = Feed(spark, data_dir)
    return keys.drift(
        current_shipments(feed.shipments()),
        current_carriers(feed.carriers()),
        current_warehouses(feed.warehouses()),
        feed.incoming_carriers(),
        feed.incoming_warehouses(),
    )


def defect_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the defects of current shipments to the quarantine table and return them."""
    quarantine_rows = defects.build_quarantine_rows(
        _flag_current_shipments(Feed(spark, data_dir))
    )
    return (
        Lake.in_scratch(spark)
        .store(defects.QUARANTINE, quarantine_rows)
        .select("shipment_id", "defect", "arrival_no")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments that trigger each cleaning rule, per warehouse."""
    return defects.defects_by_warehouse(_flag_current_shipments(Feed(spark, data_dir)))


def defect_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which the source's defect rate spiked, by defect type."""
    return defects.detect_defect_spikes(Feed(spark, data_dir).shipments())


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject each defect into incoming shipments at a known rate, to test cleaning and monitoring."""
    return drills.corrupt_shipments(Feed(spark, data_dir).incoming_shipments())


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights that pass cleaning but are outliers for their warehouse, such as grams entered as kilograms."""
    gold = build_gold_shipments(
        Feed(spark, data_dir).shipments(), without=["ship_date", "delivery_date"]
    )
    return defects.detect_weight_outliers(gold)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the raw tables."""
    feed = Feed(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (profile_text_columns(feed.read(table), FILE_NAMES[table]) for table in RAW),
    )


def _flag_current_shipments(feed: Feed) -> DataFrame:
    return defects.with_defects(
        current_shipments(feed.shipments()), feed.carriers(), feed.warehouses()
    )
