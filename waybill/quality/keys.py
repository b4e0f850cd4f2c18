"""Primary key, referential integrity and dimension drift checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import ascii_lower_sql, ascii_upper
from waybill.operators.constraints import primary_key_violations
from waybill.operators.lookup import lookup
from waybill.plans.bronze import current_carriers, current_warehouses
from waybill.sources.scratch import materialize
from waybill.tables import ARRIVAL_ORDER, LINE_ORDER

_MEMBER_KEYS = ["dimension", "member_id"]


def find_primary_key_violations(
    shipments: DataFrame, carriers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return null and duplicate ids that would violate a primary key if the raw tables were loaded as is."""
    violations = {
        "raw_shipments": primary_key_violations(shipments, "shipment_id"),
        "raw_carriers": primary_key_violations(carriers, "carrier_id"),
        "raw_warehouses": primary_key_violations(warehouses, "warehouse_id"),
    }
    labeled_violations = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in violations.items()
    )
    return reduce(DataFrame.unionByName, labeled_violations)


def find_orphan_keys(
    shipments: DataFrame, carriers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return carrier and warehouse ids referenced by current shipments but missing from the dimensions."""
    dimension_keys = (
        _union_dimension_members(carriers, warehouses).select(*_MEMBER_KEYS).distinct()
    )
    return (
        _count_shipments_per_member(shipments)
        .join(dimension_keys, _MEMBER_KEYS, "left_anti")
        .select(
            F.concat("dimension", F.lit("_id")).alias("column_name"),
            F.col("member_id").alias("orphan_value"),
            "n_shipments",
            "first_shipment_id",
        )
    )


def suggest_id_corrections(
    shipments: DataFrame, carriers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return orphan ids that match exactly one dimension id, ignoring surrounding spaces and ASCII case."""
    normalized_id = F.expr(ascii_lower_sql("trim(member_id)"))
    grouped_members = _union_dimension_members(carriers, warehouses).groupBy(
        "dimension", normalized_id.alias("form")
    )
    candidates = grouped_members.agg(
        F.min("member_id").alias("listed_id"), F.max("member_id").alias("last_id")
    )
    return (
        _count_shipments_per_member(shipments)
        .withColumn("form", normalized_id)
        .join(candidates.where("listed_id = last_id"), ["dimension", "form"])
        .where("member_id <> listed_id")
        .select(
            "dimension",
            F.col("member_id").alias("reported_id"),
            "listed_id",
            "n_shipments",
        )
    )


def find_near_duplicate_ids(gold: DataFrame) -> DataFrame:
    """Return shipments whose id differs from another only in surrounding spaces or ASCII case.

    ``is_latest`` marks the row that deduplicating on the normalized id would keep; the others inflate counts.
    """
    normalized = gold.select(
        "shipment_id",
        ascii_upper(F.trim("shipment_id")).alias("plain_id"),
        "status",
        *ARRIVAL_ORDER,
    )
    id_variants = materialize(normalized.where("plain_id <> ''"), "id-spellings")
    # At most one id per group is already normalized, so the few that are not identify every duplicate group.
    candidate_ids = materialize(
        id_variants.where("shipment_id <> plain_id").select("plain_id").distinct(),
        "doubtful-ids",
    )
    candidates = lookup(
        id_variants, candidate_ids, "plain_id", spread_by="shipment_id", how="left_semi"
    )
    arrival_key = F.struct(*ARRIVAL_ORDER)
    groups = candidates.groupBy("plain_id").agg(
        F.count("*").alias("n_spellings"), F.max(arrival_key).alias("latest")
    )
    duplicate_groups = materialize(groups.where("n_spellings > 1"), "twin-groups")
    return lookup(
        id_variants, duplicate_groups, "plain_id", spread_by="shipment_id", how="inner"
    ).select(
        "shipment_id",
        "plain_id",
        "status",
        "n_spellings",
        (arrival_key == F.col("latest")).alias("is_latest"),
    )


def drift(
    shipments: DataFrame,
    carriers: DataFrame,
    warehouses: DataFrame,
    incoming_carriers: DataFrame,
    incoming_warehouses: DataFrame,
) -> DataFrame:
    """Compare incoming carriers and warehouses with the current dimensions and count the affected shipments.

    Scheduled runs drop incoming rows for existing ids, so a changed name or region is only visible here.
    """
    stored = _union_dimension_members(carriers, warehouses).selectExpr(
        *_MEMBER_KEYS, "value AS stored_value", "true AS is_stored"
    )
    incoming = _union_dimension_members(
        current_carriers(incoming_carriers, LINE_ORDER),
        current_warehouses(incoming_warehouses, LINE_ORDER),
    )
    incoming = incoming.selectExpr(
        *_MEMBER_KEYS, "value AS offered_value", "true AS is_offered"
    )
    drift_type = (
        F.when(F.col("is_stored").isNull(), "new")
        .when(F.col("is_offered").isNull(), "missing")
        .when(~F.col("stored_value").eqNullSafe(F.col("offered_value")), "changed")
    )
    changes = (
        stored.join(incoming, _MEMBER_KEYS, "full")
        .withColumn("drift", drift_type)
        .where("drift IS NOT NULL")
    )
    return changes.join(
        _count_shipments_per_member(shipments), _MEMBER_KEYS, "left"
    ).select(
        *_MEMBER_KEYS,
        "drift",
        "stored_value",
        "offered_value",
        F.zeroifnull("n_shipments").alias("n_shipments"),
    )


def _union_dimension_members(carriers: DataFrame, warehouses: DataFrame) -> DataFrame:
    members = carriers.selectExpr("'carrier'", "carrier_id", "carrier_name").union(
        warehouses.selectExpr("'warehouse'", "warehouse_id", "region")
    )
    return members.toDF(*_MEMBER_KEYS, "value")


def _count_shipments_per_member(shipments: DataFrame) -> DataFrame:
    """Count shipments per carrier id and per warehouse id in one pass, so downstream join keys are unique."""
    foreign_keys = shipments.selectExpr(
        "shipment_id",
        "stack(2, 'carrier', carrier_id, 'warehouse', warehouse_id) AS (dimension, member_id)",
    )
    return (
        foreign_keys.where("member_id IS NOT NULL")
        .groupBy(*_MEMBER_KEYS)
        .agg(
            F.count("*").alias("n_shipments"),
            F.min("shipment_id").alias("first_shipment_id"),
        )
    )
