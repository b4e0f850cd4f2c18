"""Data quality checks for values that cleaning silently nulls, repairs, fails to resolve or wrongly accepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.statuses import PENDING, UNKNOWN, canonical_status
from waybill.functions.weights import valid_weight
from waybill.operators.lookup import lookup
from waybill.operators.quantiles import lower_medians
from waybill.plans.silver import with_parsed_dates
from waybill.sources.scratch import materialize
from waybill.tables import RAW_SHIPMENTS, Table

VALUE_DEFECTS = (
    "bad_ship_date",
    "bad_delivery_date",
    "delivery_before_ship",
    "unknown_status",
    "bad_weight",
)
DEFECTS = (*VALUE_DEFECTS, "unknown_carrier", "unknown_warehouse")

QUARANTINE = Table("rejects.defects", {"defect": "string", **RAW_SHIPMENTS.types})


def with_value_defects(raw_shipments: DataFrame) -> DataFrame:
    """Add a boolean flag for each row-level defect in raw shipments. Null dates and weights are not defects."""
    return with_parsed_dates(raw_shipments).withColumns(
        {
            "bad_ship_date": F.expr("ship_date IS NOT NULL AND shipped_on IS NULL"),
            "bad_delivery_date": F.expr(
                "delivery_date IS NOT NULL AND delivered_on IS NULL"
            ),
            "delivery_before_ship": F.expr("(delivered_on < shipped_on) IS TRUE"),
            "unknown_status": canonical_status() == UNKNOWN,
            "bad_weight": F.col("weight").isNotNull() & valid_weight().isNull(),
        }
    )


def with_defects(
    shipments: DataFrame, carriers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Add one boolean flag per entry of ``DEFECTS`` to raw shipments."""
    flagged = _flag_unmatched_keys(
        with_value_defects(shipments), carriers, "carrier_id", "unknown_carrier"
    )
    return _flag_unmatched_keys(
        flagged, warehouses, "warehouse_id", "unknown_warehouse"
    )


def _flag_unmatched_keys(
    shipments: DataFrame, dimension: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    dimension_keys = (
        dimension.select(join_key).distinct().withColumn(flag_column, F.lit(False))
    )
    return lookup(shipments, dimension_keys, join_key, spread_by="shipment_id").fillna(
        {flag_column: True}
    )


def build_quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Return one row per shipment and defect, with the raw values needed to correct it upstream."""
    defect_names = F.array(*(F.when(F.col(defect), defect) for defect in DEFECTS))
    return QUARANTINE.conform(
        flagged.withColumn("defect", F.explode(defect_names)).where(
            "defect IS NOT NULL"
        )
    )


def defects_by_warehouse(flagged: DataFrame) -> DataFrame:
    """Compute defect counts and the fraction of defect-free shipments per warehouse."""
    return flagged.groupBy("warehouse_id").agg(
        F.count("*").alias("n_shipments"),
        *(F.count_if(defect).alias(defect) for defect in DEFECTS),
        (F.count_if(~F.greatest(*DEFECTS)) / F.count("*")).alias("clean_share"),
    )


def detect_defect_spikes(
    raw_shipments: DataFrame, factor: float = 2, n_stddevs: float = 5
) -> DataFrame:
    """Return the landing dates on which a value defect's rate was far above its daily median.

    A spike must exceed the expected count both by ``factor``, to ignore minor drift in large feeds,
    and by ``n_stddevs`` standard deviations, to ignore noise in small feeds. Pending and final records
    have different defect rates, so ``usual_share`` is weighted by each day's mix of the two.
    """
    daily_counts = (
        with_value_defects(raw_shipments)
        .groupBy(
            F.to_date("landed_at").alias("landed_date"),
            (canonical_status() == PENDING).alias("is_pending"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(defect).alias(defect) for defect in VALUE_DEFECTS),
        )
        .unpivot(
            ["landed_date", "is_pending", "n_rows"],
            list(VALUE_DEFECTS),
            "defect",
            "n_defective",
        )
    )
    n_rows = F.col("n_rows")
    observed = F.col("n_defective")
    expected = F.col("expected")
    return (
        daily_counts.withColumn(
            "expected",
            n_rows
            * F.median(observed / n_rows).over(
                Window.partitionBy("defect", "is_pending")
            ),
        )
        .groupBy("landed_date", "defect")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_defective", "expected"))
        )
        .where(
            (observed > factor * expected)
            & (observed > expected + n_stddevs * F.sqrt(expected + 1))
        )
        .select(
            "landed_date",
            "defect",
            "n_rows",
            "n_defective",
            (expected / n_rows).alias("usual_share"),
        )
    )


def detect_weight_outliers(gold: DataFrame, factor: int = 16) -> DataFrame:
    """Return shipments more than ``factor`` times heavier or lighter than their warehouse's exact median."""
    weights = materialize(
        gold.select("shipment_id", "warehouse_id", "weight").dropna(), "weights"
    )
    medians = materialize(
        lower_medians(weights, "warehouse_id", "weight", spread_by="shipment_id"),
        "medians",
    )
    weight, median = F.col("weight"), F.col("median")
    direction = F.when(weight > median * factor, "high").when(
        weight * factor < median, "low"
    )
    return (
        lookup(weights, medians, "warehouse_id", spread_by="shipment_id", how="inner")
        .select(
            "shipment_id",
            "warehouse_id",
            "weight",
            median.alias("median_weight"),
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
    )
