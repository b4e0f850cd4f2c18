"""The seven shipment KPIs.

They are computed in two steps: additive partial aggregates, then ratios. Partial aggregates can be
stored, rolled up and retracted, which the cube, the as-of report and the streaming job all rely on.
Each group has one row per weight scale, so that every partial aggregate is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import transit_days
from waybill.functions.statuses import is_delivered, is_failed, is_pending
from waybill.functions.weights import scaled_weight, total_weight, weight_scale

ADDITIVE_MEASURES = {
    "n_shipments": "bigint",
    "n_timed": "bigint",
    "transit_days": "bigint",
    "n_weighed": "bigint",
    "scaled_kg": "decimal(38,6)",
    "n_pending": "bigint",
    "n_delivered": "bigint",
    "n_failed": "bigint",
}
PARTIAL_AGGREGATES = {"weight_scale": "int", **ADDITIVE_MEASURES}

KPIS = {
    "total_shipments": "bigint",
    "avg_days_in_transit": "double",
    "total_weight_kg": "double",
    "pending_shipments": "bigint",
    "delivered_shipments": "bigint",
    "failed_shipments": "bigint",
    "success_rate": "double",
}


def ratio_to_tenth(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers, rounding half up to one decimal place. Division by zero returns null.

    Integer division rounds ties exactly, whereas a double can fall just below the midpoint.
    """
    dividend = numerator.cast("decimal(30,0)")
    divisor = F.nullifzero(denominator)
    return F.call_function("div", dividend * 20 + divisor, divisor * 2) / 10


def compute_partial_aggregates(
    shipments: DataFrame,
    *keys: str | Column,
    sign: Column | None = None,
    weight_places: int = 6,
) -> DataFrame:
    """Compute ``PARTIAL_AGGREGATES`` for cleaned shipments, grouped by ``keys``. Rows with ``sign`` -1 are retracted."""
    measure_exprs = {
        "n_shipments": F.lit(1),
        "n_timed": transit_days().isNotNull().cast("int"),
        "transit_days": transit_days(),
        "n_weighed": F.col("weight").isNotNull().cast("int"),
        "scaled_kg": scaled_weight(weight_places),
        "n_pending": is_pending().cast("int"),
        "n_delivered": is_delivered().cast("int"),
        "n_failed": is_failed().cast("int"),
    }
    if sign is not None:
        measure_exprs = {
            name: F.when(sign < 0, -expr).otherwise(expr)
            for name, expr in measure_exprs.items()
        }
    grouped = shipments.withColumn("weight_scale", weight_scale()).groupBy(
        *keys, "weight_scale"
    )
    return grouped.agg(
        *(total(expr).alias(name) for name, expr in measure_exprs.items())
    )


def total(column: str | Column) -> Column:
    """Sum ``column``, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(column))


def mean_transit() -> Column:
    """Compute mean transit days from partial aggregates, to one decimal place, for shipments with both dates."""
    return ratio_to_tenth(total("transit_days"), total("n_timed"))


def kpi_aggregates() -> list[Column]:
    """Return expressions that combine partial aggregates into ``KPIS``. The success rate excludes pending shipments."""
    delivered = total("n_delivered")
    failed = total("n_failed")
    return [
        total("n_shipments").alias("total_shipments"),
        mean_transit().alias("avg_days_in_transit"),
        F.when(total("n_weighed") > 0, total_weight(1)).alias("total_weight_kg"),
        total("n_pending").alias("pending_shipments"),
        delivered.alias("delivered_shipments"),
        failed.alias("failed_shipments"),
        ratio_to_tenth(delivered * 100, delivered + failed).alias("success_rate"),
    ]
