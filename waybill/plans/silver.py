"""Silver layer: parse and clean bronze rows. Invalid values become null; their rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.carriers import canonical_carrier
from waybill.functions.dates import repair_delivery_date, safe_date
from waybill.functions.statuses import canonical_status
from waybill.functions.weights import valid_weight
from waybill.operators.lookup import lookup


def with_parsed_dates(shipments: DataFrame) -> DataFrame:
    """Parse the two date strings into shipped_on and delivered_on, without repairing them.

    A single-row generator is used because Spark would inline a plain projection into every
    downstream date filter and parse each string several times.
    """
    dates = F.struct(
        safe_date("ship_date").alias("shipped_on"),
        safe_date("delivery_date").alias("delivered_on"),
    )
    return shipments.select("*", F.inline(F.array(dates)))


def clean_shipments(shipments: DataFrame) -> DataFrame:
    """Clean both dates, the status and the weight; ``repaired`` flags an imputed delivery date."""
    shipped_on = F.col("shipped_on")
    delivered_on = F.col("delivered_on")
    cleaned_cols = {
        "ship_date": shipped_on,
        "delivery_date": repair_delivery_date(shipped_on, delivered_on),
        "status": canonical_status(),
        "weight": valid_weight(),
        "repaired": (delivered_on < shipped_on).eqNullSafe(True),
    }
    return (
        with_parsed_dates(shipments)
        .withColumns(cleaned_cols)
        .drop("shipped_on", "delivered_on")
    )


def canonicalize_carriers(carriers: DataFrame) -> DataFrame:
    """Replace each carrier account's name with its canonical form."""
    return carriers.withColumn("carrier_name", canonical_carrier("carrier_name"))


def distinct_carrier_names(carriers: DataFrame) -> DataFrame:
    """Return the distinct canonical carrier names. Silver identifies carriers only by these names."""
    return (
        canonicalize_carriers(carriers.where(F.col("carrier_name").isNotNull()))
        .select("carrier_name")
        .distinct()
    )


def with_carrier_name(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the canonical name of each shipment's carrier account; null for an unknown account.

    Names are canonicalized before the join, so the rules run per account rather than per shipment.
    """
    return lookup(
        shipments,
        canonicalize_carriers(carriers),
        "carrier_id",
        spread_by="shipment_id",
    )


def build_silver_shipments(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Build silver shipments from bronze shipments and carriers."""
    return with_carrier_name(clean_shipments(shipments), carriers)
