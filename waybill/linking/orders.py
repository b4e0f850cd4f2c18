"""Group orders that are linked by rebooked shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.components import label_components
from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize


def order_groups(reports: DataFrame) -> DataFrame:
    """Label each order with the minimum id and size of its connected component, linking orders by shared shipments.

    To keep the graph small, the orders of a rebooked shipment are linked only to its minimum order id
    rather than pairwise, and the many orders that were never rebooked get no edges.
    """
    valid_bookings = reports.select("shipment_id", "order_id").where(
        "shipment_id <> '' AND order_id <> ''"
    )
    bookings = materialize(valid_bookings.distinct(), "bookings")
    order_id_ranges = bookings.groupBy("shipment_id").agg(
        F.min("order_id").alias("anchor"), F.max("order_id").alias("last")
    )
    rebooked = materialize(
        order_id_ranges.where("anchor <> last").drop("last"), "rebooked"
    )
    rebooked_orders = lookup(
        bookings, rebooked, "shipment_id", spread_by="order_id", how="inner"
    )
    edges = (
        rebooked_orders.where("order_id <> anchor")
        .select("anchor", "order_id")
        .distinct()
    )
    components = label_components(
        bookings.select("order_id").distinct(), "order_id", edges
    )
    return components.selectExpr("order_id", "least AS group_id", "size AS n_orders")
