"""Predefined record linkage queries over a feed directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.linking import names, orders
from waybill.plans.bronze import current_carriers, current_shipments
from waybill.sources.feed import Feed


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders linked by rebooked shipments so they can be reconciled together."""
    return orders.order_groups(Feed(spark, data_dir).shipments())


def carrier_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical carrier for each misspelt name that matches no naming rule, with its shipment count."""
    return names.suggest_canonical_names(_current_names(Feed(spark, data_dir)))


def carrier_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster landed and incoming carrier names to find aliases of the same carrier."""
    feed = Feed(spark, data_dir)
    spellings = feed.carriers().unionByName(
        feed.incoming_carriers(), allowMissingColumns=True
    )
    return names.cluster_aliases(spellings, _current_names(feed))


def _current_names(feed: Feed) -> DataFrame:
    return names.shipments_per_name(
        current_carriers(feed.carriers()), current_shipments(feed.shipments())
    )
