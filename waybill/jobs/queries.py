"""Query entry points for the batch jobs.

Each takes a feed directory, runs its job in a new lake under the session's shared scratch
directory, and returns the job's output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import tables
from waybill.jobs import loads
from waybill.jobs.backfill import backfill_dimensions
from waybill.jobs.catalog import publish_names
from waybill.jobs.changes import DIMENSION_CHANGES, publish_changes
from waybill.jobs.compaction import compact_raw
from waybill.jobs.ingest import attach_raw, copy_raw, ingest_report, land_delivery
from waybill.jobs.rollback import roll_back
from waybill.jobs.summary import read_summary, update_summary
from waybill.periods import (
    BAD_BATCH_PERIOD,
    DELIVERY_RUN_TIME,
    HALF_YEAR_RUN_TIME,
    QUARTER_RUN_TIME,
    START_OF_JUNE,
)
from waybill.plans.bronze import (
    current_carriers,
    current_shipments,
    current_warehouses,
    landed_before,
    landed_since,
)
from waybill.plans.gold import with_region
from waybill.plans.silver import clean_shipments
from waybill.sources.database import generate_temp_table_name, session_database
from waybill.sources.feed import Feed
from waybill.sources.lake import Lake, Snapshot
from waybill.sources.scratch import materialize

log = logging.getLogger(__name__)

# The hint repartitions the counts to match the buckets. Without it, Spark would shuffle the joined layers instead.
SHIPMENT_LINEAGE_SQL = """
SELECT shipment_id, n_reports, {prefix}silver.safe_date(bronze.ship_date) AS ship_date, carriers.carrier_name,
       silver.status, gold.region, gold.copied_at
FROM {prefix}golden.obt_shipments AS gold
JOIN {prefix}silver.fact_shipments AS silver USING (shipment_id)
JOIN {prefix}bronze.fact_shipments AS bronze USING (shipment_id)
JOIN (
    SELECT /*+ REBALANCE(shipment_id) */ shipment_id, count(*) AS n_reports FROM {prefix}raw.fact_shipments GROUP BY 1
) USING (shipment_id)
LEFT JOIN (
    SELECT carrier_id, {prefix}silver.canonical_carrier(carrier_name) AS carrier_name FROM {prefix}bronze.dim_carriers
) AS carriers USING (carrier_id)
"""


def ingest_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incoming batch into a copy of the raw tables and return the ingestion report."""
    feed = Feed(spark, data_dir)
    lake = Lake.in_scratch(spark)
    copy_raw(lake, {table: feed.read(table) for table in tables.RAW})
    before, batch = lake.snapshot(), feed.delivery()
    land_delivery(lake, batch, DELIVERY_RUN_TIME)
    return ingest_report(before, lake.snapshot(), batch)


def bronze_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze carriers after loading the raw table and then the incoming batch."""
    feed = Feed(spark, data_dir)
    lake = Lake.in_scratch(spark)
    with lake.publishing() as txn:
        loads.load_bronze_carriers(txn, feed.carriers())
    with lake.publishing() as txn:
        loads.load_bronze_carriers(txn, feed.incoming_carriers(), tables.LINE_ORDER)
    return lake.read(tables.BRONZE_CARRIERS)


def bronze_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze warehouses after loading the raw table and then the incoming batch."""
    feed = Feed(spark, data_dir)
    lake = Lake.in_scratch(spark)
    with lake.publishing() as txn:
        loads.load_bronze_warehouses(txn, feed.warehouses())
    with lake.publishing() as txn:
        loads.load_bronze_warehouses(txn, feed.incoming_warehouses(), tables.LINE_ORDER)
    return lake.read(tables.BRONZE_WAREHOUSES)


def bronze_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze shipments after one load per quarter, each with the timestamp of the last load that wrote it."""
    raw_df = Feed(spark, data_dir).shipments()
    lake = Lake.in_scratch(spark)
    quarterly_batches = {
        QUARTER_RUN_TIME: landed_before(raw_df, QUARTER_RUN_TIME),
        HALF_YEAR_RUN_TIME: landed_since(raw_df, QUARTER_RUN_TIME),
    }
    for stamp, batch_df in quarterly_batches.items():
        with lake.publishing() as txn:
            loads.load_bronze_shipments(txn, batch_df, stamp)
            loads.validate_key_constraints(txn, tables.BRONZE_SHIPMENTS)
    return lake.browse(tables.BRONZE_SHIPMENTS)


def silver_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical carrier names after one load per quarter, each with the timestamp of its first load."""
    raw_df = Feed(spark, data_dir).carriers()
    lake = Lake.in_scratch(spark)
    for stamp, as_of_df in {
        QUARTER_RUN_TIME: landed_before(raw_df, QUARTER_RUN_TIME),
        HALF_YEAR_RUN_TIME: raw_df,
    }.items():
        with lake.publishing() as txn:
            loads.load_silver_carriers(txn, current_carriers(as_of_df), stamp)
    return lake.read(tables.SILVER_CARRIERS)


def silver_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver warehouses after loading the raw table and filling null regions from the incoming batch."""
    feed = Feed(spark, data_dir)
    lake = Lake.in_scratch(spark)
    with lake.publishing() as txn:
        loads.load_silver_warehouses(
            txn, current_warehouses(feed.warehouses()), HALF_YEAR_RUN_TIME
        )
    with lake.publishing() as txn:
        incoming_df = current_warehouses(feed.incoming_warehouses(), tables.LINE_ORDER)
        loads.load_silver_warehouses(txn, incoming_df, DELIVERY_RUN_TIME)
    return lake.read(tables.SILVER_WAREHOUSES)


def daily_summary_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary table after incrementally updating it with the incoming shipments."""
    feed = Feed(spark, data_dir)
    lake = Lake.in_scratch(spark)
    warehouses_df = current_warehouses(feed.warehouses())
    existing_df = current_shipments(feed.shipments())
    incoming_df = current_shipments(feed.incoming_shipments(), tables.LINE_ORDER)
    for shipments_df in (existing_df, incoming_df):
        update_summary(lake, with_region(clean_shipments(shipments_df), warehouses_df))
    return read_summary(lake.snapshot())


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw shipments landed before June and return the retained and archived row counts per month."""
    lake = Lake.in_scratch(spark)
    attach_raw(lake, Feed(spark, data_dir), (tables.RAW_SHIPMENTS,))
    return compact_raw(lake, START_OF_JUNE)


def _visible_shipments(snapshot: Snapshot, snapshot_label: str) -> DataFrame:
    layers = {
        "bronze": tables.BRONZE_SHIPMENTS,
        "silver": tables.SILVER_SHIPMENTS,
        "gold": tables.GOLD_SHIPMENTS,
    }
    stats_dfs = (
        snapshot.read(table).agg(
            F.lit(snapshot_label).alias("moment"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("n_rows"),
            F.max("copied_at").alias("latest_stamp"),
        )
        for layer, table in layers.items()
    )
    return reduce(DataFrame.unionByName, stats_dfs)
