"""Query entry points that run the streaming jobs end to end.

Each query replays a feed's raw tables as landing files, restarts its job from the checkpoint
after every batch of files, and returns the output that the job wrote to a new lake.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.ingest import attach_raw
from waybill.sources.feed import Feed
from waybill.sources.lake import Lake
from waybill.sources.replay import replay
from waybill.sources.scratch import new_scratch_path
from waybill.streaming import events, landing, monitors, waiting
from waybill.streaming.instalments import LakeWriter, read_landing_stream
from waybill.streaming.refresh import refresh_writer
from waybill.tables import (
    GOLD_SHIPMENTS,
    RAW_CARRIERS,
    RAW_SHIPMENTS,
    RAW_WAREHOUSES,
    Table,
)


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table, refreshed incrementally from shipment landing files."""
    return _replay_into_lake(
        Feed(spark, data_dir), refresh_writer, RAW_CARRIERS, RAW_WAREHOUSES
    ).browse(GOLD_SHIPMENTS)


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of stored and rejected rows after deduplication."""
    return landing.landed_per_day(
        _replay_into_lake(Feed(spark, data_dir), landing.landing_writer).snapshot()
    )


def stream_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally updated KPIs for each region."""
    return _replay_into_lake(
        Feed(spark, data_dir), monitors.region_kpi_writer, RAW_WAREHOUSES
    ).read(monitors.REGION_KPIS)


def stream_defect_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's defect counts over sliding two-day windows."""
    return _replay_into_lake(Feed(spark, data_dir), monitors.defect_window_writer).read(
        monitors.DEFECT_WINDOWS
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event for each change in a shipment's canonical status."""
    return _replay_into_lake(Feed(spark, data_dir), events.status_event_writer).read(
        events.STATUS_EVENTS
    )


def stream_overdue_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each pending report with no follow-up report within seven days."""
    return _replay_into_lake(Feed(spark, data_dir), events.overdue_writer).read(
        events.OVERDUE_ALERTS
    )


def stream_await_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that landed before their carrier, and how each was resolved."""
    feed = Feed(spark, data_dir)
    lake = Lake.in_scratch(spark)
    shipments_dir = new_scratch_path(spark, "landing")
    carriers_dir = new_scratch_path(spark, "landing")
    for _ in replay({shipments_dir: feed.shipments(), carriers_dir: feed.carriers()}):
        streams = read_landing_stream(
            spark, RAW_SHIPMENTS, shipments_dir
        ), read_landing_stream(spark, RAW_CARRIERS, carriers_dir)
        waiting.build_late_carrier_writer(
            *streams, lake, max_carrier_lag=timedelta(0)
        ).drain()
    waiting.flush_held_reports(lake)
    return lake.read(waiting.RELEASED_REPORTS).drop("landed_at")


def _replay_into_lake(
    feed: Feed,
    writer_factory: Callable[[DataFrame, Lake], LakeWriter],
    *dimensions: Table,
) -> Lake:
    lake = Lake.in_scratch(feed.spark)
    landing_dir = new_scratch_path(feed.spark, "landing")
    attach_raw(lake, feed, dimensions)
    for _ in replay({landing_dir: feed.shipments()}):
        writer_factory(
            read_landing_stream(feed.spark, RAW_SHIPMENTS, landing_dir), lake
        ).drain()
    return lake
