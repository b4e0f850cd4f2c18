"""Predefined report queries over a feed directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.statuses import DELIVERED, FAILED
from waybill.periods import FIRST_DAY, HALF_YEAR_RUN_TIME, LAST_DAY, TODAY
from waybill.plans.bronze import with_load_timestamp
from waybill.plans.gold import filter_has_ship_date, build_gold_shipments
from waybill.plans.selection import FilterSelection
from waybill.reports import carriers, dashboard, operations
from waybill.sources.feed import Feed
from waybill.sources.lake import Lake
from waybill.sources.scratch import new_scratch_path
from waybill.tables import GOLD_SHIPMENTS


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a dashboard view of deliveries shipped from February to April and return its three aggregate panels."""
    selection = FilterSelection(
        status=DELIVERED, first_day=date(2026, 2, 1), last_day=date(2026, 4, 30)
    )
    lake = _build_gold_lake(Feed(spark, data_dir))
    view = dashboard.dashboard(lake, selection, TODAY).save(
        new_scratch_path(spark, "dashboard")
    )
    overall = view.measures.selectExpr(
        "'overall'", "CAST(NULL AS string)", "total_shipments", "avg_days_in_transit"
    )
    by_carrier = view.carriers.selectExpr(
        "'carrier'", "carrier_name", "total_shipments", "avg_days"
    )
    by_region = view.regions.selectExpr(
        "'region'", "warehouse_region", "total_shipments", "avg_days"
    )
    return (
        overall.union(by_carrier)
        .union(by_region)
        .toDF("panel", "item", "total_shipments", "avg_days")
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions, statuses and ship date range available in the dashboard filters."""
    feed = Feed(spark, data_dir)
    gold = build_gold_shipments(
        feed.shipments(), warehouses=feed.warehouses(), without=["delivery_date"]
    )
    return dashboard.get_filter_options(gold, TODAY)


def shipment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for the dashboard's default view."""
    return dashboard.compute_headline_kpis(
        filter_has_ship_date(build_gold_shipments(Feed(spark, data_dir).shipments()))
    )


def shipment_kpis_filtered(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = FilterSelection(
        region="Saltmere", first_day=date(2026, 3, 1), last_day=date(2026, 5, 31)
    ),
) -> DataFrame:
    """Compute the headline KPIs for a filter selection."""
    feed = Feed(spark, data_dir)
    return dashboard.compute_headline_kpis(
        selection.selected(
            build_gold_shipments(feed.shipments(), warehouses=feed.warehouses())
        )
    )


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean transit time, fastest first."""
    feed = Feed(spark, data_dir)
    return dashboard.carrier_panel(
        build_gold_shipments(feed.shipments(), feed.carriers())
    ).drop("total_shipments")


def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and mean transit time per warehouse region."""
    feed = Feed(spark, data_dir)
    return dashboard.region_panel(
        build_gold_shipments(feed.shipments(), warehouses=feed.warehouses())
    )


def recent_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's list of the most recently landed shipments."""
    return dashboard.list_recent_shipments(
        filter_has_ship_date(_build_gold(Feed(spark, data_dir)))
    )


def search_shipments(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = FilterSelection(
        region="Highfell", status=DELIVERED, search="a_7"
    ),
) -> DataFrame:
    """Return the dashboard's shipment list for a substring search on shipment id."""
    return dashboard.list_recent_shipments(
        selection.found(_build_gold(Feed(spark, data_dir)))
    )


def filtered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export failed shipments that shipped from February to April and have a known failure date."""
    selection = FilterSelection(
        status=FAILED, first_day=date(2026, 2, 1), last_day=date(2026, 4, 30)
    )
    gold = _build_gold_lake(Feed(spark, data_dir)).browse(GOLD_SHIPMENTS)
    return dashboard.export_selection(
        gold.where("delivery_date IS NOT NULL"),
        selection,
        new_scratch_path(spark, "export"),
    )


def kpi_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cube of headline KPIs over region, status and ship month."""
    feed = Feed(spark, data_dir)
    cube = dashboard.kpi_cube(
        build_gold_shipments(feed.shipments(), warehouses=feed.warehouses())
    )
    return Lake.in_scratch(spark).store(dashboard.KPI_CUBE, cube)


def carrier_region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the carriers in each region by volume, transit time and delivery success rate."""
    return carriers.region_scorecard(_build_gold(Feed(spark, data_dir)))


def carrier_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's weekly mean transit time and flag slowdowns."""
    feed = Feed(spark, data_dir)
    return carriers.weekly_trend(
        build_gold_shipments(feed.shipments(), feed.carriers())
    )


def transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of transit time per carrier."""
    feed = Feed(spark, data_dir)
    return carriers.compute_transit_percentiles(
        build_gold_shipments(feed.shipments(), feed.carriers())
    )


def slowest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's ten slowest deliveries."""
    feed = Feed(spark, data_dir)
    return carriers.slowest_deliveries(
        build_gold_shipments(feed.shipments(), feed.carriers())
    )


def warehouse_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day outbound volume per warehouse over the half year."""
    feed = Feed(spark, data_dir)
    gold = build_gold_shipments(feed.shipments(), without=["delivery_date"])
    return operations.rolling_volume(gold, feed.warehouses(), FIRST_DAY, LAST_DAY)


def pending_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backlog of pending shipments by region and age."""
    feed = Feed(spark, data_dir)
    gold = build_gold_shipments(
        feed.shipments(), warehouses=feed.warehouses(), without=["delivery_date"]
    )
    return operations.backlog_by_age(gold, TODAY)


def in_transit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-transit shipments per origin region for each day of the half year."""
    feed = Feed(spark, data_dir)
    return operations.daily_in_transit(
        build_gold_shipments(feed.shipments(), warehouses=feed.warehouses()),
        FIRST_DAY,
        LAST_DAY,
    )


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shipments to one row per order."""
    return operations.orders(build_gold_shipments(Feed(spark, data_dir).shipments()))


def _build_gold(feed: Feed) -> DataFrame:
    return build_gold_shipments(feed.shipments(), feed.carriers(), feed.warehouses())


def _build_gold_lake(feed: Feed) -> Lake:
    lake = Lake.in_scratch(feed.spark)
    lake.store(
        GOLD_SHIPMENTS, with_load_timestamp(_build_gold(feed), HALF_YEAR_RUN_TIME)
    )
    return lake
