"""The panels of the shipping dashboard."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.concurrency import run_concurrently
from waybill.functions.measures import (
    KPIS,
    kpi_aggregates,
    mean_transit,
    compute_partial_aggregates,
    total,
)
from waybill.operators.ordering import sort_report
from waybill.plans.gold import filter_has_ship_date, filter_has_transit_days
from waybill.plans.selection import FilterSelection
from waybill.sources.lake import Lake
from waybill.sources.scratch import materialize, write_new
from waybill.tables import GOLD_SHIPMENTS, Table

LIST_COLUMNS = (
    "shipment_id",
    "order_id",
    "carrier_name",
    "region",
    "ship_date",
    "delivery_date",
    "status",
    "weight",
)
LIST_LIMIT = 100
# Date filter range, ending today, used when no shipment has a ship date.
FALLBACK_PERIOD = timedelta(days=7)

KPI_CUBE = Table(
    "summaries.kpi_cube",
    {
        "all_regions": "boolean",
        "region": "string",
        "status": "string",
        "ship_month": "date",
        **KPIS,
    },
)


def get_filter_options(gold: DataFrame, today: date) -> DataFrame:
    """Return the filter options: every region, every status, and the first and last ship date.

    A single pass aggregates gold by region and status. There are no more regions than
    warehouses, so each filter's options fit in a single array.
    """
    date_ranges = gold.groupBy("region", "status").agg(
        F.min("ship_date").alias("first"), F.max("ship_date").alias("last")
    )
    date_bounds = F.coalesce(
        F.min("first"), F.lit(today - FALLBACK_PERIOD)
    ), F.coalesce(F.max("last"), F.lit(today))
    options = date_ranges.agg(
        # The struct keeps a null region in the set, and array_sort puts it last.
        F.array_sort(F.collect_set(F.struct("region"))["region"]).alias("region"),
        F.array_sort(F.collect_set("status")).alias("status"),
        F.array(*date_bounds).cast("array<string>").alias("ship_date"),
    )
    return (
        options.unpivot([], options.columns, "filter_name", "choices")
        .select(
            "filter_name", F.posexplode("choices").alias("position", "option_value")
        )
        .selectExpr("filter_name", "position + 1 AS sort_no", "option_value")
    )


def compute_headline_kpis(gold: DataFrame) -> DataFrame:
    """Return a single row with the seven headline KPIs."""
    return compute_partial_aggregates(gold).agg(*kpi_aggregates())


def carrier_panel(gold: DataFrame) -> DataFrame:
    """Return the count and mean transit time of shipments with both dates per carrier, fastest first."""
    return _rank_carriers(filter_has_transit_days(gold).withColumn("n_timed", F.lit(1)))


def region_panel(gold: DataFrame) -> DataFrame:
    """Return the count and mean transit time of shipments with both dates per region, highest volume first."""
    return _rank_regions(filter_has_transit_days(gold).withColumn("n_timed", F.lit(1)))


def _rank_carriers(partial_aggs: DataFrame) -> DataFrame:
    return sort_report(
        _aggregate_transit_by(partial_aggs, "carrier_name"),
        F.asc("avg_days"),
        F.asc_nulls_last("carrier_name"),
    )


def _rank_regions(partial_aggs: DataFrame) -> DataFrame:
    regions = _aggregate_transit_by(partial_aggs, "region").withColumnRenamed(
        "region", "warehouse_region"
    )
    return sort_report(
        regions, F.desc("total_shipments"), F.asc_nulls_last("warehouse_region")
    )


def _aggregate_transit_by(partial_aggs: DataFrame, column: str) -> DataFrame:
    measures = total("n_timed").alias("total_shipments"), mean_transit().alias(
        "avg_days"
    )
    return partial_aggs.where("n_timed > 0").groupBy(column).agg(*measures)


def list_recent_shipments(gold: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Return the most recently landed shipments, newest first, breaking ties by shipment id."""
    newest_first = F.desc("landed_at"), F.asc("shipment_id")
    return sort_report(gold.orderBy(*newest_first).limit(limit), *newest_first).select(
        *LIST_COLUMNS, "sort_no"
    )


def kpi_cube(gold: DataFrame) -> DataFrame:
    """Build a cube of the headline KPIs over region, status and ship month.

    Shipments are pre-aggregated once at the finest grain, so only the partial aggregates fan out into the cube.
    """
    month = F.trunc("ship_date", "month").alias("ship_month")
    partial_aggs = compute_partial_aggregates(
        filter_has_ship_date(gold), "region", "status", month
    )
    all_regions = (F.grouping("region") == 1).alias("all_regions")
    return (
        partial_aggs.cube("region", "status", "ship_month")
        .agg(all_regions, *kpi_aggregates())
        .select(KPI_CUBE.columns)
    )


class DashboardView(NamedTuple):
    """The panels of a single dashboard view. Each panel is small enough to collect."""

    choices: DataFrame
    measures: DataFrame
    carriers: DataFrame
    regions: DataFrame
    shipments: DataFrame

    def save(self, output_dir: str) -> DashboardView:
        """Write all panels concurrently to new subdirectories and return a view backed by the written files."""
        writes = (
            partial(write_new, panel, f"{output_dir}/{name}")
            for name, panel in self._asdict().items()
        )
        return DashboardView(*run_concurrently(self.choices.sparkSession, *writes))


def dashboard(
    lake: Lake,
    selection: FilterSelection = FilterSelection(),
    today: date | None = None,
) -> DashboardView:
    """Build all panels for a filter selection from a single gold snapshot, isolated from concurrent writes."""
    gold = lake.snapshot().browse(GOLD_SHIPMENTS)
    partial_aggs = materialize(panel_tallies(gold, selection), "panel-tallies")
    return DashboardView(
        choices=get_filter_options(gold, today or date.today()),
        measures=partial_aggs.agg(*kpi_aggregates()),
        carriers=_rank_carriers(partial_aggs),
        regions=_rank_regions(partial_aggs),
        shipments=list_recent_shipments(selection.found(gold)),
    )


def panel_tallies(gold: DataFrame, selection: FilterSelection) -> DataFrame:
    """Compute the partial aggregates for the KPI, carrier and region panels in a single scan."""
    return compute_partial_aggregates(
        selection.selected(gold), "carrier_name", "region"
    )


def export_selection(
    gold: DataFrame, selection: FilterSelection, output_dir: str
) -> DataFrame:
    """Write all shipments matching the selection to a new directory, with no row limit, and return them."""
    return write_new(selection.found(gold).select(*LIST_COLUMNS), output_dir)
