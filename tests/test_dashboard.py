"""Tests for dashboard filters, using synthetic gold rows."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_rows_equal
from tests.feeds import day, make_df
from waybill.plans.selection import FilterSelection
from waybill.reports.dashboard import dashboard, export_selection, compute_headline_kpis
from waybill.reports.queries import recent_shipments
from waybill.tables import GOLD_SHIPMENTS


def june(day_of_month):
    return date(2026, 6, day_of_month)


GOLD_ROWS = [
    ("S1", "O1", "W1", june(1), june(4), "Delivered", 10.25, "FedEx", "North", day(1)),
    ("S2", "O2", "W1", june(2), june(4), "Pending", 20.5, "FedEx", "North", day(2)),
    ("S3", "O3", "W2", None, june(3), "Delivered", 30.0, "DHL", "All", day(3)),
    ("S4", "O4", "W2", june(3), None, "Pending", None, "DHL", "All", day(2)),
    ("S5", "O5", "W9", june(1), june(5), "Failed", 5.0, None, None, day(1)),
    ("S6", "O6", "W2", june(2), june(3), "NA", None, "DHL", "All", day(1)),
]


@pytest.fixture
def gold(spark, lake):
    return lake.store(
        GOLD_SHIPMENTS,
        make_df(
            spark, GOLD_SHIPMENTS, [(*row[:-1], day(9), row[-1]) for row in GOLD_ROWS]
        ),
    )


def test_default_view_is_sorted_and_isolated_from_later_writes(lake, gold, tmp_path):
    view = dashboard(lake)
    lake.store(GOLD_SHIPMENTS, gold.limit(0))
    for panels in (view, view.save(str(tmp_path / "view"))):
        assert panels.measures.collect() == [(5, 2.5, 35.8, 2, 1, 2, 33.3)]
        assert panels.carriers.collect() == [
            ("DHL", 1, 1.0, 1),
            ("FedEx", 2, 2.5, 2),
            (None, 1, 4.0, 3),
        ]
        assert panels.regions.collect() == [
            ("North", 2, 2.5, 1),
            ("All", 1, 1.0, 2),
            (None, 1, 4.0, 3),
        ]
        assert [row.shipment_id for row in panels.shipments.collect()] == [
            "S2",
            "S4",
            "S1",
            "S5",
            "S6",
        ]


@pytest.mark.parametrize(
    ("selection", "listed", "counted"),
    [
        (FilterSelection(region="All"), "S4 S6", 2),
        (FilterSelection(region="north"), "", 0),
        (FilterSelection(status="Failed"), "S5", 1),
        (
            FilterSelection(first_day=june(2), last_day=june(3), status="Pending"),
            "S2 S4",
            2,
        ),
        (FilterSelection(first_day=june(3)), "S1 S2 S3 S4 S5 S6", 6),
        (FilterSelection(search="s1"), "S1", 5),
        (FilterSelection(search=""), "S1 S2 S4 S5 S6", 5),
    ],
)
def test_selection_filters_shipments_measures_and_export(
    lake, gold, tmp_path, selection, listed, counted
):
    view = dashboard(lake, selection)
    assert_rows_equal(view.shipments.select("shipment_id"), zip(listed.split()))
    assert view.measures.first().total_shipments == counted
    exported_df = export_selection(gold, selection, str(tmp_path / "export"))
    assert_rows_equal(exported_df, view.shipments.drop("sort_no"))


def test_filter_options_ignore_current_selection(lake, gold):
    regions = dashboard(lake, FilterSelection(region="North")).choices.where(
        "filter_name = 'region'"
    )
    assert_rows_equal(
        regions, [("region", 1, "All"), ("region", 2, "North"), ("region", 3, None)]
    )


def test_dashboard_does_not_require_catalog_write_access(lake, gold, monkeypatch):
    monkeypatch.delattr("waybill.sources.lake._catalog_name")
    assert all(panel.collect() for panel in dashboard(lake))


def test_extreme_weight_does_not_overflow_total(spark):
    rows = [{"status": "Pending", "weight": weight} for weight in (1e300, 0.5)]
    assert compute_headline_kpis(make_df(spark, GOLD_SHIPMENTS, rows)).collect() == [
        (2, None, 1e300, 2, 0, 0, None)
    ]


def test_export_does_not_overwrite_existing_directory(gold, tmp_path):
    export_dir = str(tmp_path / "export")
    exported_df = export_selection(
        gold, FilterSelection(status="Delivered"), export_dir
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_selection(gold, FilterSelection(), export_dir)
    assert_rows_equal(exported_df.select("shipment_id"), [("S1",)])
