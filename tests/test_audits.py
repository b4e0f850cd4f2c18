"""Tests for data quality audits and defect injection, using synthetic rows and hand-computed results."""

from collections import Counter

import pytest

from tests.comparing import assert_rows_equal
from tests.feeds import day, make_df, make_report
from waybill.history.hindsight import estimate_accuracy
from waybill.plans.gold import build_gold_shipments
from waybill.quality import queries
from waybill.quality.defects import (
    DEFECTS,
    build_quarantine_rows,
    detect_defect_spikes,
    with_defects,
)
from waybill.quality.drills import corrupt_shipments
from waybill.quality.keys import suggest_id_corrections
from waybill.sources.feed import Feed
from waybill.tables import RAW_CARRIERS, RAW_SHIPMENTS, RAW_WAREHOUSES


def dimensions(spark, carrier_ids=("C1",), warehouse_ids=("W1",)):
    return (
        make_df(
            spark,
            RAW_CARRIERS,
            [(i, day(1), key, "dhl") for i, key in enumerate(carrier_ids)],
        ),
        make_df(
            spark,
            RAW_WAREHOUSES,
            [(i, day(1), key, "North") for i, key in enumerate(warehouse_ids)],
        ),
    )


@pytest.mark.parametrize("feed", ["small", "odd"], indirect=True)
def test_injected_defects_are_all_flagged_and_independent_of_partitioning(spark, feed):
    feed = Feed(spark, feed)
    defect_rates = dict.fromkeys(DEFECTS, 0.14)
    corrupted_df = corrupt_shipments(feed.incoming_shipments(), defect_rates)
    flagged_rows = (
        with_defects(corrupted_df, feed.carriers(), feed.warehouses())
        .where("injected IS NOT NULL")
        .collect()
    )
    assert {row.injected for row in flagged_rows} == set(DEFECTS) and all(
        row[row.injected] for row in flagged_rows
    )
    assert_rows_equal(
        corrupt_shipments(feed.incoming_shipments().repartition(3), defect_rates),
        corrupted_df,
    )


def test_injection_matches_defect_rates_and_changes_at_most_one_value_per_row(
    spark, large_feed
):
    before = {
        row.line_no: row
        for row in Feed(spark, large_feed).incoming_shipments().collect()
    }
    after = queries.inject_defects(spark, large_feed).collect()
    assert sorted(row.line_no for row in after) == sorted(before)
    assert all(
        sum(a != b for a, b in zip(row, before[row.line_no])) <= bool(row.injected)
        for row in after
    )
    counts = Counter(row.injected for row in after if row.injected)
    assert counts == dict.fromkeys(DEFECTS, pytest.approx(len(before) / 100, rel=0.3))


def test_quarantine_has_one_row_per_defect_with_raw_values(spark):
    invalid_report = make_report(
        2, 1, "S2", " lost ", carrier_id="c1", ship_date="soon", weight=-1.0
    )
    flagged_df = with_defects(
        make_df(spark, RAW_SHIPMENTS, [make_report(1, 1, "S1"), invalid_report]),
        *dimensions(spark),
    )
    raw_values = (2, day(1), "S2", None, "c1", "W1", "soon", None, " lost ", -1.0)
    defects = ("bad_ship_date", "unknown_status", "bad_weight", "unknown_carrier")
    assert_rows_equal(
        build_quarantine_rows(flagged_df), [(defect, *raw_values) for defect in defects]
    )


def test_suggests_only_unambiguous_id_corrections(spark):
    foreign_keys = [
        ("c1", "W1 "),
        ("c1", "W1"),
        ("C1", "w2"),
        (" ab", "W1\t"),
        ("AB", None),
    ]
    rows = [
        make_report(i, 1, f"S{i}", carrier_id=carrier, warehouse_id=warehouse)
        for i, (carrier, warehouse) in enumerate(foreign_keys)
    ]
    corrections = suggest_id_corrections(
        make_df(spark, RAW_SHIPMENTS, rows), *dimensions(spark, ("C1", "Ab", "AB"))
    )
    assert_rows_equal(
        corrections, [("carrier", "c1", "C1", 2), ("warehouse", "W1 ", "W1", 1)]
    )


def test_deliveries_are_compared_with_first_valid_estimate(spark):
    estimates_by_id = {
        "late by two": [
            ("PENDING", "2026-02-01"),
            ("PENDING", "2026-03-04"),
            ("PENDING", "2026-03-06"),
        ],
        "early by one": [("PENDING", None), ("in transit", "2026-03-07")],
        "never announced": [],
    }
    events = [
        (key, *event)
        for key, estimates in estimates_by_id.items()
        for event in [*estimates, ("DELIVERED", "2026-03-06")]
    ]
    events += [("still pending", "PENDING", "2026-03-02")]
    rows = [
        make_report(i, 1, key, status, delivery_date=delivery_date)
        for i, (key, status, delivery_date) in enumerate(events)
    ]
    reports = make_df(spark, RAW_SHIPMENTS, rows)
    assert_rows_equal(
        estimate_accuracy(reports, build_gold_shipments(reports, *dimensions(spark))),
        [("DHL", 2, 0.5, 0.5, 1.5)],
    )


def test_detects_defect_spike_but_ignores_noise_and_status_mix_shift(spark):
    """Pending reports are normally 20% of a day's rows, and all have a delivery date before the ship date."""

    def generate_daily_reports(day_number, n_pending=20, n_bad_weights=2):
        for i in range(100):
            status, delivery_date = (
                ("PENDING", "2026-01-01") if i < n_pending else ("DELIVERED", None)
            )
            weight = 0.0 if i >= 100 - n_bad_weights else 1.0
            yield make_report(
                100 * day_number + i,
                day_number,
                "S",
                status,
                delivery_date=delivery_date,
                weight=weight,
            )

    rows = [
        *generate_daily_reports(1, 100, 0),
        *generate_daily_reports(2),
        *generate_daily_reports(3),
        *generate_daily_reports(4),
        *generate_daily_reports(5, 20, 8),
        *generate_daily_reports(6, 20, 30),
    ]
    assert_rows_equal(
        detect_defect_spikes(make_df(spark, RAW_SHIPMENTS, rows)),
        [(day(6).date(), "bad_weight", 100, 30, 0.02)],
    )
