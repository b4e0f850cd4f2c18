"""Tests for the batch jobs, using a synthetic feed small enough to verify by hand."""

from datetime import date

import pytest

from tests.comparing import assert_rows_equal
from tests.feeds import day, make_df, make_report
from waybill import tables
from waybill.jobs import loads
from waybill.jobs.catalog import PARTS_SCHEMA, publish_names
from waybill.jobs.compaction import compact_raw
from waybill.jobs.ingest import attach_raw, copy_raw, land_delivery
from waybill.jobs.summary import read_summary, update_summary
from waybill.plans.bronze import current_shipments
from waybill.sources.feed import IncomingBatch, Feed
from waybill.tables import ARCHIVED_SHIPMENTS, GOLD_SHIPMENTS, RAW_SHIPMENTS

FIRST_RUN = day(100)
SECOND_RUN = day(100.5)
THIRD_RUN = day(101)

CARRIERS = [
    ("C1", "FedEx Express"),
    ("C2", "DHL_ERR"),
    ("C3", "Postal Service?"),
    (None, "No Id"),
]
WAREHOUSES = [("W1", "North"), ("W2", "South"), ("W3", None), (None, "Nowhere")]
SHIPMENTS = [
    ("S1", "O1", "C1", "W1", "2026-06-01", "2026-06-04", "DELIVERED", 10.25),
    ("S2", "O2", "C1", "W1", "2026-06-02", "2026-05-31", "PENDING", 20.5),
    ("S3", "O3", "C2", "W2", "2026-02-30", "2026-06-03", "DELIV@RED", -99.0),
    ("S4", "O4", "C3", "W3", "2026-06-03", "2026-06-03", "FAILED", 0.0),
    ("S5", "O5", "C9", "W9", "2026-06-01", None, "fail", 5.0),
    (None, "O6", "C1", "W1", "2026-06-01", None, "PENDING", 1.0),
]
EXPECTED_INITIAL_GOLD = [
    (
        "S1",
        "O1",
        "W1",
        date(2026, 6, 1),
        date(2026, 6, 4),
        "Delivered",
        10.25,
        "FedEx",
        "North",
    ),
    (
        "S2",
        "O2",
        "W1",
        date(2026, 6, 2),
        date(2026, 6, 4),
        "Pending",
        20.5,
        "FedEx",
        "North",
    ),
    ("S3", "O3", "W2", None, date(2026, 6, 3), "Delivered", None, "DHL", "South"),
    (
        "S4",
        "O4",
        "W3",
        date(2026, 6, 3),
        date(2026, 6, 3),
        "NA",
        None,
        "Postal Service?",
        None,
    ),
    ("S5", "O5", "W9", date(2026, 6, 1), None, "Failed", 5.0, None, None),
]


def delivery(spark, shipments=(), carriers=(), warehouses=()):
    def make_incoming_df(table, rows):
        return make_df(spark, table, [(10 * i, *row) for i, row in enumerate(rows)])

    return IncomingBatch(
        make_incoming_df(tables.INCOMING_SHIPMENTS, shipments),
        make_incoming_df(tables.INCOMING_CARRIERS, carriers),
        make_incoming_df(tables.INCOMING_WAREHOUSES, warehouses),
    )


def make_failing_listener(failing_step):
    def listener(step):
        if step is failing_step:
            raise OSError("storage went away")

    return listener


def test_catalog_lists_parts_of_last_two_versions_and_retains_older_files(spark, lake):
    table_counts = []
    for key in ("S1", "S2", "S3"):
        lake.store(
            GOLD_SHIPMENTS, make_df(spark, GOLD_SHIPMENTS, [{"shipment_id": key}])
        )
        for _ in range(2):
            publish_names(lake, "Listed_")
            table_counts.append(
                spark.sql(f"SHOW TABLES IN Listed_{PARTS_SCHEMA}")
                .where("NOT isTemporary")
                .count()
            )
    assert table_counts == [1, 1, 2, 2, 2, 2]
    assert_rows_equal(
        spark.table("Listed_golden.obt_shipments").select("shipment_id"), [("S3",)]
    )
    assert_rows_equal(
        lake.snapshot(1).read(GOLD_SHIPMENTS).select("shipment_id"), [("S1",)]
    )


def test_ingest_preserves_existing_rows_and_numbers_new_rows_in_line_order(
    spark, lake, odd_feed
):
    feed = Feed(spark, odd_feed)
    attach_raw(lake, feed)
    for _ in range(2):
        land_delivery(lake, feed.delivery(), day(200))
    stored_rows = sorted(
        lake.read(RAW_SHIPMENTS).collect(), key=lambda row: row.arrival_no
    )
    n_existing = feed.shipments().count()
    assert_rows_equal(stored_rows[:n_existing], feed.shipments())
    incoming_rows = feed.incoming_shipments().orderBy("line_no").collect()
    assert [repr(row[1:]) for row in stored_rows[n_existing:]] == [
        repr((day(200), *row[1:])) for row in incoming_rows
    ]
    assert (
        len({row.arrival_no for row in stored_rows[n_existing - 1 :]})
        == len(incoming_rows) + 1
    )


def test_ingest_assigns_consecutive_arrival_numbers(spark, lake):
    copy_raw(
        lake,
        {
            RAW_SHIPMENTS: make_df(
                spark, RAW_SHIPMENTS, [make_report(2**63 - 3, 1, "S0")]
            )
        },
    )
    land_delivery(lake, delivery(spark, SHIPMENTS[:2]), FIRST_RUN)
    raw_df = lake.read(RAW_SHIPMENTS).select("shipment_id", "arrival_no")
    assert_rows_equal(raw_df, [("S0", 2**63 - 3), ("S1", 2**63 - 2), ("S2", 2**63 - 1)])


def test_summary_update_regroups_shipments_and_is_idempotent(spark, lake):
    def make_shipments_df(*rows):
        dates = date(2026, 6, 1), date(2026, 6, 4)
        schema = "shipment_id string, region string, status string, weight double, ship_date date, delivery_date date"
        return make_df(spark, schema, [(*row, *dates) for row in rows])

    initial_df = make_shipments_df(
        ("S1", None, "Pending", 0.1),
        ("S2", None, "Pending", 0.2),
        ("S3", "North", "NA", 1.0),
    )
    update_summary(lake, initial_df)
    for _ in range(2):
        update_summary(
            lake,
            make_shipments_df(
                ("S1", None, "Pending", None),
                ("S2", "", "NA", 0.2),
                ("S3", "", "NA", 2.0),
            ),
        )
        summary_df = read_summary(lake.snapshot()).drop("ship_date")
        assert_rows_equal(
            summary_df, [(None, "Pending", 1, 1, 3, 0.0), ("", "NA", 2, 2, 6, 2.2)]
        )


def test_summary_preserves_precision_after_extreme_weights_are_corrected(spark, lake):
    current_weights = {}
    for weights in (
        {"S1": 1e33, "S2": 1e15, "S3": 1.7e308},
        {"S3": None},
        {"S1": 5.0},
        {"S2": 7.0},
    ):
        rows = [
            {"shipment_id": shipment_id, "weight": weight}
            for shipment_id, weight in weights.items()
        ]
        update_summary(lake, make_df(spark, GOLD_SHIPMENTS, rows))
        current_weights |= weights
        assert read_summary(lake.snapshot()).first().weight_kg == sum(
            filter(None, current_weights.values())
        )


def test_compaction_is_lossless_and_preserves_current_shipments(spark, lake, odd_feed):
    feed = Feed(spark, odd_feed)
    attach_raw(lake, feed)
    for cutoff in (day(30), day(90)):
        compact_raw(lake, cutoff)
    compacted_df = lake.read(RAW_SHIPMENTS)
    assert compacted_df.count() < feed.shipments().count() * 0.6
    assert_rows_equal(
        compacted_df.union(lake.read(ARCHIVED_SHIPMENTS)), feed.shipments()
    )
    assert_rows_equal(
        current_shipments(compacted_df), current_shipments(feed.shipments())
    )
