"""Test streams across edge-case batch boundaries, restarts and replays. Each batch is read by a newly started query."""

import os
import random
from datetime import timedelta
from itertools import count, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_rows_equal, assert_tables_equal, run_duckdb_query
from tests.feeds import (
    make_arrow_table,
    day,
    make_df,
    make_edge_case_tables,
    make_report,
)
from waybill.crosscheck import crosscheck_sql
from waybill.jobs.ingest import attach_raw, copy_raw
from waybill.jobs.loads import get_last_stamp
from waybill.sources.feed import Feed
from waybill.sources.files import StoragePath
from waybill.streaming import events, landing, monitors, queries, waiting
from waybill.streaming.instalments import read_landing_stream
from waybill.streaming.refresh import refresh_writer
from waybill.tables import GOLD_SHIPMENTS, RAW_CARRIERS, RAW_SHIPMENTS, RAW_WAREHOUSES

ONE_MICROSECOND = 1 / 86_400e6


class LandingDirectory:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder: Path, table):
        folder.mkdir()
        self.stream = read_landing_stream(spark, table, str(folder))
        self._table = table
        self._files = (folder / f"{i}.parquet" for i in count())

    def land(self, rows):
        pq.write_table(make_arrow_table(self._table.types, rows), next(self._files))


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "shipments", RAW_SHIPMENTS)


def stream(inbox, lake, writer, *batches):
    for rows in batches:
        inbox.land(rows)
        writer(inbox.stream, lake).drain()


def make_shuffled_batches():
    rows = make_edge_case_tables()[RAW_SHIPMENTS]
    random.Random(6).shuffle(rows)
    return rows[:1_300], [], rows[1_300:1_400], rows[1_400:]


def make_ordered_batches_splitting_duplicates():
    rows = sorted(
        make_edge_case_tables()[RAW_SHIPMENTS], key=lambda row: (row[1], row[0])
    )
    duplicate_indices = [
        i
        for i in range(1, len(rows))
        if rows[i][0] == rows[i - 1][0] and rows[i][8] == "PENDING"
    ]
    first_split = duplicate_indices[3]
    second_split = duplicate_indices[-3]
    return rows[:first_split], rows[first_split:second_split], rows[second_split:]


def test_refresh_reloads_only_shipments_with_changed_dimensions(spark, inbox, lake):
    copy_raw(
        lake,
        {
            RAW_CARRIERS: make_df(
                spark,
                RAW_CARRIERS,
                [(1, day(1), "C1", "dhl"), (2, day(1), "C2", "ups")],
            )
        },
    )
    reports = [
        make_report(1, 1, "S1"),
        make_report(2, 1, "S2", carrier_id="C2"),
        make_report(3, 1, "S3", warehouse_id="W2"),
    ]
    stream(inbox, lake, refresh_writer, reports)
    before_df = lake.read(GOLD_SHIPMENTS)
    renames_df = make_df(
        spark, RAW_CARRIERS, [(3, day(2), "C1", "DHL Two"), (4, day(2), "C2", "dpd")]
    )
    copy_raw(
        lake,
        {
            RAW_CARRIERS: renames_df,
            RAW_WAREHOUSES: make_df(spark, RAW_WAREHOUSES, [(1, day(2), "W2", "West")]),
        },
    )
    refresh_writer(inbox.stream, lake).drain()
    updated_df = (
        lake.read(GOLD_SHIPMENTS)
        .subtract(before_df)
        .select("shipment_id", "carrier_name", "region")
    )
    assert_rows_equal(updated_df, [("S2", "DPD", None), ("S3", "DHL", "West")])


def test_region_kpis_are_independent_of_report_order(spark, inbox, lake, odd_feed):
    first_batch, *remaining_batches = make_shuffled_batches()
    stream(inbox, lake, monitors.region_kpi_writer, first_batch)
    attach_raw(lake, Feed(spark, odd_feed), (RAW_WAREHOUSES,))
    stream(inbox, lake, monitors.region_kpi_writer, *remaining_batches)
    expected = run_duckdb_query(
        odd_feed, crosscheck_sql("streaming", "stream_region_kpis")
    )
    assert_tables_equal(lake.read(monitors.REGION_KPIS).toArrow(), expected)


@pytest.mark.parametrize("cuts", [(4,), (2, 4), (1, 3, 4)])
def test_corrected_outlier_weights_are_fully_retracted_from_kpis(inbox, lake, cuts):
    weights = [("S1", 1e33), ("S2", 1e15), ("S1", 5.0), ("S2", 7.0)]
    reports = [
        make_report(i, 1, shipment_id, weight=weight)
        for i, (shipment_id, weight) in enumerate(weights)
    ]
    for start, end in pairwise((0, *cuts)):
        stream(inbox, lake, monitors.region_kpi_writer, reports[start:end])
        expected_total = sum(dict(weights[:end]).values())
        assert lake.read(monitors.REGION_KPIS).first().total_weight_kg == expected_total


@pytest.mark.parametrize(
    ("query", "writer", "result"),
    [
        ("stream_raw_landing", landing.landing_writer, landing.landed_per_day),
        (
            "stream_status_changes",
            events.status_event_writer,
            lambda snapshot: snapshot.read(events.STATUS_EVENTS),
        ),
        (
            "stream_overdue_pending",
            events.overdue_writer,
            lambda snapshot: snapshot.read(events.OVERDUE_ALERTS),
        ),
        (
            "stream_defect_windows",
            monitors.defect_window_writer,
            lambda snapshot: snapshot.read(monitors.DEFECT_WINDOWS),
        ),
    ],
)
def test_stream_handles_cross_batch_duplicates_and_crash_after_commit(
    inbox, lake, odd_feed, query, writer, result
):
    first_batch, second_batch, third_batch = make_ordered_batches_splitting_duplicates()
    original_create_text = StoragePath.create_text

    def commit_and_crash(self, text):
        original_create_text(self, text)
        raise OSError("lost before the checkpoint")

    stream(inbox, lake, writer, first_batch)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoragePath, "create_text", commit_and_crash)
        stream(inbox, lake, writer, second_batch)
    stream(inbox, lake, writer, third_batch)
    assert lake.snapshot().version == 3
    assert_tables_equal(
        result(lake.snapshot()).toArrow(),
        run_duckdb_query(odd_feed, crosscheck_sql("streaming", query)),
    )


def test_streaming_aggregation_limits_state_partitions_without_modifying_shared_session(
    spark, inbox, lake, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    stream(inbox, lake, monitors.defect_window_writer, [make_report(1, 1, "S1")])
    assert len((lake.root / "_streams/defect_windows/state/0").glob("[0-9]*")) == 2


def test_overdue_alert_fires_strictly_after_deadline(inbox, lake):
    pending = [
        make_report(1, 2, "silent"),
        make_report(2, 2, "just in time"),
        make_report(3, 2, "just too late"),
    ]
    batches = (
        [],
        [*pending, make_report(4, 9, None)],
        [make_report(5, 9, "just in time", "??")],
    )
    stream(inbox, lake, events.overdue_writer, *batches)
    assert lake.read(events.OVERDUE_ALERTS).isEmpty()
    stream(
        inbox,
        lake,
        events.overdue_writer,
        [make_report(6, 9 + ONE_MICROSECOND, "just too late", "DELIVERED")],
    )
    expected_alerts = [
        (1, "silent", day(2), day(9)),
        (3, "just too late", day(2), day(9)),
    ]
    assert_rows_equal(lake.read(events.OVERDUE_ALERTS), expected_alerts)


@pytest.mark.parametrize("writer", [events.status_event_writer, events.overdue_writer])
def test_event_streams_reject_out_of_order_batches(inbox, lake, writer):
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        stream(
            inbox,
            lake,
            writer,
            [make_report(2, 2, "S1")],
            [make_report(1, 1, "S1", "DELIVERED")],
        )
    assert lake.snapshot().version == 1


def test_rate_limited_stream_reads_all_files_regardless_of_age(spark, lake, tmp_path):
    def write_report_file(arrival_no, modified_at):
        path = tmp_path / "inbox" / f"{arrival_no}.parquet"
        pq.write_table(
            make_arrow_table(RAW_SHIPMENTS.types, [make_report(arrival_no, 1, "S1")]),
            path,
        )
        os.utime(path, (modified_at.timestamp(),) * 2)

    (tmp_path / "inbox").mkdir()
    job = landing.landing_writer(
        read_landing_stream(spark, RAW_SHIPMENTS, str(tmp_path / "inbox"), max_files=1),
        lake,
    )
    write_report_file(1, day(300))
    write_report_file(2, day(300))
    job.drain()
    write_report_file(3, day(1))
    job.drain()
    assert lake.snapshot().version == lake.read(RAW_SHIPMENTS).count() == 3


def test_reports_are_buffered_while_carrier_stream_lags(spark, inbox, lake, tmp_path):
    carriers = LandingDirectory(spark, tmp_path / "carriers", RAW_CARRIERS)

    def process_carrier_batch(*carrier_rows):
        carriers.land(carrier_rows)
        waiting.build_late_carrier_writer(inbox.stream, carriers.stream, lake).drain()
        return lake.read(waiting.RELEASED_REPORTS).select(
            "carrier_id", "resolved_at", "carrier_name"
        )

    carrier_ids = ["on time", "day 30", "day 31", "never"]
    inbox.land(
        [
            make_report(i, 1, "S1", carrier_id=carrier_id)
            for i, carrier_id in enumerate(carrier_ids)
        ]
        * 2
    )
    inbox.land([make_report(9, 60, "S2", carrier_id="never")])
    assert_rows_equal(process_carrier_batch(), [])
    assert_rows_equal(
        process_carrier_batch(
            (1, day(1), "on time", "dhl"), (3, day(31), "day 30", "renamed")
        ),
        [],
    )
    expected = [
        ("day 30", day(31), "UPS"),
        ("day 31", None, None),
        ("never", None, None),
    ]
    assert_rows_equal(
        process_carrier_batch(
            (2, day(31), "day 30", "ups"), (4, day(32), "day 31", "dpd")
        ),
        expected,
    )
    waiting.flush_held_reports(lake)
    assert_rows_equal(process_carrier_batch(), [*expected, ("never", None, None)])


def test_max_carrier_lag_releases_reports_without_new_carrier_rows(
    spark, inbox, lake, tmp_path
):
    carriers = LandingDirectory(spark, tmp_path / "carriers", RAW_CARRIERS)
    carriers.land([(1, day(5), "late", "dhl")])

    def process_report_batch(*reports):
        inbox.land(reports)
        waiting.build_late_carrier_writer(
            inbox.stream, carriers.stream, lake, max_carrier_lag=timedelta(days=1)
        ).drain()
        return lake.read(waiting.RELEASED_REPORTS).select("arrival_no", "carrier_name")

    buffered = make_report(1, 1, "S1", carrier_id="late"), make_report(
        2, 1, "S2", carrier_id="never"
    )
    assert_rows_equal(
        process_report_batch(*buffered, make_report(3, 32, "S3", carrier_id="late")),
        [(1, "DHL")],
    )
    assert_rows_equal(
        process_report_batch(make_report(4, 33, "S4", carrier_id="late")),
        [(1, "DHL"), (2, None)],
    )
