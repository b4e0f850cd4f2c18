"""End-to-end CLI tests, from ingestion to export."""

import pytest

from tests.comparing import assert_rows_equal, assert_tables_equal, run_duckdb_query
from waybill.cli import main
from waybill.crosscheck import crosscheck_sql
from waybill.jobs.summary import read_summary
from waybill.sources.feed import Feed
from waybill.sources.lake import Lake
from waybill.streaming.waiting import RELEASED_REPORTS
from waybill.tables import GOLD_SHIPMENTS, RAW_SHIPMENTS


@pytest.fixture
def waybill(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_ingested_data_appears_in_dashboard_and_export(
    spark, waybill, small_feed, tmp_path, capsys
):
    lake_root = tmp_path / "lake"
    export_dir = tmp_path / "export"
    assert (
        waybill(
            "run",
            lake_root,
            "--stamp",
            "2026-07-01T12:00+02:00",
            "--delivery",
            small_feed,
        )
        == 0
    )
    n_input_rows = Feed(spark, small_feed).incoming_shipments().count()
    gold = Lake(spark, str(lake_root)).read(GOLD_SHIPMENTS)
    expected_counts = {
        "inspect": n_input_rows,
        "dashboard": gold.where("ship_date IS NOT NULL").count(),
        "changes": gold.count(),
        "compact --before 2026-08-01": n_input_rows,
    }
    for command, count in expected_counts.items():
        assert waybill(*command.split(), lake_root) == 0
        assert f" {count}|" in capsys.readouterr().out
    assert (
        waybill(
            "export",
            lake_root,
            export_dir,
            "--status",
            "Pending",
            "--region",
            "Saltmere",
        )
        == 0
    )
    assert spark.read.parquet(str(export_dir)).select(
        "status", "region"
    ).distinct().collect() == [("Pending", "Saltmere")]


def test_attached_feed_is_loaded_backfilled_and_summarised(
    spark, waybill, small_feed, tmp_path, capsys
):
    assert waybill("attach", tmp_path, small_feed) == 0
    assert waybill("run", tmp_path, "--stamp", "2026-07-01") == 0
    assert waybill("summarise", tmp_path) == 0
    assert (
        waybill("backfill", tmp_path, "--stamp", "2026-07-02", "--delivery", small_feed)
        == 0
    )
    assert "carrier_name" in capsys.readouterr().out
    assert waybill("expired", tmp_path, "--keep-versions", 1) == 0
    expired_paths = capsys.readouterr().out.split()
    assert len(expired_paths) == 4 and all("/dim_" in path for path in expired_paths)

    assert waybill("summarise", tmp_path) == 0
    snapshot = Lake(spark, str(tmp_path)).snapshot()
    group_columns = ["ship_date", "region", "status"]
    recomputed_df = snapshot.read(GOLD_SHIPMENTS).groupBy(group_columns).count()
    assert_rows_equal(
        read_summary(snapshot).select(*group_columns, "n_shipments"), recomputed_df
    )


def test_failed_run_returns_nonzero_exit_code(waybill, tmp_path, caplog):
    for name in ("shipments", "carriers", "warehouses"):
        # Write deliberately corrupt input files.
        (tmp_path / f"incoming_{name}.parquet").write_text("this is not Parquet")
    assert (
        waybill(
            "run", tmp_path / "lake", "--stamp", "2026-07-01", "--delivery", tmp_path
        )
        == 1
    )
    assert "failed at step 'land'" in caplog.text


def test_missing_lake_root_is_an_error(waybill, tmp_path, caplog):
    assert waybill("dashboard", tmp_path / "nowhere") == 1
    assert "there is no lake" in caplog.text


def test_stream_command_ingests_all_available_files(
    spark, waybill, small_feed, tmp_path
):
    reports = Feed(spark, small_feed).shipments()
    reports.write.parquet(str(tmp_path / "inbox"))
    assert waybill("stream", tmp_path / "lake", "landing", tmp_path / "inbox") == 0
    raw_df = Lake(spark, str(tmp_path / "lake")).read(RAW_SHIPMENTS)
    assert_rows_equal(raw_df, reports.where("shipment_id IS NOT NULL").distinct())


def test_final_flag_flushes_all_buffered_reports(spark, waybill, small_feed, tmp_path):
    feed = Feed(spark, small_feed)
    shipments_dir = str(tmp_path / "shipments")
    carriers_dir = str(tmp_path / "carriers")
    feed.shipments().write.parquet(shipments_dir)
    feed.carriers().write.parquet(carriers_dir)
    assert (
        waybill(
            "await-carriers", tmp_path / "lake", shipments_dir, carriers_dir, "--final"
        )
        == 0
    )
    released_df = (
        Lake(spark, str(tmp_path / "lake")).read(RELEASED_REPORTS).drop("landed_at")
    )
    assert_tables_equal(
        released_df.toArrow(),
        run_duckdb_query(
            small_feed, crosscheck_sql("streaming", "stream_await_carrier")
        ),
    )


def test_predefined_query_runs_by_name(waybill, small_feed, capsys):
    assert waybill("query", "reports.regional_summary", small_feed) == 0
    assert "warehouse_region" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        waybill("query", "reports.no_such_report", small_feed)
