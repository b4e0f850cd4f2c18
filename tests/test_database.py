"""Tests for JDBC reads and writes against an embedded, process-local database."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.feeds import day, make_df
from waybill.cli import main
from waybill.sources.database import (
    SETTING_PREFIX,
    Database,
    embedded_database,
    session_database,
)
from waybill.sources.lake import Lake
from waybill.tables import (
    GOLD_SHIPMENTS,
    SILVER_CARRIERS,
    SILVER_SHIPMENTS,
    SILVER_WAREHOUSES,
)

ROWS = [
    (-(2**62), ""),
    (0, None),
    (1, "trailing "),
    (1, "trailing "),
    (None, "配達済み"),
    (2**62, "x" * 50_000),
]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_append_preserves_existing_rows_and_partitioned_read_returns_each_once(
    spark, database
):
    for _ in range(2):
        database.append("lines", make_df(spark, "n bigint, text string", ROWS))
    stored_df = database.read("lines", split_by="n")
    assert stored_df.rdd.getNumPartitions() > 4
    assert_rows_equal(stored_df, ROWS * 2)
    assert_rows_equal(
        database.read("lines", split_by="n", above=("n", 1)), ROWS[-1:] * 2
    )


def test_timestamps_round_trip_in_non_utc_jvm_timezone(spark, database, request):
    timezone_cls = spark._jvm.java.util.TimeZone
    request.addfinalizer(partial(timezone_cls.setDefault, timezone_cls.getDefault()))
    timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Kolkata"))
    timestamps = [day(8) + timedelta(hours=2, microseconds=n) for n in (-1, 0, 1)]
    database.append(
        "times", make_df(spark, "moment timestamp_ntz", zip([*timestamps, None]))
    )
    assert_rows_equal(
        database.read("times", split_by="moment"), zip([*timestamps, None])
    )
    assert_rows_equal(
        database.read("times", split_by="moment", above=("moment", timestamps[1])),
        zip(timestamps[2:]),
    )


def test_task_that_commits_twice_does_not_duplicate_rows(spark, database, monkeypatch):
    original_write = Database._write
    retried_tables = []

    def write_with_one_retry(self, table, rows, **options):
        original_write(self, table, rows, **options)
        if not retried_tables and not rows.isEmpty():
            retried_tables.append(table)
            original_write(self, table, rows.limit(2))

    monkeypatch.setattr(Database, "_write", write_with_one_retry)
    database.append("lines", make_df(spark, "n bigint, text string", ROWS))
    assert retried_tables
    assert_rows_equal(database.read("lines", split_by="n"), ROWS)


def test_read_partitions_are_balanced_with_string_key_and_constant_timestamp(
    spark, database
):
    database._execute(
        "CREATE TABLE theirs (shipment_id VARCHAR(40) PRIMARY KEY, ship_date DATE, copied_at TIMESTAMP)"
    )
    rows = [(f"SHP-'{i**3}", date(2026, 3, 1), day(2)) for i in range(800)]
    database.append(
        "theirs",
        make_df(
            spark, "shipment_id string, ship_date date, copied_at timestamp_ntz", rows
        ),
    )
    stored_df = database.read("theirs", "shipment_id", above=("copied_at", day(1)))
    assert_rows_equal(stored_df, rows)
    assert_rows_equal(
        stored_df.groupBy(F.spark_partition_id()).count(),
        [(partition_id, 100) for partition_id in range(8)],
    )


def write_silver(lake, copied_at, shipments, carriers=(), warehouses=()):
    rows_by_table = {
        SILVER_SHIPMENTS: [
            {**shipment, "copied_at": copied_at} for shipment in shipments
        ],
        SILVER_CARRIERS: [(name, copied_at) for name in carriers],
        SILVER_WAREHOUSES: [(*warehouse, copied_at) for warehouse in warehouses],
    }
    for table, rows in rows_by_table.items():
        lake.store(table, make_df(lake.spark, table, rows))
    return lake.snapshot()


def test_database_commands_end_to_end(
    spark, database, configure, small_feed, tmp_path, capsys, caplog
):
    def run_cli(*args):
        return main(["database", *map(str, args)], spark)

    assert run_cli("check") == 1
    # Fake password, used only for testing.
    configure(f"{SETTING_PREFIX}url", "jdbc:nowhere:?password=not-a-real-password")
    assert run_cli("check") == 1 and "not-a-real-password" not in caplog.text
    configure(f"{SETTING_PREFIX}url", database.url)
    assert run_cli("check") == run_cli("land", small_feed) == 0
    assert (
        run_cli(
            "run", tmp_path / "lake", "--stamp", "2026-07-01", "--delivery", small_feed
        )
        == 0
    )
    assert run_cli("load-gold", tmp_path / "elsewhere") == run_cli("inspect") == 0
    gold, reloaded_gold = (
        Lake(spark, str(tmp_path / name)).browse(GOLD_SHIPMENTS)
        for name in ("lake", "elsewhere")
    )
    assert_rows_equal(reloaded_gold, gold)
    assert f"|silver|fact_shipments|{gold.count():6}|" in capsys.readouterr().out


def test_connection_settings_come_from_session_and_repr_hides_password(
    spark, database, configure
):
    configure(f"{SETTING_PREFIX}url", database.url)
    # Fake password, used only for testing.
    configure(f"{SETTING_PREFIX}password", "not-a-real-password")
    with session_database(spark) as session_db:
        assert (session_db.url, session_db.properties) == (
            database.url,
            {"password": "not-a-real-password"},
        )
        assert "not-a-real-password" not in repr(session_db)
