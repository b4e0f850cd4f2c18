"""Command-line interface. A failed command logs the error and exits with status 1."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from waybill import tables
from waybill.jobs.backfill import backfill_dimensions
from waybill.jobs.catalog import publish_names
from waybill.jobs.changes import publish_changes
from waybill.jobs.compaction import compact_raw
from waybill.jobs.exchange import DatabaseSilver, append_delivery, append_dimensions
from waybill.jobs.ingest import StampConflictError, attach_raw
from waybill.jobs.inspection import (
    database_preview,
    database_row_counts,
    preview,
    row_counts,
)
from waybill.jobs.loads import StaleStampError
from waybill.jobs.refresh import RunFailed, refresh_gold, run
from waybill.jobs.rollback import roll_back
from waybill.jobs.summary import summarise_gold
from waybill.operators.constraints import ConstraintViolation
from waybill.plans.selection import FilterSelection
from waybill.reports.dashboard import KPI_CUBE, dashboard, export_selection, kpi_cube
from waybill.session import build_session
from waybill.sources.database import (
    SETTING_PREFIX,
    Database,
    DatabaseError,
    session_database,
)
from waybill.sources.feed import Feed
from waybill.sources.lake import ConcurrentWriteError, Lake
from waybill.streaming import events, landing, monitors, waiting
from waybill.streaming.instalments import read_landing_stream
from waybill.streaming.refresh import refresh_writer

log = logging.getLogger("waybill")

STREAM_WRITERS = {
    "refresh": refresh_writer,
    "landing": landing.landing_writer,
    "region-kpis": monitors.region_kpi_writer,
    "defect-windows": monitors.defect_window_writer,
    "status-events": events.status_event_writer,
    "overdue": events.overdue_writer,
}
_MAX_DISPLAY_ROWS = 100
_EXPECTED_FAILURES = (
    RunFailed,
    StaleStampError,
    StampConflictError,
    ConstraintViolation,
    ConcurrentWriteError,
    DatabaseError,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except _EXPECTED_FAILURES as exc:
        log.error("%s", exc)
        return 1
    return 0


def _attach(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise a lake from existing raw tables without copying them."""
    attach_raw(Lake(spark, args.root), Feed(spark, args.feed))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a delivery, if one is given, and refresh bronze, silver and gold."""
    delivery = Feed(spark, args.delivery).delivery() if args.delivery else None
    run(spark, args.root, args.stamp, delivery, strict=args.strict)
    log.info("the run of %s is complete", args.stamp)


def _load_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load only the silver shipments above gold's high-water mark."""
    log.info(
        "%d shipments loaded",
        refresh_gold(_open_existing_lake(spark, args.root)).count(),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a delivery's carrier name and region changes, and backfill the affected shipments."""
    delivery = Feed(spark, args.delivery).delivery()
    changes = backfill_dimensions(
        _open_existing_lake(spark, args.root),
        delivery.carriers,
        delivery.warehouses,
        args.stamp,
    )
    _show(changes.groupBy("changed_columns").count())


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the shipment reports in a time range and rebuild the affected shipments from the remaining reports."""
    roll_back(
        spark,
        str(_open_existing_lake(spark, args.root).root),
        args.first,
        args.last,
        args.stamp,
    )


def _publish_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the layers and cleaning functions as persistent objects in the Spark catalog."""
    publish_names(_open_existing_lake(spark, args.root), args.prefix)


def _publish_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append gold changes to the change feed, skipping no-op updates."""
    _show(
        publish_changes(_open_existing_lake(spark, args.root))
        .groupBy("change_type")
        .count()
    )


def _summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stored daily summary and KPI cube from gold."""
    lake = _open_existing_lake(spark, args.root)
    summarise_gold(lake)
    lake.store(KPI_CUBE, kpi_cube(lake.read(tables.GOLD_SHIPMENTS)))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the superseded raw shipments that landed before a cutoff time."""
    _show(
        compact_raw(_open_existing_lake(spark, args.root), args.before).orderBy(
            "landed_month"
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a directory of raw shipment files, until caught up or indefinitely on a trigger interval."""
    writer = STREAM_WRITERS[args.job](
        read_landing_stream(spark, tables.RAW_SHIPMENTS, args.folder),
        Lake(spark, args.root),
    )
    if args.every:
        writer.start(processingTime=args.every).awaitTermination()
    else:
        writer.drain()


def _await_carriers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Buffer shipment reports with late-arriving carriers, and release those that have matched or timed out."""
    lake = Lake(spark, args.root)
    reports = read_landing_stream(spark, tables.RAW_SHIPMENTS, args.shipments)
    waiting.build_late_carrier_writer(
        reports, read_landing_stream(spark, tables.RAW_CARRIERS, args.carriers), lake
    ).drain()
    if args.final:
        waiting.flush_held_reports(lake)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show row counts for each layer's tables, and preview the raw carriers."""
    snapshot = _open_existing_lake(spark, args.root).snapshot()
    _show(row_counts(snapshot, ("raw", "bronze", "silver", "gold")))
    _show(preview(snapshot, tables.RAW_CARRIERS))


def _database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job against the relational database configured by the spark.waybill.database.* settings."""
    if not spark.conf.get(f"{SETTING_PREFIX}url", None):
        raise DatabaseError(f"set {SETTING_PREFIX}url")
    with session_database(spark) as database:
        args.job(database, args)


def _check_database(database: Database, args: argparse.Namespace) -> None:
    """Check the database connection."""
    log.info("connected to %s", database.check_connection())


def _inspect_database(database: Database, args: argparse.Namespace) -> None:
    """Show row counts for the database's raw, bronze and silver tables, and preview the raw carriers."""
    _show(database_row_counts(database, prefix=args.prefix))
    _show(database_preview(database, tables.RAW_CARRIERS, prefix=args.prefix))


def _land_in_database(database: Database, args: argparse.Namespace) -> None:
    """Append a delivery to the database's raw tables, skipping existing carriers and warehouses."""
    delivery = Feed(database.spark, args.delivery).delivery()
    append_dimensions(database, delivery, args.prefix)
    append_delivery(
        database, delivery.shipments, args.prefix + tables.RAW_SHIPMENTS.name
    )


def _run_through_database(database: Database, args: argparse.Namespace) -> None:
    """Run the pipeline, merging silver into the database and loading gold from there."""
    delivery = Feed(database.spark, args.delivery).delivery() if args.delivery else None
    DatabaseSilver(database, args.prefix).run(args.root, args.stamp, delivery)


def _load_gold_from_database(database: Database, args: argparse.Namespace) -> None:
    """Load the database's silver shipments above gold's high-water mark."""
    loaded_df = DatabaseSilver(database, args.prefix).load_gold(
        Lake(database.spark, args.root)
    )
    log.info("%d shipments loaded", loaded_df.count())


def _list_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories no longer referenced by the retained lake versions."""
    for directory in _open_existing_lake(spark, args.root).expired_parts(
        args.keep_versions
    ):
        print(directory)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the dashboard panels for the selected filters, and save them if an output directory is given."""
    view = dashboard(_open_existing_lake(spark, args.root), _build_selection(args))
    for panel in view.save(args.out) if args.out else view:
        _show(panel)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all gold rows matching the selected filters to a new directory."""
    export_selection(
        _open_existing_lake(spark, args.root).browse(tables.GOLD_SHIPMENTS),
        _build_selection(args),
        args.out,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, such as reports.carrier_performance, on a feed."""
    result = args.query(spark, args.feed)
    if args.out:
        result.write.parquet(args.out)
    else:
        _show(result)


def _open_existing_lake(spark: SparkSession, root: str) -> Lake:
    """Open a lake, raising if it has no commits so that a mistyped root is not treated as an empty lake."""
    lake = Lake(spark, root)
    if lake.snapshot().version == 0:
        raise FileNotFoundError(f"there is no lake at {lake.root}")
    return lake


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_selection(args: argparse.Namespace) -> FilterSelection:
    return FilterSelection(
        **{field.name: getattr(args, field.name) for field in fields(FilterSelection)}
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _resolve_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, name = text.partition(".")
    try:
        return getattr(import_module(f"waybill.{package}.queries"), name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {text}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    lake_args, stamp_args, filter_args, output_args, prefix_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    prefix_args.add_argument(
        "--prefix", default="", help="what goes before the name of each schema"
    )
    lake_args.add_argument("root", help="the lake's folder")
    stamp_args.add_argument(
        "--stamp",
        type=_parse_timestamp,
        required=True,
        help="the run's time, such as 2026-07-01T12:00",
    )
    output_args.add_argument("--out", help="a new folder for the result")
    filter_args.add_argument("--region")
    filter_args.add_argument("--status")
    filter_args.add_argument("--first-day", type=date.fromisoformat)
    filter_args.add_argument("--last-day", type=date.fromisoformat)
    filter_args.add_argument(
        "--search", help="a fragment of the shipment id; _ and %% are wildcards"
    )

    add_command("attach", _attach, lake_args).add_argument(
        "feed", help="a folder with the three raw_* tables"
    )
    run_parser = add_command("run", _run, lake_args, stamp_args)
    run_parser.add_argument(
        "--delivery", help="a folder with the three incoming_* tables"
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse batches that hold a shipment without an id",
    )
    add_command("load-gold", _load_gold, lake_args)
    add_command("backfill", _backfill, lake_args, stamp_args).add_argument(
        "--delivery", required=True
    )
    rollback_parser = add_command("roll-back", _roll_back, lake_args, stamp_args)
    rollback_parser.add_argument(
        "--first",
        type=_parse_timestamp,
        required=True,
        help="when the first broken batch landed",
    )
    rollback_parser.add_argument(
        "--last", type=_parse_timestamp, required=True, help="when the last one did"
    )
    add_command("publish-names", _publish_catalog, lake_args, prefix_args)
    add_command("changes", _publish_changes, lake_args)
    add_command("summarise", _summarise, lake_args)
    add_command("compact", _compact, lake_args).add_argument(
        "--before", type=_parse_timestamp, required=True
    )
    stream_parser = add_command("stream", _stream, lake_args)
    stream_parser.add_argument("job", choices=STREAM_WRITERS)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    await_parser = add_command("await-carriers", _await_carriers, lake_args)
    await_parser.add_argument(
        "shipments", help="the folder in which raw shipment files land"
    )
    await_parser.add_argument(
        "carriers", help="the folder in which raw carrier files land"
    )
    await_parser.add_argument(
        "--final",
        action="store_true",
        help="no more files will come: release all held reports",
    )
    add_command("inspect", _inspect, lake_args)
    add_command("expired", _list_expired, lake_args).add_argument(
        "--keep-versions", type=int, required=True
    )
    add_command("dashboard", _dashboard, lake_args, filter_args, output_args)
    add_command("export", _export, lake_args, filter_args).add_argument("out")
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument("query", type=_resolve_query)
    query_parser.add_argument("feed")

    database_jobs = add_command("database", _database).add_subparsers(
        required=True, metavar="JOB"
    )

    def add_database_job(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = database_jobs.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            parents=[*parents, prefix_args],
        )
        subparser.set_defaults(job=job)
        return subparser

    add_database_job("check", _check_database)
    add_database_job("inspect", _inspect_database)
    add_database_job("land", _land_in_database).add_argument("delivery")
    add_database_job("run", _run_through_database, lake_args, stamp_args).add_argument(
        "--delivery"
    )
    add_database_job("load-gold", _load_gold_from_database, lake_args)
    return parser
