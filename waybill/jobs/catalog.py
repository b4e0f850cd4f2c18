"""Register the layer tables and cleaning functions in the Spark catalog for use in any SQL session.

Each table is a persistent view over the files of one committed version. Jobs update the views after
committing, and only once gold is in sync with silver, so a view never exposes an incomplete run.

Spark only gets bucketing metadata from the catalog. The views therefore read bucketed parts through
external tables in a dedicated schema, which lets SQL join bronze, silver and gold without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import SparkSession

from waybill.functions.registry import SQL_FUNCTIONS, function_definition
from waybill.jobs.loads import is_gold_stale
from waybill.sources.lake import (
    Transaction,
    Lake,
    TablePart,
    Snapshot,
    register_bucketed_table,
)
from waybill.tables import GOLD_SHIPMENTS, LAYER_TABLES, Table

SCHEMAS = ("raw", "bronze", "silver", "golden")
VIEW_NAMES = {table: table.name for table in LAYER_TABLES} | {
    GOLD_SHIPMENTS: "golden.obt_shipments"
}
PARTS_SCHEMA = "waybill_parts"
_PART_TABLE_PATTERN = re.compile(r"part_[0-9a-f]{32}")
_CATALOG_PREFIX_KEY = "catalog_prefix"


def publish_names(lake: Lake, prefix: str = "") -> None:
    """Register the ten persistent views and the silver SQL functions, prepending ``prefix`` to each schema name."""
    if not re.fullmatch(r"([A-Za-z_][A-Za-z0-9_]*)?", prefix):
        raise ValueError(f"{prefix!r} cannot begin the name of a schema")
    for schema in SCHEMAS:
        _create_schema(lake, prefix, schema)
    for sql_function in SQL_FUNCTIONS:
        lake.spark.sql(
            f"CREATE OR REPLACE FUNCTION {prefix}silver.{function_definition(sql_function)}"
        )
    with publishing_layers(lake) as txn:
        txn.marks[_CATALOG_PREFIX_KEY] = prefix


@contextmanager
def publishing_layers(lake: Lake) -> Iterator[Transaction]:
    """Wrap ``Lake.publishing`` for a job's last step, then refresh any registered views unless gold is stale."""
    with lake.publishing() as txn:
        yield txn
    if _CATALOG_PREFIX_KEY in txn.marks and not is_gold_stale(txn):
        _create_schema(lake, txn.marks[_CATALOG_PREFIX_KEY], PARTS_SCHEMA)
        _update_views(txn, txn.marks[_CATALOG_PREFIX_KEY])


def _create_schema(lake: Lake, prefix: str, schema: str) -> None:
    location = str(lake.root / f"_schemas/{schema}")
    lake.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {prefix}{schema} LOCATION :folder",
        args={"folder": location},
    )


def _update_views(snapshot: Snapshot, prefix: str) -> None:
    spark = snapshot.spark
    schema = prefix + PARTS_SCHEMA
    table_names = (
        row.tableName for row in spark.sql(f"SHOW TABLES IN {schema}").collect()
    )
    registered_tables = {
        f"{schema}.{name}"
        for name in table_names
        if _PART_TABLE_PATTERN.fullmatch(name)
    }
    bucketed_parts = (
        (table, part)
        for table in VIEW_NAMES
        for part in _non_empty_parts(snapshot, table)
        if part.buckets
    )
    required_tables = {
        _part_source_sql(prefix, part): (table, part) for table, part in bucketed_parts
    }
    new_tables = required_tables.keys() - registered_tables
    for source in new_tables:
        register_bucketed_table(spark, source, *required_tables[source])
    if new_tables:
        # Keep the tables that the current views reference, as in-flight queries may still be resolving them.
        current_ddl = "".join(
            _view_sql(spark, prefix + name)
            for table, name in VIEW_NAMES.items()
            if table.bucketed
        )
        for source in registered_tables - required_tables.keys():
            if source not in current_ddl:
                spark.sql(f"DROP TABLE IF EXISTS {source}")
    for table, name in VIEW_NAMES.items():
        view = prefix + name
        query = _union_parts_sql(
            prefix, table.public, _non_empty_parts(snapshot, table)
        )
        # Use ALTER VIEW because replacing a view briefly removes it from the catalog.
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )


def _view_sql(spark: SparkSession, view: str) -> str:
    return (
        spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
        if spark.catalog.tableExists(view)
        else ""
    )


def _non_empty_parts(snapshot: Snapshot, table: Table) -> list[TablePart]:
    return [part for part in snapshot.parts.get(table.name, ()) if part.size]


def _part_source_sql(prefix: str, part: TablePart) -> str:
    if part.buckets:
        return (
            f"{prefix}{PARTS_SCHEMA}.part_{sha256(part.path.encode()).hexdigest()[:32]}"
        )
    return "parquet.`" + part.path.replace("`", "``") + "`"


def _union_parts_sql(prefix: str, table: Table, parts: list[TablePart]) -> str:
    if not parts:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in table.types.items())} LIMIT 0"
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    selects = []
    for index, part in enumerate(parts):
        later_patches = (
            later_part for later_part in parts[index + 1 :] if later_part.is_patch
        )
        anti_joins = "".join(
            f" ANTI JOIN {_part_source_sql(prefix, patch)} USING ({table.key})"
            for patch in later_patches
        )
        # Stored keys are never null. The filter works around Spark 4.1 misgrouping a union of bare bucketed scans.
        where_clause = f" WHERE {table.key} IS NOT NULL" if part.buckets else ""
        selects.append(
            f"SELECT {columns} FROM {_part_source_sql(prefix, part)}{anti_joins}{where_clause}"
        )
    return " UNION ALL ".join(selects)
