"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.crosscheck import with_layer_ctes
from waybill.sources.feed import FILE_NAMES


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Register a feed's tables as DuckDB views and run a self-contained query against them."""
    with duckdb.connect() as connection:
        for name in FILE_NAMES.values():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def query_layers(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the layer CTEs and return its rows."""
    return _to_tuples(run_duckdb_query(data_dir, with_layer_ctes(query)))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order. Floats use a tolerance because summation order affects rounding."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra: {actual_rows[len(expected_rows):][:3]}, missing: {expected_rows[len(actual_rows):][:3]}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def non_floats_first(row: tuple) -> tuple[list[str], list[str]]:
        return [repr(v) for v in row if not isinstance(v, float)], [
            repr(v) for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=non_floats_first,
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11) or (math.isnan(a) and math.isnan(b))
    return a == b
