"""Builders for small test datasets. All rows, including the corrupted values, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waybill import tables
from waybill.sources.feed import FILE_NAMES
from waybill.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(
    types: Mapping[str, str], rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing keys become null."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()])
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows],
        schema,
    )


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """A DataFrame with the columns of a table, or of a text such as "k string, v bigint"."""
    types = (
        schema.types
        if isinstance(schema, Table)
        else dict(column.split() for column in schema.split(","))
    )
    return spark.createDataFrame(
        make_arrow_table(types, rows), Table("test.rows", types).ddl
    )


def write_feed(output_dir: Path, rows_by_table: Mapping[Table, list]) -> str:
    for table, name in FILE_NAMES.items():
        pq.write_table(
            make_arrow_table(table.types, rows_by_table.get(table, [])),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def day(day_number: float) -> datetime:
    """Convert a day number to a timestamp. Day 1 is midnight on 2026-03-01; a fraction sets the time of day."""
    return datetime(2026, 3, 1) + timedelta(days=day_number - 1)


def make_report(
    arrival_no: int,
    landed_day: float,
    shipment_id: str | None,
    status: str = "PENDING",
    **overrides,
) -> dict:
    """Build a raw shipment row."""
    defaults = {
        "carrier_id": "C1",
        "warehouse_id": "W1",
        "ship_date": "2026-03-01",
        "weight": 10.0,
    }
    ingest_metadata = {"arrival_no": arrival_no, "landed_at": day(landed_day)}
    return {
        **ingest_metadata,
        "shipment_id": shipment_id,
        "status": status,
        **defaults,
        **overrides,
    }


_EDGE_CASE_IDS = [
    *(None, "", " ", "shp-a07", "SHP-A07 ", "SHP-a\n7"),
    *("SHP-A\U0001f4e67", "\uffee", "\U0001f69a", "a\0b", "a\0c"),
]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "2026",
        "2026-03",
        "2026-02-30",
        "0000-01-01",
        "2026-03/09",
        "26-03-09",
        "2026-03-09 junk",
    ),
    *(
        "2026-03-09\n",
        "\t2026-03-09",
        "2026-03-09 24:00",
        "2026-03-09  10:00",
        "２０２６-０３-０９",
        "Sept 3, 2026",
    ),
    *(
        "0001-01-01",
        "1500-02-28",
        "9999-12-01",
        "2025-12-28",
        "2027-03-01",
        "2026-07-01",
        " mAy 5, 2026 23:59:59 ",
    ),
]
_DATE_FORMATS = ["%Y-%m-%d"] * 5 + [
    "%Y/%m/%d",
    "%m-%d-%Y",
    "%m/%d/%Y 17:30",
    "%Y%m%d",
    "%B %d, %Y",
    "%Y-%m-%dT08:15:00",
]
_STATUSES = [
    *["DELIVERED"] * 8,
    *["PENDING", "in transit", "FAIL"] * 3,
    *(
        None,
        "",
        " ",
        "FAILED",
        "fail\n",
        "fAiL",
        "faİl",
        "İn",
        " Delivered",
        "déposé",
        "配達済み",
        "D" * 40_000,
    ),
]
_EDGE_CASE_WEIGHTS = [
    None,
    0.0,
    -0.0,
    -99.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.01,
    0.123456789,
    250_000.0,
    1e16,
]
_CARRIER_NAMES = [
    *(
        None,
        "",
        "  ",
        "Windhlow Cargo",
        " WINDHLOW CARGO ",
        "Winhlow Cargo",
        "Wnhlow Crgo",
        "Windhlow_Cargo~",
    ),
    *(
        "Fedrane c/o Windhlow",
        "Marigoldane Vans",
        "Marigldane Vans",
        "MaersK Line",
        "Maersk Line",
        "O'Pöst\\e",
    ),
    *(
        "Brimvale",
        "Brimval",
        "Brimva",
        "Brimv",
        "ups",
        "up",
        "\U0001f69a Vans",
        "\uffee Vans",
    ),
    "Agent " + "for depot " * 120,
]
_REGIONS = ["Saltmere", "Highfell"] * 3 + [
    None,
    None,
    "",
    "All",
    "saltmere",
    "Highfell ",
    "C\xf4te",
    "Co\u0302te",
]


def make_edge_case_tables() -> dict[Table, list]:
    """Build an edge-case feed that meets only the minimal guarantees of a real one.

    Arrival numbers are not ordered by landing time, and line numbers span 64 bits. Rows land exactly
    on job cutoffs, after the run timestamps, and during a daylight saving time transition.
    """
    rng = random.Random(7)
    timestamps = [datetime(2026, 1, 1) + timedelta(hours=84 * n) for n in range(54)]
    timestamps += [datetime(2026, month, 1) for month in (2, 4, 6, 7)]
    timestamps += [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 7, 1, 12),
        datetime(2026, 6, 1, 0, 0, 0, 1),
    ]
    carrier_ids = [None, "", "c1", "C1 ", *(f"C{n}" for n in range(36))]
    warehouse_ids = [None, "", "W1 ", *(f"W{n}" for n in range(16))]

    def maybe_edge_case(
        edge_cases: list, default: object, probability: float = 0.15
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_shipment() -> tuple:
        ship_date = date(2026, 1, 1) + timedelta(days=rng.randrange(184))
        delivery_date = ship_date + timedelta(days=rng.randrange(-2, 9))
        return (
            maybe_edge_case(
                _EDGE_CASE_IDS,
                maybe_edge_case(["SHP-STUCK"], f"SHP-A{rng.randrange(500):03}"),
                0.08,
            ),
            maybe_edge_case([None, "", "ORD-STANDING"], f"ORD-{rng.randrange(2_500)}"),
            maybe_edge_case(["C1", "C-UNLISTED"], rng.choice(carrier_ids)),
            maybe_edge_case(["W1", "W-UNLISTED"], rng.choice(warehouse_ids)),
            maybe_edge_case(
                _EDGE_CASE_DATES, ship_date.strftime(rng.choice(_DATE_FORMATS))
            ),
            maybe_edge_case(
                [*_EDGE_CASE_DATES, *[None] * 10],
                delivery_date.strftime(rng.choice(_DATE_FORMATS)),
            ),
            rng.choice(_STATUSES),
            maybe_edge_case(_EDGE_CASE_WEIGHTS, rng.randrange(500, 9_000) / 100),
        )

    def make_carrier() -> tuple:
        return rng.choice(carrier_ids), rng.choice(_CARRIER_NAMES)

    def make_warehouse() -> tuple:
        return rng.choice(warehouse_ids), rng.choice(_REGIONS)

    def to_raw_rows(records: list[tuple]) -> list[tuple]:
        records = records + rng.choices(records, k=len(records) // 8)
        arrival_numbers = rng.sample(range(-(1 << 40), 1 << 62), len(records))
        rows = [
            (arrival_no, rng.choice(timestamps), *row)
            for arrival_no, row in zip(arrival_numbers, records)
        ]
        rows += rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def to_incoming_rows(records: list[tuple], bound: int) -> list[tuple]:
        return [
            (line_no, *row)
            for line_no, row in zip(
                rng.sample(range(-bound, bound), len(records)), records
            )
        ]

    return {
        tables.RAW_SHIPMENTS: to_raw_rows([make_shipment() for _ in range(1_200)]),
        tables.RAW_CARRIERS: to_raw_rows([make_carrier() for _ in range(70)]),
        tables.RAW_WAREHOUSES: to_raw_rows([make_warehouse() for _ in range(35)]),
        tables.INCOMING_SHIPMENTS: to_incoming_rows(
            [make_shipment() for _ in range(200)], (1 << 62) - 1
        ),
        tables.INCOMING_CARRIERS: to_incoming_rows(
            [make_carrier() for _ in range(50)], 1_000
        ),
        tables.INCOMING_WAREHOUSES: to_incoming_rows(
            [make_warehouse() for _ in range(30)], 1 << 36
        ),
    }


def make_skewed_tables() -> dict[Table, list]:
    """Skew the edge-case feed with a hot shipment key, landing mostly in one batch, and many duplicates of one row."""
    rng = random.Random(9)
    base_tables = make_edge_case_tables()
    reports = [
        row for row in base_tables[tables.RAW_SHIPMENTS] if len(row[8] or "") < 100
    ]
    hot_key_rows = [
        (
            -(1 << 41) - i,
            rng.choice([day(9), day(9), rng.choice(reports)[1]]),
            "SHP-STUCK",
            *row[3:],
        )
        for i, row in enumerate(
            rng.choices(reports[:3], k=10_000) + rng.choices(reports, k=20_000)
        )
    ]
    duplicates = [
        (
            -(1 << 42),
            day(70),
            "SHP-COPIED",
            "ORD-1",
            "C-UNLISTED",
            "W1",
            "2026-05-01",
            None,
            "PENDING",
            1.5,
        )
    ]
    return base_tables | {
        tables.RAW_SHIPMENTS: base_tables[tables.RAW_SHIPMENTS]
        + hot_key_rows
        + duplicates * 20_000
    }
