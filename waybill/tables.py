"""Table schemas and keys for the raw, bronze, silver and gold layers.

Raw stores every report as received. Bronze stores one uncleaned row per key. Silver is typed and
cleaned. Gold has one denormalized row per shipment and is the dashboard's only input.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """Schema and storage layout of a table named ``layer.name``.

    ``bucketed`` tables are stored hash-partitioned by key, so joins and aggregations on the key
    avoid shuffling them. ``sort_by`` sorts the rows within each bucket, which lets filters skip pages.
    ``internal`` columns are used by the jobs and the dashboard but excluded from user-facing output.
    """

    name: str
    types: Mapping[str, str]
    key: str | None = None
    bucketed: bool = False
    sort_by: str | None = None
    internal: tuple[str, ...] = ()

    @property
    def public(self) -> Table:
        """This table without its internal columns."""
        return replace(
            self,
            types={
                column: dtype
                for column, dtype in self.types.items()
                if column not in self.internal
            },
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


# Source fields. Any value may be null, duplicated or malformed.
SHIPMENT_VALUES_SCHEMA = {
    "order_id": "string",
    "carrier_id": "string",
    "warehouse_id": "string",
    "ship_date": "string",
    "delivery_date": "string",
    "status": "string",
    "weight": "double",
}
SHIPMENT_SCHEMA = {"shipment_id": "string", **SHIPMENT_VALUES_SCHEMA}
CARRIER_SCHEMA = {"carrier_id": "string", "carrier_name": "string"}
WAREHOUSE_SCHEMA = {"warehouse_id": "string", "region": "string"}

# Metadata added at ingestion. Raw rows with the same arrival_no are duplicates.
ARRIVAL_SCHEMA = {"arrival_no": "bigint", "landed_at": "timestamp_ntz"}
LINE_SCHEMA = {"line_no": "bigint"}
LOAD_TIMESTAMP_SCHEMA = {"copied_at": "timestamp_ntz"}
# When a shipment was last reported. Needed because all shipments in a run share the same load timestamp.
LAST_REPORTED_SCHEMA = {"landed_at": "timestamp_ntz"}

# Ordering columns for raw rows and for rows within an incoming batch that has not landed yet, respectively.
ARRIVAL_ORDER = ("landed_at", "arrival_no")
LINE_ORDER = ("line_no",)

INCOMING_CARRIERS = Table("incoming.carriers", LINE_SCHEMA | CARRIER_SCHEMA)
INCOMING_WAREHOUSES = Table("incoming.warehouses", LINE_SCHEMA | WAREHOUSE_SCHEMA)
INCOMING_SHIPMENTS = Table("incoming.shipments", LINE_SCHEMA | SHIPMENT_SCHEMA)

RAW_CARRIERS = Table("raw.dim_carriers", ARRIVAL_SCHEMA | CARRIER_SCHEMA)
RAW_WAREHOUSES = Table("raw.dim_warehouses", ARRIVAL_SCHEMA | WAREHOUSE_SCHEMA)
RAW_SHIPMENTS = Table("raw.fact_shipments", ARRIVAL_SCHEMA | SHIPMENT_SCHEMA)
# Reports moved out of the raw layer by compaction.
ARCHIVED_SHIPMENTS = Table("archive.fact_shipments", RAW_SHIPMENTS.types)

BRONZE_CARRIERS = Table("bronze.dim_carriers", CARRIER_SCHEMA, key="carrier_id")
BRONZE_WAREHOUSES = Table("bronze.dim_warehouses", WAREHOUSE_SCHEMA, key="warehouse_id")
# Bronze stores the latest report's arrival metadata so that a stale, out-of-order report cannot overwrite it.
BRONZE_SHIPMENTS = Table(
    "bronze.fact_shipments",
    SHIPMENT_SCHEMA | LOAD_TIMESTAMP_SCHEMA | ARRIVAL_SCHEMA,
    key="shipment_id",
    bucketed=True,
    sort_by="shipment_id",
    internal=tuple(ARRIVAL_SCHEMA),
)

SILVER_CARRIERS = Table(
    "silver.dim_carriers",
    {"carrier_name": "string"} | LOAD_TIMESTAMP_SCHEMA,
    key="carrier_name",
)
SILVER_WAREHOUSES = Table(
    "silver.dim_warehouses",
    WAREHOUSE_SCHEMA | LOAD_TIMESTAMP_SCHEMA,
    key="warehouse_id",
)
SILVER_SHIPMENTS = Table(
    "silver.fact_shipments",
    {
        "shipment_id": "string",
        "order_id": "string",
        "carrier_name": "string",
        "warehouse_id": "string",
        "ship_date": "date",
        "delivery_date": "date",
        "status": "string",
        "weight": "double",
        **LOAD_TIMESTAMP_SCHEMA,
        **LAST_REPORTED_SCHEMA,
    },
    key="shipment_id",
    bucketed=True,
    internal=tuple(LAST_REPORTED_SCHEMA),
)

GOLD_SHIPMENTS = Table(
    "gold.shipments",
    {
        "shipment_id": "string",
        "order_id": "string",
        "warehouse_id": "string",
        "ship_date": "date",
        "delivery_date": "date",
        "status": "string",
        "weight": "double",
        "carrier_name": "string",
        "region": "string",
        **LOAD_TIMESTAMP_SCHEMA,
        **LAST_REPORTED_SCHEMA,
    },
    key="shipment_id",
    bucketed=True,
    internal=tuple(LAST_REPORTED_SCHEMA),
    sort_by="ship_date",
)

# Rows with a null key cannot be loaded into bronze. They are quarantined here with their arrival metadata or line number.
REJECTED_CARRIERS = Table(
    "rejects.keyless_carriers", ARRIVAL_SCHEMA | LINE_SCHEMA | CARRIER_SCHEMA
)
REJECTED_WAREHOUSES = Table(
    "rejects.keyless_warehouses", ARRIVAL_SCHEMA | LINE_SCHEMA | WAREHOUSE_SCHEMA
)
REJECTED_SHIPMENTS = Table(
    "rejects.keyless_shipments", ARRIVAL_SCHEMA | SHIPMENT_SCHEMA
)

RAW = (RAW_CARRIERS, RAW_WAREHOUSES, RAW_SHIPMENTS)
BRONZE = (BRONZE_CARRIERS, BRONZE_WAREHOUSES, BRONZE_SHIPMENTS)
SILVER = (SILVER_CARRIERS, SILVER_WAREHOUSES, SILVER_SHIPMENTS)
LAYER_TABLES = (*RAW, *BRONZE, *SILVER, GOLD_SHIPMENTS)
