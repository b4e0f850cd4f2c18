"""Read the shipping feed's Parquet tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waybill import tables
from waybill.tables import Table

FILE_NAMES = {
    tables.RAW_SHIPMENTS: "raw_shipments",
    tables.RAW_CARRIERS: "raw_carriers",
    tables.RAW_WAREHOUSES: "raw_warehouses",
    tables.INCOMING_SHIPMENTS: "incoming_shipments",
    tables.INCOMING_CARRIERS: "incoming_carriers",
    tables.INCOMING_WAREHOUSES: "incoming_warehouses",
}


@dataclass(frozen=True)
class IncomingBatch:
    """A batch that has not been ingested yet. Records with a higher line_no come later in the batch."""

    shipments: DataFrame
    carriers: DataFrame
    warehouses: DataFrame


@dataclass(frozen=True)
class Feed:
    """Reader for a feed directory: ``raw_*`` tables hold ingested data, ``incoming_*`` tables the next batch."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{FILE_NAMES[table]}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def shipments(self) -> DataFrame:
        return self.read(tables.RAW_SHIPMENTS)

    def carriers(self) -> DataFrame:
        return self.read(tables.RAW_CARRIERS)

    def warehouses(self) -> DataFrame:
        return self.read(tables.RAW_WAREHOUSES)

    def incoming_shipments(self) -> DataFrame:
        return self.read(tables.INCOMING_SHIPMENTS)

    def incoming_carriers(self) -> DataFrame:
        return self.read(tables.INCOMING_CARRIERS)

    def incoming_warehouses(self) -> DataFrame:
        return self.read(tables.INCOMING_WAREHOUSES)

    def delivery(self) -> IncomingBatch:
        return IncomingBatch(
            self.incoming_shipments(),
            self.incoming_carriers(),
            self.incoming_warehouses(),
        )
