"""Change data feed for gold. A run updates every row's load timestamp, so timestamps cannot identify changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.plans.gold import with_region
from waybill.sources.lake import Lake, Snapshot
from waybill.tables import (
    GOLD_SHIPMENTS,
    SILVER_SHIPMENTS,
    SILVER_WAREHOUSES,
    LOAD_TIMESTAMP_SCHEMA,
    Table,
)

_VALUE_TYPES = {
    name: dtype
    for name, dtype in GOLD_SHIPMENTS.public.types.items()
    if name not in ("shipment_id", *LOAD_TIMESTAMP_SCHEMA)
}
_LAST_VERSION_KEY = "change_feed_version"

GOLD_CHANGES = Table(
    "feeds.gold_changes",
    {
        "shipment_id": "string",
        "change_type": "string",
        "changed_columns": "string",
        **{
            f"{prefix}_{name}": dtype
            for name, dtype in _VALUE_TYPES.items()
            for prefix in ("old", "new")
        },
        **LOAD_TIMESTAMP_SCHEMA,
    },
)
DIMENSION_CHANGES = ("old_carrier_name", "new_carrier_name", "old_region", "new_region")


def gold_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows inserted or updated in ``new_df`` relative to ``old_df``, with their old and new values."""
    before_df = old_df.selectExpr(
        "shipment_id",
        "true AS existed",
        *(f"{name} AS old_{name}" for name in _VALUE_TYPES),
    )
    after_df = new_df.selectExpr(
        "shipment_id", "copied_at", *(f"{name} AS new_{name}" for name in _VALUE_TYPES)
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.expr(f"if(old_{name} <=> new_{name}, NULL, '{name}')")
            for name in _VALUE_TYPES
        ),
    )
    joined_df = after_df.join(before_df, "shipment_id", "left").withColumns(
        {
            "change_type": F.when(F.col("existed"), "update").otherwise("insert"),
            "changed_columns": F.when(F.col("existed"), changed_columns),
        }
    )
    return GOLD_CHANGES.conform(
        joined_df.where(~F.col("changed_columns").eqNullSafe(""))
    )


def stale_rows(snapshot: Snapshot) -> DataFrame:
    """Return the changes a full reload would make to gold, such as regions that arrived after a row was loaded."""
    expected_df = with_region(
        snapshot.read(SILVER_SHIPMENTS), snapshot.read(SILVER_WAREHOUSES)
    )
    return gold_changes(snapshot.read(GOLD_SHIPMENTS), expected_df)


def publish_changes(lake: Lake, since_version: int | None = None) -> DataFrame:
    """Append gold's changes since ``since_version`` (default: since the last call) to the feed and return them."""
    with lake.publishing() as txn:
        old_snapshot = lake.snapshot(
            txn.marks.get(_LAST_VERSION_KEY, 0)
            if since_version is None
            else since_version
        )
        txn.marks[_LAST_VERSION_KEY] = txn.published.version
        gold_dfs = old_snapshot.read(GOLD_SHIPMENTS), txn.read(GOLD_SHIPMENTS)
        return txn.append(
            GOLD_CHANGES,
            gold_changes(*gold_dfs).unionByName(_find_deleted_rows(*gold_dfs), True),
        )


def _find_deleted_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return delete records for shipments removed by a rollback. They have no new values or load timestamp."""
    old_value_exprs = (f"{name} AS old_{name}" for name in _VALUE_TYPES)
    return old_df.join(new_df, "shipment_id", "left_anti").selectExpr(
        "shipment_id", "'delete' AS change_type", *old_value_exprs
    )
