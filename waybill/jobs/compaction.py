"""Compact raw shipments by archiving old, superseded records."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import timestamp_ntz_literal
from waybill.jobs.catalog import publishing_layers
from waybill.operators.constraints import ConstraintViolation
from waybill.operators.lookup import lookup
from waybill.plans.bronze import current_shipments, landed_before
from waybill.session import use_small_splits
from waybill.sources.lake import Transaction, Lake
from waybill.sources.scratch import materialize
from waybill.tables import ARCHIVED_SHIPMENTS, ARRIVAL_ORDER, RAW_SHIPMENTS, Table

LAST_COMPACTION = Table(
    "audit.last_compaction",
    {
        "landed_month": "date",
        "rows_before": "bigint",
        "rows_kept": "bigint",
        "rows_archived": "bigint",
    },
)

# Exact duplicates match on every column, so only the file path and row index distinguish them.
_ROW_POSITION_EXPRS = {
    "file": "xxhash64(_metadata.file_path)",
    "stretch": "_metadata.row_index div 64",
    "bit": "shiftleft(1L, int(_metadata.row_index % 64))",
}


def with_superseded_flag(raw_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``is_superseded`` to a scan of raw shipment files.

    The flag is false for all rows landed at or after ``cutoff``, and for one copy of each shipment's
    latest record. The latest records are computed once, from IDs and ingestion metadata only, and
    joined back as bitmaps with one bit per stored row, so a hot shipment key cannot skew the join.
    """
    indexed_df = raw_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _ROW_POSITION_EXPRS.items())
    )
    latest_df = landed_before(
        current_shipments(indexed_df, (*ARRIVAL_ORDER, *_ROW_POSITION_EXPRS)), cutoff
    )
    bitmaps_df = latest_df.groupBy("file", "stretch").agg(
        F.bit_or("bit").alias("winners")
    )
    joined_df = lookup(
        indexed_df,
        materialize(bitmaps_df, "winner-bitmaps"),
        "file",
        "stretch",
        spread_by="bit",
    )
    is_bit_unset = F.zeroifnull("winners").bitwiseAND(F.col("bit")) == 0
    return joined_df.withColumn(
        "is_superseded",
        (F.col("landed_at") < timestamp_ntz_literal(cutoff)) & is_bit_unset,
    )


def compact_raw(lake: Lake, cutoff: datetime) -> DataFrame:
    """Archive superseded rows landed before ``cutoff`` and return the reconciled row counts per month."""
    with use_small_splits(lake.spark), publishing_layers(lake) as txn:
        if not txn.was_written(RAW_SHIPMENTS):
            return LAST_COMPACTION.empty(lake.spark)
        flagged_df = with_superseded_flag(txn.read(RAW_SHIPMENTS), cutoff)
        counts_df = move_reports(
            txn, RAW_SHIPMENTS, ARCHIVED_SHIPMENTS, flagged_df, F.col("is_superseded")
        )
        return txn.replace(
            LAST_COMPACTION, counts_df.withColumnRenamed("rows_moved", "rows_archived")
        )


def move_reports(
    txn: Transaction, source: Table, target: Table, df: DataFrame, condition: Column
) -> DataFrame:
    """Move rows matching ``condition`` from ``source`` to ``target`` and return the row counts per month.

    Raises ``ConstraintViolation`` unless ``rows_before`` equals ``rows_kept + rows_moved`` for every month.
    """
    # Record the maximum arrival number first so that it is never reused.
    txn.greatest(source, "arrival_no")
    before_df = txn.read(source)
    retained_df, moved_df = txn.move(source, target, df, condition)
    counts_df = materialize(
        _monthly_counts(
            rows_before=before_df, rows_kept=retained_df, rows_moved=moved_df
        ),
        "balance",
    )
    if mismatch := counts_df.where("rows_before <> rows_kept + rows_moved").first():
        raise ConstraintViolation(
            f"moving reports out of {source.name} would lose or repeat rows: {mismatch}"
        )
    return counts_df


def _monthly_counts(**dfs: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("landed_at"), "month").alias("landed_month")
    tagged_df = reduce(
        DataFrame.union,
        (df.select(month, F.lit(name).alias("tag")) for name, df in dfs.items()),
    )
    return tagged_df.groupBy("landed_month").agg(
        *(F.count_if(F.col("tag") == name).alias(name) for name in dfs)
    )
