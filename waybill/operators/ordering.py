"""Row numbers and running totals over a global ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize


def sort_report(report: DataFrame, *order: Column) -> DataFrame:
    """Sort a final report and add its row numbers as sort_no.

    This runs in a single task, so use it only on small results, such as per-carrier or per-region
    aggregates or the output of a limit.
    """
    return report.withColumn(
        "sort_no", F.row_number().over(Window.orderBy(*order))
    ).orderBy("sort_no")


def with_running_total(
    df: DataFrame, output_col: str, value: Column, *, order: str, block: Column
) -> DataFrame:
    """Add the inclusive running total of ``value``, ordered by the unique column ``order``.

    ``block`` must be non-decreasing in ``order``. Blocks are summed in parallel, and only their
    totals are shuffled to a single partition.
    """
    with_block = df.withColumn("_block", block)
    block_totals = with_block.groupBy("_block").agg(F.sum(value).alias("_total"))
    preceding_total = F.sum("_total").over(Window.orderBy("_block")) - F.col("_total")
    offsets = materialize(
        block_totals.select("_block", preceding_total.alias("_offset")), "block-offsets"
    )
    block_running_total = F.sum(value).over(Window.partitionBy("_block").orderBy(order))
    with_offsets = lookup(with_block, offsets, "_block", spread_by=order)
    return with_offsets.withColumn(
        output_col, F.col("_offset") + block_running_total
    ).drop("_block", "_offset")
