"""Skew-tolerant lag, lead and row numbering over each key's reports.

A window partitioned by key would send all reports of a hot key to one task. Instead, hot keys are
detected by sampling and split into slices of consecutive reports. Windows run within each slice, and
a table with one row per slice carries values across slice boundaries. Sampling only determines the
split points, so results are always exact. All other keys use a regular window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize
from waybill.tables import ARRIVAL_ORDER

MIN_SLICE_ROWS = 2_000
_SAMPLES_PER_PARTITION = 16
_MAX_SAMPLES = 100_000
_HOT_KEY_MIN_SAMPLES = 4


@dataclass(frozen=True)
class Timelines:
    """Raw reports grouped by ``key`` and ordered by arrival, excluding duplicates and null keys."""

    key: str
    short: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, reports: DataFrame, key: str, min_slice_rows: int = MIN_SLICE_ROWS
    ) -> Timelines:
        split_points = _sample_split_points(reports, key, min_slice_rows)
        reports = reports.where(F.col(key).isNotNull())
        sliced = None
        if split_points:
            is_hot_key = F.col(key).isin(sorted({point[key] for point in split_points}))
            # Split points cannot separate duplicates, so deduplicate first, on the map side of the shuffle.
            deduplicated = reports.where(is_hot_key).distinct()
            sliced = materialize(
                deduplicated.withColumn(
                    "_slice", _find_slice_index(deduplicated, key, split_points)
                ),
                "long-timelines",
            )
            reports = reports.where(~is_hot_key)
        is_duplicate = (
            F.lag("arrival_no")
            .over(_arrival_order_window(key))
            .eqNullSafe(F.col("arrival_no"))
        )
        return cls(
            key,
            reports.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy"),
            sliced,
        )

    def rows(self) -> DataFrame:
        return (
            self.short
            if self.sliced is None
            else self.short.unionByName(self.sliced.drop("_slice"))
        )

    def where(self, condition: Column) -> Timelines:
        """Filter the reports; subsequent window operations see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return Timelines(self.key, self.short.where(condition), sliced)

    def with_previous(self, output_col: str, value: Column) -> Timelines:
        """Add ``value`` from the key's previous report, or null for the first report."""
        return self._with_neighbour(output_col, value, F.lag, F.max_by)

    def with_next(self, output_col: str, value: Column) -> Timelines:
        """Add ``value`` from the key's next report, or null for the last report."""
        return self._with_neighbour(output_col, value, F.lead, F.min_by)

    def with_number(self, output_col: str) -> Timelines:
        """Add a 1-based row number within each key."""
        return self._with_column(
            output_col,
            whole=lambda window: F.row_number().over(window).cast("bigint"),
            summary=F.count("*"),
            carry=lambda window: F.sum("_summary").over(window) - F.col("_summary"),
            stitched=lambda window: F.row_number().over(window) + F.col("_carry"),
        )

    def _with_neighbour(
        self,
        output_col: str,
        value: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> Timelines:
        # Wrap in a struct to distinguish a null value from a missing neighbour within the slice.
        wrapped = F.struct(value.alias("value"))
        return self._with_column(
            output_col,
            whole=lambda window: offset_fn(value).over(window),
            summary=boundary_agg(wrapped, F.struct(*ARRIVAL_ORDER)),
            carry=lambda window: offset_fn("_summary").over(window),
            stitched=lambda window: F.coalesce(
                offset_fn(wrapped).over(window), F.col("_carry")
            )["value"],
        )

    def _with_column(
        self,
        output_col: str,
        whole: Callable[[WindowSpec], Column],
        summary: Column,
        carry: Callable[[WindowSpec], Column],
        stitched: Callable[[WindowSpec], Column],
    ) -> Timelines:
        """Add a window column. Unsliced keys use ``whole``. For hot keys, ``summary`` aggregates each slice,
        ``carry`` derives the values passed between slices, and ``stitched`` applies them to the rows.
        """
        unsliced = self.short.withColumn(
            output_col, whole(_arrival_order_window(self.key))
        )
        if self.sliced is None:
            return Timelines(self.key, unsliced, None)
        summaries = self.sliced.groupBy(self.key, "_slice").agg(
            summary.alias("_summary")
        )
        carry_expr = carry(Window.partitionBy(self.key).orderBy("_slice")).alias(
            "_carry"
        )
        carry_values = materialize(
            summaries.select(self.key, "_slice", carry_expr), "slice-carries"
        )
        joined = lookup(
            self.sliced, carry_values, self.key, "_slice", spread_by="arrival_no"
        )
        sliced = joined.withColumn(
            output_col, stitched(_arrival_order_window(self.key, "_slice"))
        ).drop("_carry")
        return Timelines(self.key, unsliced, sliced)


def _arrival_order_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*ARRIVAL_ORDER)


def _sample_split_points(
    reports: DataFrame, key: str, min_slice_rows: int
) -> list[Row]:
    """Sample sorted split points for keys large enough to fill a significant share of a shuffle partition."""
    n_rows = reports.count()
    if n_rows < min_slice_rows * _HOT_KEY_MIN_SAMPLES:
        return []
    n_partitions = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        n_rows / min_slice_rows, n_partitions * _SAMPLES_PER_PARTITION, _MAX_SAMPLES
    )
    sample = (
        reports.select(key, *ARRIVAL_ORDER)
        .sample(fraction=sample_size / n_rows, seed=0)
        .dropna()
        .collect()
    )
    key_counts = Counter(row[key] for row in sample)
    return sorted(
        {row for row in sample if key_counts[row[key]] >= _HOT_KEY_MIN_SAMPLES}
    )


def _find_slice_index(reports: DataFrame, key: str, split_points: list[Row]) -> Column:
    """Count the sorted ``split_points`` at or before each report, using binary search."""
    point_type = reports.select(key, *ARRIVAL_ORDER).schema.simpleString()
    points_json = json.dumps(
        [point.asDict() for point in split_points], default=datetime.isoformat
    )
    points_array = F.from_json(F.lit(points_json), f"array<{point_type}>")
    strides = F.lit(
        [1 << power for power in reversed(range(len(split_points).bit_length()))]
    )

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(points_array, index + stride) <= F.struct(
            key, *ARRIVAL_ORDER
        )
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)
