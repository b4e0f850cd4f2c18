"""Exact quantiles per group, without shuffling all of a group's rows to one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute n_rows and the nearest-rank percentiles named in ``percents`` for each key.

    Only one count per distinct value is shuffled and ranked, so this suits low-cardinality values
    such as days. ``value_col`` must not contain nulls.
    """
    window = Window.partitionBy(key)
    histogram = df.groupBy(key, value_col).agg(F.count("*").alias("n"))
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy(value_col)),
            "total": F.sum("n").over(window),
        }
    )
    percentiles = (
        F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    )
    return cumulative.groupBy(key).agg(F.sum("n").alias("n_rows"), *percentiles)


def lower_medians(
    df: DataFrame, key: str, value_col: str, *, spread_by: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of a continuous column per non-null key; the lower median for even counts.

    A quantile sketch with a rank error of 1 / ``accuracy`` first bounds the median. Clamping values
    to those bounds preserves the median and greatly reduces the number of distinct values.
    """
    margin = 3 / accuracy
    bounds_expr = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], accuracy
    ).alias("bracket")
    bounds = materialize(df.groupBy(key).agg(bounds_expr), "median-brackets")
    clamped_value = F.least(
        F.greatest(F.col(value_col), F.col("bracket")[0]), F.col("bracket")[1]
    )
    clamped = lookup(df, bounds, key, spread_by=spread_by, how="inner").withColumn(
        value_col, clamped_value
    )
    return exact_percentiles(clamped, key, value_col, {"median": 50}).drop("n_rows")
