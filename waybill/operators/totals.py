"""Incrementally maintain stored aggregates without rereading unchanged shipments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.measures import (
    ADDITIVE_MEASURES,
    PARTIAL_AGGREGATES,
    compute_partial_aggregates,
    total,
)


def update_tallies(
    aggregates: DataFrame,
    added: DataFrame,
    retracted: DataFrame,
    keys: Sequence[str],
    weight_places: int = 6,
) -> DataFrame:
    """Apply added and retracted shipments to the aggregates per ``keys``, dropping groups that become empty."""
    signed = added.withColumn("sign", F.lit(1)).unionByName(
        retracted.withColumn("sign", F.lit(-1))
    )
    deltas = compute_partial_aggregates(
        signed, *keys, sign=F.col("sign"), weight_places=weight_places
    )
    grouped = (
        aggregates.select(*keys, *PARTIAL_AGGREGATES)
        .unionByName(deltas)
        .groupBy(*keys, "weight_scale")
    )
    return grouped.agg(*(total(name).alias(name) for name in ADDITIVE_MEASURES)).where(
        F.col("n_shipments") > 0
    )
