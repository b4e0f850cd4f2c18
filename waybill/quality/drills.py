"""Inject defects into a real batch at known rates, to test cleaning and verify that monitoring detects them."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import safe_date
from waybill.quality.defects import DEFECTS

DEFAULT_DEFECT_RATES = dict.fromkeys(DEFECTS, 0.01)
_N_HASH_BUCKETS = 1_000_000


def corrupt_shipments(
    shipments: DataFrame,
    rates: Mapping[str, float] = DEFAULT_DEFECT_RATES,
    seed: int = 0,
) -> DataFrame:
    """Inject each defect into incoming shipments at its given rate and record it in the ``injected`` column.

    Each row gets at most one defect, chosen by hashing ``line_no`` and ``seed`` so reruns are deterministic.
    ``delivery_before_ship`` requires a parseable ship date; rows without one are skipped for that defect.
    """
    if (
        not rates
        or not set(rates) <= set(DEFECTS)
        or min(rates.values()) < 0
        or sum(rates.values()) > 1
    ):
        raise ValueError(
            f"shares must be given for some of {DEFECTS}, and add up to 1 at most"
        )
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(seed), "line_no"), F.lit(_N_HASH_BUCKETS))
        / _N_HASH_BUCKETS
    )
    sampled_defect = F.coalesce(
        *(
            F.when(hash_fraction < bound, defect)
            for defect, bound in zip(rates, accumulate(rates.values()))
        )
    )
    is_eligible = (sampled_defect != "delivery_before_ship") | (
        F.year(safe_date("ship_date")) > 1
    )
    corrupted = shipments.withColumn("injected", F.when(is_eligible, sampled_defect))
    for defect in rates:
        column, value = _build_corruptions()[defect]
        corrupted = corrupted.withColumn(
            column, F.when(F.col("injected") == defect, value).otherwise(F.col(column))
        )
    return corrupted


def _build_corruptions() -> dict[str, tuple[str, Column]]:
    """Map each defect to its target column and an expression that simulates a corrupt source value."""

    def with_prefix(prefix: str, column: str) -> tuple[str, Column]:
        return column, F.concat_ws("", F.lit(prefix), column)

    return {
        "bad_ship_date": (
            "ship_date",
            F.left(F.coalesce("ship_date", F.lit("")), F.lit(6)),
        ),
        "bad_delivery_date": with_prefix("expected around ", "delivery_date"),
        "delivery_before_ship": (
            "delivery_date",
            F.add_months(safe_date("ship_date"), -12).cast("string"),
        ),
        "unknown_status": with_prefix("\n", "status"),
        "bad_weight": ("weight", -F.abs(F.zeroifnull("weight"))),
        "unknown_carrier": with_prefix("\t", "carrier_id"),
        "unknown_warehouse": with_prefix("\t", "warehouse_id"),
    }
