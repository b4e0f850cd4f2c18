"""Deduplicate and merge tables by key. Merges never delete keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.tables import ARRIVAL_ORDER

MAX_PUSHED_KEYS = 2_000
# Up to this size, Spark pushes an IN list down to Parquet as equality predicates, each of which can skip pages.
_MAX_IN_LIST_SIZE = 10


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark runs a filtered ``row_number`` as a group limit on both sides of the shuffle, so each map
    task emits at most ``n`` rows per key, regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def latest(
    df: DataFrame, *keys: str, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest row per key, dropping rows with a null key."""
    return _deduplicate_by_key(df, keys, [F.desc(column) for column in order])


def earliest_per_key(
    df: DataFrame, *keys: str, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the earliest row per key, dropping rows with a null key."""
    return _deduplicate_by_key(df, keys, [F.asc(column) for column in order])


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    with_key = df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return top_n_per_key(with_key, keys, order, 1, "_place").drop("_place")


def upsert(target: DataFrame, *sources: DataFrame, key: str) -> DataFrame:
    """Upsert ``sources`` into ``target`` in order. A source row overwrites every column, even with nulls."""
    updates = reduce(
        DataFrame.unionByName,
        (
            source.withColumn("_load", F.lit(index))
            for index, source in enumerate(sources)
        ),
    )
    latest_updates = (
        latest(updates, key, order=["_load"]) if len(sources) > 1 else updates
    )
    return target.join(updates, key, "left_anti").unionByName(
        latest_updates.drop("_load")
    )


def insert_new(target: DataFrame, source: DataFrame, *, key: str) -> DataFrame:
    """Insert source rows whose key is not in ``target``, leaving existing rows unchanged."""
    return target.unionByName(source.join(target, key, "left_anti"))


def fill_nulls(
    target: DataFrame, source: DataFrame, *, key: str, column: str
) -> DataFrame:
    """Insert rows with new keys and fill nulls in the target's ``column`` from ``source``."""
    fill_values = source.select(key, F.col(column).alias("_offer"))
    filled = (
        target.join(fill_values, key, "left")
        .withColumn(column, F.coalesce(column, "_offer"))
        .drop("_offer")
    )
    return filled.unionByName(source.join(target, key, "left_anti"))


def get_new_or_updated_rows(
    source: DataFrame, target: DataFrame, *, key: str
) -> DataFrame:
    """Return source rows that are new or arrived after their target row, which is added as ``superseded``."""
    joined = source.join(
        target.select(key, F.struct("*").alias("superseded")), key, "left"
    )
    is_newer = F.struct(*ARRIVAL_ORDER) > F.struct(
        *(f"superseded.{column}" for column in ARRIVAL_ORDER)
    )
    return joined.where(F.isnull(f"superseded.{key}") | is_newer)


def prune_by_keys(target: DataFrame, source: DataFrame, *, key: str) -> DataFrame:
    """Filter ``target`` to the keys in ``source`` before a join, so the scan can skip buckets and pages.

    The keys are pushed down to the scan. Above ``MAX_PUSHED_KEYS`` the predicate would be too large,
    so ``target`` is returned unfiltered; the join matches the same rows either way.
    """
    keys = [
        row[0]
        for row in source.select(key).dropna().limit(MAX_PUSHED_KEYS + 1).collect()
    ]
    return (
        target
        if len(keys) > MAX_PUSHED_KEYS
        else target.where(_build_in_filter(F.col(key), sorted(set(keys))))
    )


def _build_in_filter(key: Column, values: Sequence) -> Column:
    mid = len(values) // 2
    return (
        key.isin(values)
        if len(values) <= _MAX_IN_LIST_SIZE
        else _build_in_filter(key, values[:mid]) | _build_in_filter(key, values[mid:])
    )


def get_changed_keys(
    before: DataFrame, after: DataFrame, *, key: str, column: str
) -> DataFrame:
    """Return the keys whose ``column`` differs between two keyed tables, treating a missing row as null."""
    joined = before.select(key, F.col(column).alias("_before")).join(
        after.select(key, column), key, "full"
    )
    return joined.where(~F.col("_before").eqNullSafe(F.col(column))).select(key)
