"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.sizes import estimate_size_bytes

MAX_BROADCAST_BYTES = 10 << 20
MAX_HOT_KEYS = 256
N_SALTS = 256


def lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key; ``how`` is left, inner, left_semi or left_anti.

    The lookup table is broadcast if its estimated size is within ``MAX_BROADCAST_BYTES``. Otherwise
    both sides are shuffled, after an extra pass to detect hot keys. Rows with a hot key are salted
    by the ``spread_by`` column, and only their lookup rows are replicated for every salt.
    """
    if estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    key_hash = F.xxhash64(*keys)
    n_salts = F.when(key_hash.isin(_find_hot_keys(df, key_hash)), N_SALTS).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts).cast("int"))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key_hash: Column) -> list[int]:
    counts = (
        df.select(key_hash.alias("value"))
        .sample(fraction=0.01, seed=0)
        .groupBy("value")
        .count()
    )
    return [
        row.value
        for row in counts.where("count > 1")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    ]
