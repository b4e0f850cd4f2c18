"""Mix sources to target weights by upsampling or downsampling their documents. Uses only built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import passthrough_columns
from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize

PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")
RANDOM_BITS = 53


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, volume: float, max_rate: float
) -> DataFrame:
    """Compute ``source_size``, ``target`` and sampling ``rate`` per ``source`` from rows with a ``size``.

    A budget of ``volume`` times the total size is allocated in proportion to ``weight``. Each target is
    capped at ``max_rate`` times its source's size, and the excess is redistributed until no target
    exceeds its cap. The rate is ``target / source_size``, or 0 for a source with zero size or no
    positive weight. Null is treated as a regular source, and duplicate weight entries are summed.
    """
    if volume < 0 or max_rate <= 0:
        raise ValueError("volume must not be negative and max_rate must be positive")
    valid_weights = weights.where(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        valid_weights.select("source", "weight"), allowMissingColumns=True
    )
    totals = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = materialize(
        totals.where("source_size IS NOT NULL").fillna({"weight": 0}), "sources"
    )

    size_cap = F.col("source_size") * float(max_rate)
    target = F.least(
        F.col("weight") * _solve_size_per_weight(sources, size_cap, volume), size_cap
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
    seeds: Sequence[int] = range(16),
    tolerance: float = 0.03,
) -> DataFrame:
    """Add each document's ``size``, source statistics from ``compute_source_targets``, and number of ``copies``.

    A document gets floor(rate) copies, plus one with probability equal to the rate's fractional part.
    Sampling hashes ``doc_id`` with a seed, so it is deterministic across reruns and duplicate rows;
    rows with a null id are keyed by size. Small sources can miss their target through sampling
    variance, so each source uses the first of ``seeds`` with a relative error within ``tolerance``,
    falling back to the seed with the smallest error.

    ``size`` defaults to the word count of ``text``, and null is treated as 0. Input columns with the
    same names as the added ones are overwritten. Documents are shuffled only if there are too many
    sources to broadcast.
    """
    size = F.coalesce((word_count() if size is None else size).cast("bigint"), F.lit(0))
    docs_with_size = docs.select(
        F.struct("*").alias("row"), "source", size.alias("size")
    )
    keyed_docs = docs_with_size.withColumn(
        "key", F.xxhash64("row.doc_id", F.when(F.isnull("row.doc_id"), F.col("size")))
    )
    doc_sizes = materialize(keyed_docs.drop("row"), "document-sizes")
    targets = compute_source_targets(doc_sizes, weights, volume, max_rate)

    def compute_sampling_error(seed: int) -> Column:
        sampled_size = F.sum(F.col("size") * _sample_copy_count(F.lit(seed)))
        return F.greatest(
            F.abs(sampled_size - F.col("target")), tolerance * F.col("target")
        )

    errors = F.array(*map(compute_sampling_error, seeds))
    best_seed = F.element_at(
        F.lit(list(seeds)), F.array_position(errors, F.array_min(errors)).cast("int")
    )
    source_seeds = materialize(
        _join_source_stats(doc_sizes, targets)
        .groupBy(targets.columns)
        .agg(best_seed.alias("seed")),
        "source-seeds",
    )

    passthrough = [
        F.col("row")[name].alias(name)
        for name in passthrough_columns(docs.columns, PLAN_COLUMNS)
    ]
    return (
        _join_source_stats(keyed_docs, source_seeds)
        .withColumn("copies", _sample_copy_count(F.col("seed")))
        .select(*passthrough, *PLAN_COLUMNS)
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan ``copies`` times, adding a 1-based ``copy_no``."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return plan.withColumn("copy_no", F.explode(copy_numbers))


def _sample_copy_count(seed: Column) -> Column:
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64("key", seed.cast("bigint")), 64 - RANDOM_BITS)
        / 2.0**RANDOM_BITS
    )
    return F.floor("rate") + (uniform_sample < F.col("rate") % 1).cast("bigint")


def _join_source_stats(docs: DataFrame, source_stats: DataFrame) -> DataFrame:
    # Wrap the join key in an array for a null-safe join: null elements compare equal.
    wrapped_dfs = (
        df.withColumn("source", F.array("source")) for df in (docs, source_stats)
    )
    return lookup(*wrapped_dfs, "source", spread_by="key").withColumn(
        "source", F.col("source")[0]
    )


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, volume: float
) -> float:
    """Return the size allocated per unit of weight after redistributing the excess from capped sources."""
    size_per_weight = 0.0
    while True:
        is_capped = size_cap <= F.col("weight") * size_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(volume)
            - F.sum(F.when(is_capped, size_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))).cast("double"),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = remaining_budget / uncapped_weight
