"""An exact edit-distance join that avoids comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments therefore serve as blocking
keys, and only strings that share one are compared. A frequent segment, such as a common word, can
produce an oversized block. Two matching strings are still within k edits once that segment is
removed, so oversized blocks are split by segmenting the remainder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize

MAX_BLOCK_SIZE = 100


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_edits: int, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return (left_text, right_text, distance) for all pairs within ``max_edits`` from two single-column tables.

    An edit inserts, deletes or substitutes one code point. ``max_block`` affects only performance.
    """
    left = _init_blocks(left)
    right = _init_blocks(right)
    candidates = []
    while True:
        left = _generate_candidate_segments(left, max_edits)
        right = _pieces(right, max_edits)
        oversized_blocks = materialize(
            _find_oversized_blocks(left, right, max_block), "crowded-blocks"
        )
        left_in_small_blocks = _filter_by_blocks(
            left, oversized_blocks, "left_anti"
        ).selectExpr("block", "text AS left_text")
        # Force a sort-merge join: Spark's size estimates ignore the explode, so it could wrongly broadcast.
        right_segments = right.selectExpr("block", "text AS right_text").hint("merge")
        candidates.append(
            left_in_small_blocks.join(right_segments, "block").drop("block")
        )
        if oversized_blocks.isEmpty():
            break
        left = materialize(
            _filter_by_blocks(left, oversized_blocks, "left_semi").distinct(),
            "crowded-texts",
        )
        right = materialize(
            _filter_by_blocks(right, oversized_blocks, "left_semi"), "crowded-texts"
        )
    distance = F.levenshtein("left_text", "right_text", max_edits)
    return (
        reduce(DataFrame.union, candidates)
        .withColumn("distance", distance)
        .where("distance >= 0")
        .distinct()
    )


def _init_blocks(texts: DataFrame) -> DataFrame:
    return (
        texts.toDF("text")
        .dropna()
        .distinct()
        .selectExpr("text", "text AS rest", "0L AS block")
    )


def _pieces(texts: DataFrame, k: int) -> DataFrame:
    """Split each string into k + 1 segments."""
    segments = texts.selectExpr(
        "*", "length(rest) AS size", "0 AS shift", f"explode(sequence(0, {k})) AS no"
    )
    return _block_by_segment(segments, k)


def _generate_candidate_segments(texts: DataFrame, k: int) -> DataFrame:
    """Generate every substring that could match an intact segment of a string within k edits.

    At least one intact segment has no more edits than segments before it, and likewise after it.
    This bounds its shift relative to either end of the string.
    """
    length_diff = "(length(rest) - size)"
    shifted = (
        texts.selectExpr(
            "*",
            f"explode(sequence(greatest(length(rest) - {k}, 0), length(rest) + {k})) AS size",
        )
        .selectExpr("*", f"explode(sequence(0, {k})) AS no")
        .selectExpr("*", "explode(sequence(-no, no)) AS shift")
        .where(f"abs({length_diff} - shift) <= {k} - no")
    )
    return _block_by_segment(shifted, k)


def _block_by_segment(texts: DataFrame, k: int) -> DataFrame:
    """Hash a segment into the blocking key and remove it from ``rest``.

    The span is that of segment ``no`` in a string of length ``size``, offset by ``shift``.
    """
    start = f"(no * size div {k + 1})"
    end = f"((no + 1) * size div {k + 1})"
    spans = texts.selectExpr(
        "*", f"int({start} + shift) AS start", f"int({end} - {start}) AS width"
    )
    return spans.where("start >= 0 AND start + width <= length(rest)").selectExpr(
        "text",
        "concat(substring(rest, 1, start), substring(rest, start + width + 1)) AS rest",
        "xxhash64(block, size, no, substring(rest, start + 1, width)) AS block",
        f"size - width > {k} AS can_cut_again",
    )


def _find_oversized_blocks(
    left: DataFrame, right: DataFrame, max_block: int
) -> DataFrame:
    """Return the splittable blocks with more than ``max_block`` rows on both sides.

    In other blocks, the number of candidate pairs is linear in the block size.
    """
    combined = left.withColumn("is_left", F.lit(True)).union(
        right.withColumn("is_left", F.lit(False))
    )
    min_side_count = F.least(F.count_if("is_left"), F.count_if(~F.col("is_left")))
    block_sizes = (
        combined.where("can_cut_again").groupBy("block").agg(min_side_count.alias("n"))
    )
    return block_sizes.where(F.col("n") > max_block).select("block")


def _filter_by_blocks(texts: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
    return lookup(texts, blocks, "block", spread_by="text", how=how).select(
        "text", "rest", "block"
    )
