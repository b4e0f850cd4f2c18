"""Prefix filtering: select the few tokens of a multiset needed to find all similar multisets.

At Jaccard similarity t, at most a fraction 1 - t of either multiset is missing from the other. If all
multisets are sorted in one global order, prefixes one token longer than that must share a token. Any
order is correct; sorting frequent tokens last keeps boilerplate from creating large candidate buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import sizes_to_offsets, concat_ranges
from waybill.llm.batches import map_chunks, repartition_small_input, to_valid_utf8
from waybill.llm.words import Bags, BagExtractor

MAX_FREQUENT_TOKENS = 200_000
# Subtracted from the threshold so that floating-point error cannot exclude a pair exactly at the threshold.
EPSILON = 1e-9


def find_frequent_tokens(docs: DataFrame, bags_of: BagExtractor) -> pa.Array:
    """Return up to ``MAX_FREQUENT_TOKENS`` tokens that repeat most within chunks of texts, most frequent first."""

    def count_repeated_tokens(texts: pa.Array) -> list[np.ndarray]:
        tokens, counts = np.unique(bags_of(texts).tokens(), return_counts=True)
        return [tokens[counts > 1].view(np.int64), counts[counts > 1]]

    chunk_counts = map_chunks(
        repartition_small_input(docs.select(to_valid_utf8())),
        count_repeated_tokens,
        {"token": "bigint", "n": "bigint"},
    )
    ranked = (
        chunk_counts.groupBy("token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token")
    )
    return ranked.limit(MAX_FREQUENT_TOKENS).toArrow()["token"].combine_chunks()


def get_prefix_tokens(
    bags: Bags, threshold: float, frequent: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated rarest-first prefixes of all bags, and the length of each prefix."""
    sizes, tokens = bags.sizes(), bags.tokens()
    frequency_rank = (
        pc.index_in(tokens.view(np.int64), frequent).fill_null(len(frequent)).to_numpy()
    )
    sorted_tokens = tokens[
        np.lexsort([-frequency_rank, np.repeat(bags.text_no, bags.weight)])
    ]
    prefix_lengths = np.minimum(
        sizes - np.ceil(sizes * (threshold - EPSILON)).astype(np.int64) + 1, sizes
    )
    return (
        sorted_tokens[concat_ranges(sizes_to_offsets(sizes)[:-1], prefix_lengths)],
        prefix_lengths,
    )
