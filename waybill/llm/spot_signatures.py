"""Document fingerprints built from the content words that follow stopwords.

Based on Theobald, Siddharth and Paepcke, "SpotSigs", 2008. Articles and auxiliary verbs are frequent in
prose and rare in menus, lists and advertisements, so word chains anchored on them capture a document's
body text and ignore its boilerplate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import to_list_array, mix
from waybill.llm.batches import annotate, to_valid_utf8
from waybill.llm.overlap import BLOCK_DOCUMENTS, cluster_near_duplicates
from waybill.llm.rare_tokens import EPSILON, find_frequent_tokens, get_prefix_tokens
from waybill.llm.words import (
    GOLDEN_RATIO_64,
    Bags,
    CodePoints,
    Words,
    hash_word_chains,
    count_per_text,
)

# Articles and auxiliary verbs, one line each for English, German, French and Spanish.
ANCHOR_WORDS = """
    a an the is are was were be been has have had do does did can will
    der die das den dem des ein eine einen ist sind war hat haben wird werden
    le la les un une du des est sont était ont
    el la los las un una del al es son era fue ha han
"""
# Frequent prepositions, conjunctions and pronouns of the same languages. Chains skip these and the anchors.
FUNCTION_WORDS = """
    of and or but to in on at by for from with as that this it he she we you they not
    und oder aber zu in im an auf von mit für als dass es er sie wir sich nicht
    de et ou mais à au en dans sur par pour avec que qui il elle ce se ne pas
    de y o pero a en con por para como que se su lo no
"""
# Prose has an anchored chain every 5 to 15 words. Much sparser chains are not representative of the text,
# unless there are enough for a paragraph, which is then fingerprinted however much boilerplate surrounds it.
MAX_WORDS_PER_CHAIN = 25
PARAGRAPH_CHAINS = 10


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """Signature settings: an anchor plus ``chain_length`` following content words, with a stride of ``distance``."""

    anchors: str = ANCHOR_WORDS
    function_words: str = FUNCTION_WORDS
    chain_length: int = 3
    distance: int = 1


def fingerprint(
    docs: DataFrame,
    texts: Mapping[str, str] | None = None,
    spots: SpotSignatureExtractor = SpotSignatureExtractor(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of ``text`` for each input row.

    To fingerprint other columns instead, pass ``texts`` as a mapping of output name to input column.

    A fingerprint is an array with one distinct 64-bit value per signature occurrence, ordered so that
    equal multisets give equal arrays. If a text has no anchored chains, or too few for its length, every
    word also starts a chain as a fallback. Null texts and texts without words have empty fingerprints.
    Output columns replace ``keep`` columns of the same name.
    """
    texts = texts or {"fingerprint": "text"}

    def compute_fingerprints(*columns: pa.Array) -> list[pa.ListArray]:
        all_bags = (spot_bags(column, spots) for column in columns)
        return [
            to_list_array(bags.tokens().view(np.int64), bags.sizes())
            for bags in all_bags
        ]

    inputs = [to_valid_utf8(column).alias(name) for name, column in texts.items()]
    return annotate(
        docs, keep, inputs, compute_fingerprints, dict.fromkeys(texts, "array<bigint>")
    )


def likeness(left: str | Column, right: str | Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    Two empty fingerprints score 1. The length ratio is an upper bound on the similarity, so the
    intersection is computed only if that ratio meets the threshold.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    n_shared = F.size(F.array_intersect(left, right))
    jaccard = F.transform(
        F.array(n_shared), lambda overlap: overlap / (min_size + max_size - overlap)
    )
    score = F.coalesce(
        F.get(F.filter(jaccard, lambda value: value >= threshold), 0), F.lit(0.0)
    )
    return (
        F.when(max_size == 0, 1.0)
        .when((min_size == 0) | (min_size / max_size < threshold), 0.0)
        .otherwise(score)
    )


def matching_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSignatureExtractor = SpotSignatureExtractor(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster documents whose ``likeness`` meets ``threshold``, returning ``class_id`` and ``kept`` per ``doc_id``.

    The result is exact. Fingerprints are partitioned by length, so matches fall in the same or adjacent
    partitions, and prefix filtering indexes just enough of their rarer signatures that a match must share one.
    Texts without words form one cluster. Rows that share an id count as one document, and rows with a
    null id are dropped.
    """
    extract_bags = partial(spot_bags, spots=spots)
    build_keys = partial(
        _build_index_keys,
        threshold=threshold,
        frequent=find_frequent_tokens(docs, extract_bags),
    )
    return cluster_near_duplicates(
        docs, extract_bags, build_keys, threshold, block_documents
    )


def spot_bags(texts: pa.Array, spots: SpotSignatureExtractor) -> Bags:
    words = CodePoints(pc.utf8_lower(texts)).words()
    is_anchor = _is_in_word_list(words, spots.anchors)
    is_content = ~is_anchor & ~_is_in_word_list(words, spots.function_words)
    content_words = Words(*(field[is_content] for field in words))

    anchors = np.flatnonzero(is_anchor)
    starts = np.cumsum(is_content)[anchors] + spots.distance - 1
    has_chain = (
        np.append(content_words.text_no, [-1] * spots.distance)[starts]
        == words.text_no[anchors]
    )
    anchors = anchors[has_chain]
    starts = starts[has_chain]
    chains = hash_word_chains(
        content_words,
        starts,
        words.text_no[anchors],
        spots.chain_length,
        spots.distance,
    )

    n_words = np.bincount(words.text_no, minlength=len(texts))
    n_chains = np.bincount(words.text_no[anchors], minlength=len(texts))
    is_sparse = (n_chains * MAX_WORDS_PER_CHAIN < n_words) & (
        n_chains < PARAGRAPH_CHAINS
    )
    fallback_starts = np.flatnonzero(is_sparse[words.text_no])
    fallback_chains = hash_word_chains(
        words, fallback_starts, words.text_no[fallback_starts], spots.chain_length
    )
    signatures = np.concatenate([mix(chains + words.hash[anchors]), fallback_chains])
    return count_per_text(
        len(texts),
        words.text_no[np.concatenate([anchors, fallback_starts])],
        signatures,
    )


def _is_in_word_list(words: Words, word_list: str) -> np.ndarray:
    hashes = CodePoints(pa.array([word_list.lower()])).words().hash
    return pc.is_in(words.hash, pa.array(hashes)).to_numpy(zero_copy_only=False)


def _build_index_keys(bags: Bags, threshold: float, frequent: pa.Array) -> pa.ListArray:
    """Hash each prefix signature with the fingerprint's length partition, and again with the next partition."""
    prefix_tokens, prefix_sizes = get_prefix_tokens(bags, threshold, frequent)
    partition = (
        np.log(np.maximum(bags.sizes(), 1)) / -np.log(threshold - EPSILON)
    ).astype(np.uint64)
    partitions = np.repeat(partition, prefix_sizes)[:, None] + np.arange(
        2, dtype=np.uint64
    )
    return to_list_array(
        mix(prefix_tokens[:, None] + partitions * GOLDEN_RATIO_64)
        .ravel()
        .view(np.int64),
        2 * prefix_sizes,
    )
