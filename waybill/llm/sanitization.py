"""Redact PII, along with terms that would let a reader who knows the corpus re-identify it.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016.
With probabilities estimated from document frequencies, a protected entity c has information content
IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log(p(c, t) / (p(c) p(t))). Co-occurrence
is document-level: t may appear anywhere in a text that mentions c.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from waybill.llm.arrays import to_list_array
from waybill.llm.batches import (
    annotate,
    map_chunks,
    named,
    repartition_small_input,
    passthrough_columns,
    to_valid_utf8,
)
from waybill.llm.identifiers import (
    IDENTIFIER_PATTERNS,
    PREFILTER_PATTERN,
    IdentifierPattern,
    Span,
    find_identifiers,
    build_name_pattern,
)
from waybill.llm.words import Bags, CodePoints, Words, count_per_text, truncate_hashes
from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
STEM_LENGTH = 3
COUNTING_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class SanitizationPolicy:
    """The entities to protect and the disclosure thresholds to apply.

    All email addresses, IP addresses, card numbers and phone numbers are protected, as are ``names``.
    A term is unsafe for an entity if it discloses at least the fraction ``max_disclosure`` of the
    entity's information content and they co-occur, at any distance, in at least ``min_documents`` documents.
    With ``min_documents=1``, a word unique to the only document that mentions an entity is unsafe, whether
    it is identifying (such as a surname) or coincidental. A higher value leaves both unredacted.
    """

    names: tuple[str, ...] = ()
    max_disclosure: float = 0.9
    min_documents: int = 1

    @property
    def forms(self) -> tuple[IdentifierPattern, ...]:
        return (
            (*IDENTIFIER_PATTERNS, build_name_pattern(self.names))
            if self.names
            else IDENTIFIER_PATTERNS
        )

    @property
    def hint(self) -> str:
        return "|".join(
            [PREFILTER_PATTERN, *(f"(?iu:{regex.escape(name)})" for name in self.names)]
        )


def sanitize(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, sanitized ``text`` and redacted ``spans`` for each input row.

    Each entity is replaced by its kind, such as ``[EMAIL]``; overlapping entities share one mask. In
    every document that mentions an entity, its unsafe words are ``generalised`` to their first three
    characters plus ``*`` if that stem is safe, and ``removed`` otherwise. Spans are ordered by kind, words
    last, then by start. Offsets are code points in the original text, with an exclusive end.

    Texts with no entities, including nulls, pass through unchanged with no spans and are never shuffled.
    Every row counts as a document, regardless of its id. Output columns replace ``keep`` columns of the same name.
    """
    keep = passthrough_columns(keep, ("text", "spans"))
    input_df = repartition_small_input(
        docs.select(
            *(named(name).alias(f"_{i}") for i, name in enumerate(keep)), "text"
        )
    )
    keep_aliases = input_df.columns[:-1]
    is_candidate = to_valid_utf8().rlike(policy.hint)
    candidates_df = materialize(
        input_df.where(is_candidate).withColumn(
            "row_no", F.monotonically_increasing_id()
        ),
        "suspects",
    )

    unsafe_terms_df = materialize(
        _find_unsafe_terms(input_df, candidates_df, policy), "unsafe-terms"
    )
    redacted_df = annotate(
        lookup(candidates_df, unsafe_terms_df, "row_no", spread_by="row_no"),
        keep_aliases,
        [to_valid_utf8(), F.coalesce("terms", F.array())],
        partial(_redact_texts, policy.forms),
        {"text": "string", "spans": SPANS_TYPE},
    )
    unchanged_df = input_df.where(~is_candidate).withColumn(
        "spans", F.array().cast(SPANS_TYPE)
    )
    return unchanged_df.unionByName(redacted_df).toDF(*keep, "text", "spans")


def _find_unsafe_terms(
    docs: DataFrame, candidates_df: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return the ``terms`` in each ``row_no`` that are unsafe for an entity mentioned in that row."""
    n_documents = float(docs.count())

    def is_unsafe(entity_count: Column, pair_count: Column) -> Column:
        information_content = F.log(n_documents / entity_count)
        pmi = information_content + F.log(pair_count / F.col("with_term"))
        has_min_support = pair_count >= policy.min_documents
        return (
            has_min_support
            & (pmi > 0)
            & (pmi >= policy.max_disclosure * information_content)
        )

    def may_be_unsafe(entity: Column) -> Column:
        """Bound the pair count by the lower document frequency, to prune common words before counting pairs."""
        return is_unsafe(
            entity["with_entity"], F.least(entity["with_entity"], F.col("with_term"))
        )

    fields = {"row_no": "bigint", "entities": "array<bigint>", "terms": "array<bigint>"}
    extract = partial(_extract_entities_and_terms, policy.forms)
    extracted_df = materialize(
        map_chunks(candidates_df.select("row_no", to_valid_utf8()), extract, fields),
        "contents",
    )
    terms_df = extracted_df.select("row_no", F.explode("terms").alias("term"))
    with_counts_df = lookup(
        terms_df, _count_documents_per_term(docs), "term", spread_by="row_no"
    )
    with_entities_df = lookup(
        with_counts_df, _entities_per_row(extracted_df), "row_no", spread_by="term"
    )
    pruned_df = with_entities_df.select(
        "row_no", "term", "with_term", F.inline(F.filter("entities", may_be_unsafe))
    )
    pairs_df = materialize(pruned_df, "co-occurrences")

    pair_counts_df = pairs_df.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.count("*").alias("with_both")
    )
    unsafe_pairs_df = pair_counts_df.where(
        is_unsafe(F.col("with_entity"), F.col("with_both"))
    )
    unsafe_keys_df = materialize(
        unsafe_pairs_df.select("entity", "term"), "revealing-terms"
    )
    matched_df = lookup(
        pairs_df, unsafe_keys_df, "entity", "term", spread_by="row_no", how="left_semi"
    )
    return matched_df.groupBy("row_no").agg(F.collect_set("term").alias("terms"))


def _entities_per_row(extracted_df: DataFrame) -> DataFrame:
    """Return the ``entities`` of each ``row_no`` with their document frequencies.

    Entities that occur in the same documents have the same unsafe terms, so they are deduplicated by a
    hash of that document set. This avoids pairing every address in a long list with every word in it.
    """
    mentions_df = extracted_df.select("row_no", F.explode("entities").alias("key"))
    counts_df = mentions_df.groupBy("key").agg(
        F.bit_xor(F.xxhash64("row_no")).alias("entity"),
        F.count("*").alias("with_entity"),
    )
    with_counts_df = lookup(
        mentions_df, materialize(counts_df, "entity-counts"), "key", spread_by="row_no"
    )
    entities_df = with_counts_df.groupBy("row_no").agg(
        F.collect_set(F.struct("entity", "with_entity")).alias("entities")
    )
    return materialize(entities_df, "entities")


def _count_documents_per_term(docs: DataFrame) -> DataFrame:
    def count_chunk(texts: pa.Array) -> Sequence[np.ndarray]:
        return np.unique(_term_bags(texts).element.view(np.int64), return_counts=True)

    counts_df = map_chunks(
        docs.select(to_valid_utf8()),
        count_chunk,
        {"term": "bigint", "n": "bigint"},
        COUNTING_CHUNK_BYTES,
    )
    return materialize(
        counts_df.groupBy("term").agg(F.sum("n").alias("with_term")), "term-counts"
    )


def _term_bags(texts: pa.Array) -> Bags:
    words, stems = _extract_terms(texts)
    return count_per_text(
        len(texts), np.tile(words.text_no, 2), np.concatenate([words.hash, stems])
    )


def _extract_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and their stem hashes. A stem hashes differently from a word with the same spelling."""
    code_points = CodePoints(pc.utf8_lower(texts))
    words = code_points.words()
    return words, ~code_points.hash(
        words.start, np.minimum(words.end, words.start + STEM_LENGTH)
    )


def _unmasked_words(
    text: str, entities: Sequence[Span]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and (word, stem) hash pair of each word that overlaps no entity."""
    words, stems = _extract_terms(pa.array([text]))
    is_masked = np.zeros(len(text) + 1, bool)
    for entity in entities:
        is_masked[entity.start + 1 : entity.end + 1] = True
    start = words.start - 1
    end = words.end - 1
    n_masked = np.cumsum(is_masked)
    is_unmasked = n_masked[start] == n_masked[end]
    return (
        start[is_unmasked],
        end[is_unmasked],
        truncate_hashes(np.column_stack([words.hash, stems]))[is_unmasked].view(
            np.int64
        ),
    )


def _extract_entities_and_terms(
    patterns: Sequence[IdentifierPattern], row_ids: pa.Array, texts: pa.Array
) -> list[pa.Array]:
    """Return the distinct entities and terms of each text that has an entity, including terms inside entities."""
    entities = [
        list(
            {
                _entity_key(kind, text[start:end])
                for kind, start, end in find_identifiers(text, patterns)
            }
        )
        for text in texts.to_pylist()
    ]
    bags = _term_bags(texts)
    terms = to_list_array(
        bags.element.view(np.int64), np.bincount(bags.text_no, minlength=len(texts))
    )
    has_entity = pa.array(map(bool, entities), pa.bool_())
    return [
        column.filter(has_entity)
        for column in (row_ids, pa.array(entities, pa.list_(pa.int64())), terms)
    ]


def _entity_key(kind: str, mention: str) -> int:
    """Hash a mention, ignoring case and the digit grouping of card and phone numbers."""
    normalized = (
        "".join(filter(str.isdigit, mention))
        if kind in ("card", "phone")
        else mention.lower()
    )
    return xxh3_64_intdigest(f"{kind}:{normalized}") >> 1


def _redact_texts(
    patterns: Sequence[IdentifierPattern], texts: pa.Array, unsafe_terms: pa.ListArray
) -> list[pa.Array]:
    redacted_texts, all_spans = [], []
    for text, unsafe_hashes in zip(texts.to_pylist(), unsafe_terms.to_pylist()):
        spans = find_identifiers(text, patterns)
        if unsafe_hashes:
            starts, ends, terms = _unmasked_words(text, spans)
            word_unsafe, stem_unsafe = np.isin(terms, unsafe_hashes).T
            kinds = np.where(
                stem_unsafe | (ends - starts <= STEM_LENGTH), "removed", "generalised"
            )
            spans += sorted(
                map(
                    Span,
                    *(values[word_unsafe].tolist() for values in (kinds, starts, ends)),
                )
            )
        redacted_texts.append(_mask_spans(text, spans))
        all_spans.append(spans)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return [
        pa.array(redacted_texts, pa.string()),
        pa.array(all_spans, pa.list_(span_type)),
    ]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            mask = (
                f"{text[start : start + STEM_LENGTH]}*"
                if kind == "generalised"
                else f"[{kind.upper()}]"
            )
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
