"""Predefined queries over a corpus directory. Each applies one operator to a full table with standard settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import corpus
from waybill.llm.bag_minhash import near_duplicate_texts
from waybill.llm.batches import repartition_small_input, to_valid_utf8
from waybill.llm.corpus import read_table
from waybill.llm.embedding_dedup import find_near_duplicate_vectors
from waybill.llm.identifiers import IDENTIFIER_PATTERNS
from waybill.llm.licenses import scan_licenses
from waybill.llm.mixing import word_count
from waybill.llm.pieces import read_sentencepiece_model, check_round_trip
from waybill.llm.quality import score_quality
from waybill.llm.sanitization import sanitize
from waybill.llm.secret_scan import BASE_RULES, scan_secrets
from waybill.llm.spot_signatures import matching_documents
from waybill.llm.token_counts import count_tokens, read_merges
from waybill.sources.scratch import materialize, new_scratch_path

# DuckDB query for the ``source_mix`` targets. Sources reach their cap in order of size-to-weight ratio.
# The allocation per unit of weight is the maximum left over after capping any prefix of that order.
MIX_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), shares AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))::DOUBLE
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS share
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(share) FROM shares)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at a cosine similarity of at least 0.9, and its connected component."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check that decoding restores it."""
    model = read_sentencepiece_model(corpus.tokenizer_path(corpus.PIECE_FILE))
    return check_round_trip(read_table(spark, data_dir, "documents"), model)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    docs = repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scan_licenses(docs).select("doc_id", "license", "dice", "matches")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles at a similarity of at least 0.8."""
    return near_duplicate_texts(read_table(spark, data_dir, "documents"))


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with the same prose, ignoring boilerplate, at a fingerprint similarity of at least 0.8."""
    return matching_documents(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, corpus.train_quality_model(docs, data_dir))
    predicted = (F.col("score") >= corpus.MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        corpus.is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the standard mix samples from each document."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "document-sizes"
    )
    plan = corpus.standard_mix(doc_sizes, F.col("size")).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes and tokens, and flag texts that exceed the context window."""
    merges = read_merges(corpus.tokenizer_path(corpus.BYTE_PAIR_FILE))
    counts = count_tokens(read_table(spark, data_dir, "documents"), merges)
    return counts.withColumn("over_limit", F.col("n_tokens") > corpus.CONTEXT_TOKENS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger."""
    findings = scan_secrets(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "secret-ledger"),
    )
    return findings.select(
        "doc_id",
        *_span_report_columns("secrets", [rule.kind for rule in BASE_RULES]),
        "blob",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII, the terms that reveal it, and a digest of the sanitized text."""
    sanitized = sanitize(read_table(spark, data_dir, "documents"))
    digest = F.sha2(to_valid_utf8(), 256).alias("sanitised_sha256")
    return sanitized.select(
        "doc_id",
        *_span_report_columns(
            "spans", [pattern.kind for pattern in IDENTIFIER_PATTERNS]
        ),
        digest,
    )


def _span_report_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for a count per base kind, a digest of those kinds' spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: str | Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
