"""Pipeline from raw documents to training tokens: filter, deduplicate, sanitise, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage except
the last returns only the columns of the ``documents`` table. All stages accept nulls in any column,
treat null text as an empty string, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import corpus
from waybill.llm.bag_minhash import near_duplicate_texts
from waybill.llm.corpus import DOCUMENT_COLUMNS
from waybill.llm.mixing import explode_copies
from waybill.llm.overlap import deduplicate_by_cluster
from waybill.llm.pieces import read_sentencepiece_model, check_round_trip
from waybill.llm.quality import score_quality
from waybill.llm.sanitization import sanitize
from waybill.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Keep all of them if none has a training label."""
    scored = score_quality(
        docs, corpus.train_quality_model(docs, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return scored.where(F.col("score") >= corpus.MIN_QUALITY).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with a null id are retained."""
    return deduplicate_by_cluster(
        docs.select(*DOCUMENT_COLUMNS), near_duplicate_texts(docs)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data without dropping rows, and recompute ``n_chars`` where the text changes."""
    sanitised = sanitize(docs, keep=DOCUMENT_COLUMNS)
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return sanitised.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears zero, one or two times with its original id."""
    return explode_copies(corpus.standard_mix(docs.select(*DOCUMENT_COLUMNS))).select(
        *DOCUMENT_COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and flag whether they decode to the input text."""
    model = read_sentencepiece_model(corpus.tokenizer_path(corpus.PIECE_FILE))
    return check_round_trip(docs, model, keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
