"""Helpers and default settings for preparing a corpus stored as a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.mixing import plan_mix
from waybill.llm.quality import QualityModel, fit_quality_model

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
MIN_QUALITY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_REPEATS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` (doc_id, quality) or ``embeddings`` (vec_id, embedding)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def is_holdout() -> Column:
    """Return a predicate selecting the third of document ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_holdout())
    )


def standard_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan the default mix, assigning ``SOURCE_WEIGHTS`` round-robin to sources sorted by code point, nulls last.

    The distinct source names are ranked in a single task; everything else is distributed.
    """
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), source_idx % len(SOURCE_WEIGHTS))
    return plan_mix(
        docs,
        docs.select("source").distinct().withColumn("weight", weight),
        MIX_VOLUME,
        MAX_REPEATS,
        size,
    )
