"""A fastText-style quality classifier based on supervised subword embeddings.

Each text is represented by the mean embedding of its hashed words, word bigrams and character n-grams.
A softmax layer maps that mean to class probabilities (Joulin et al., "Bag of tricks for efficient
text classification", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import mix, slice_by_size
from waybill.llm.batches import CHUNK_BYTES, ROW_BYTES, annotate, to_valid_utf8
from waybill.llm.words import GOLDEN_RATIO_64, CodePoints
from waybill.operators.lookup import lookup
from waybill.sources.scratch import materialize

BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS
N_CLASSES = 2
LONGEST_NGRAM = 4
SHARD_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` labeled documents are sampled, by a hash of their id.

    Each shard is trained in full epochs until it reaches ``steps`` updates or ``max_epochs`` epochs.
    """

    max_rows: int = 10_000
    dimensions: int = 8
    steps: int = 12_000
    max_epochs: int = 250
    embedding_rate: float = 10.0
    output_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: per-bucket ``logits`` (the embeddings multiplied by the output weights) and a ``bias``."""

    logits: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on full texts alone, using the ``quality`` (0 or 1) per ``doc_id`` in ``labels``.

    The sample is hash-partitioned into shards of a few megabytes, and one task per shard fits embeddings
    by stochastic gradient descent. The shards' logits are averaged, which is equivalent to one model with
    their embeddings concatenated. The result is independent of row order and input partitioning.

    Labels that are null, not 0 or 1, conflicting or without a matching document are ignored, and
    duplicate rows count once. With no valid labels, the model scores every text 0.5.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    with_hash = matched_labels.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id")
    )
    sampled_labels = materialize(
        with_hash.orderBy("draw", "doc_id").limit(config.max_rows), "chosen-labels"
    )
    texts = docs.select("doc_id", to_valid_utf8().alias("text"))
    sample = materialize(
        lookup(
            texts, sampled_labels, "doc_id", spread_by="text", how="inner"
        ).distinct(),
        "labelled-texts",
    )

    n_shards = ceil(
        (sample.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0)
        / SHARD_BYTES
    )
    mean_weights = np.zeros((N_BUCKETS + 1, N_CLASSES))
    if n_shards:
        shards = sample.groupBy(F.pmod("draw", F.lit(n_shards)))
        shard_models = shards.applyInArrow(
            lambda shard: _fit_shard(shard, config), "weights binary"
        )
        for shard in materialize(shard_models, "shard-models").toLocalIterator():
            mean_weights += (
                np.frombuffer(shard.weights, np.float32).reshape(mean_weights.shape)
                / n_shards
            )
    return QualityModel(
        logits=mean_weights[:-1].astype(np.float32),
        bias=mean_weights[-1].astype(np.float32),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``score``, the probability that its full ``text`` has quality 1.

    Null or blank text has no features and is scored by the bias alone. Identical texts get identical
    scores. A ``score`` column in ``keep`` is overwritten.
    """
    # With two classes, the softmax depends only on the difference of their logits.
    margins = np.diff(model.logits).ravel()
    bias = float(np.diff(model.bias)[0])

    def score_chunk(texts: pa.Array) -> list[np.ndarray]:
        margin_sum = np.zeros(len(texts))
        n_features = np.zeros(len(texts))
        for buckets, offsets in _extract_features(texts):
            sizes = np.diff(offsets)
            margin_sum[sizes > 0] += np.add.reduceat(
                margins.take(buckets), offsets[:-1][sizes > 0], dtype=np.float64
            )
            n_features += sizes
        return [
            np.exp(-np.logaddexp(0, -(bias + margin_sum / np.maximum(n_features, 1))))
        ]

    return annotate(docs, keep, [to_valid_utf8()], score_chunk, {"score": "double"})


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hash buckets of all occurrences and the per-text offsets into them."""
    characters = CodePoints(texts)
    words = characters.split()
    yield words.hash >> (64 - BUCKET_BITS), np.searchsorted(
        words.start, characters.bounds
    )

    # Bigrams are hashed by the difference of their word hashes, so all repeated-word bigrams share one embedding.
    bigram_starts = np.flatnonzero(np.diff(words.text_no) == 0)
    bigram_hashes = mix(np.diff(words.hash)[bigram_starts])
    yield bigram_hashes >> (64 - BUCKET_BITS), np.searchsorted(
        words.start[bigram_starts], characters.bounds
    )

    # A character n-gram is limited to one word and its surrounding spaces.
    is_space = characters.where(np.strings.isspace)
    code_points = np.where(is_space, np.uint32(ord(" ")), characters.codes)
    multiplier = np.uint32(GOLDEN_RATIO_64 >> 32)
    ngram_hashes = code_points * multiplier
    in_word = ~(is_space[:-1] & is_space[1:])
    for length in range(2, LONGEST_NGRAM + 1):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[length - 1 :]) * multiplier
        starts = np.flatnonzero(in_word)
        yield ngram_hashes.take(starts) >> (32 - BUCKET_BITS), np.searchsorted(
            starts, characters.bounds
        )
        in_word = in_word[:-1] & ~is_space[length - 1 : -1]


def _feature_frequencies(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        features_by_type = [
            [buckets[start:end] for start, end in pairwise(offsets)]
            for buckets, offsets in _extract_features(texts[chunk])
        ]
        for text_features in zip(*features_by_type):
            buckets, counts = np.unique(
                np.concatenate(text_features).astype(np.int32), return_counts=True
            )
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _fit_shard(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    """Minimize cross-entropy with per-example SGD, decaying the learning rates linearly to zero."""
    shard = shard.sort_by([("draw", "ascending"), ("text", "ascending")])
    examples = list(_feature_frequencies(shard["text"].combine_chunks()))
    labels = shard["label"].to_numpy().astype(int)
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((N_BUCKETS, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, N_CLASSES)
    ).astype(np.float32)
    bias = np.zeros(N_CLASSES, np.float32)

    n_epochs = min(ceil(config.steps / len(labels)), config.max_epochs)
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
    for step, example_idx in enumerate(order):
        buckets, frequencies = examples[example_idx]
        active_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ active_embeddings
        logits = hidden @ output_weights + bias
        grad = np.exp(logits - np.logaddexp.reduce(logits))
        grad[labels[example_idx]] -= 1
        grad *= 1 - step / len(order)
        active_embeddings -= np.outer(
            frequencies, config.embedding_rate * (output_weights @ grad)
        )
        embeddings[buckets] = active_embeddings
        output_weights -= config.output_rate * np.outer(hidden, grad)
        bias -= config.output_rate * grad
    return pa.table(
        {"weights": [np.vstack([embeddings @ output_weights, bias]).tobytes()]}
    )
