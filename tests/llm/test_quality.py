import zlib

import numpy as np
import pyarrow.parquet as pq

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from waybill.llm import queries
from waybill.llm.corpus import train_quality_model
from waybill.llm.quality import TrainingConfig, fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = TrainingConfig(steps=3000)


def make_labelled_docs(start_seed, count):
    """Return texts and labels: 1 for clean prose, 0 for prose degraded with all-caps exclamations or repeated words."""
    transforms = [
        str,
        lambda word: f"{word.upper()}!!",
        str,
        lambda word: " ".join([word] * 6),
    ]
    seeds = range(start_seed, start_seed + count)
    return [
        " ".join(map(transforms[seed % 4], generate_prose(seed, 40).split()))
        for seed in seeds
    ], [1 - seed % 2 for seed in seeds]


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    texts, labels = make_labelled_docs(0, 120)
    model = fit_quality_model(
        documents(spark, texts),
        spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA),
        FAST_TRAINING,
    )
    unseen_texts, expected = make_labelled_docs(1000, 60)
    scores = collect_by_id(
        score_quality(documents(spark, unseen_texts + EDGE_CASE_TEXTS), model), "score"
    )
    assert [int(score >= 0.5) for score in scores[:60]] == expected
    assert all(0 <= score <= 1 for score in scores)
    assert len(set(scores[60:64])) == 1


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark):
    texts, labels = make_labelled_docs(0, 40)
    docs = documents(spark, [*texts, None, "x", "y", "z"])
    clean_labels = [*enumerate(labels), (40, 0)]
    noisy_labels = [
        *clean_labels[::-1],
        *clean_labels[:5],
        (41, None),
        (42, 7),
        (43, 0),
        (43, 1),
        (None, 1),
        (99, 0),
    ]
    clean_model = fit_quality_model(
        docs, spark.createDataFrame(clean_labels, LABELS_SCHEMA), FAST_TRAINING
    )
    noisy_model = fit_quality_model(
        docs.union(docs).selectExpr("*", "0 AS label"),
        spark.createDataFrame(noisy_labels, LABELS_SCHEMA),
        FAST_TRAINING,
    )
    assert (clean_model.logits == noisy_model.logits).all() and clean_model.logits.any()


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, ["some text", None])
    assert collect_by_id(
        score_quality(
            docs, fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
        ),
        "score",
    ) == [0.5, 0.5]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    texts, labels = make_labelled_docs(0, 40)
    held_out = [
        (doc_id, label)
        for doc_id, label in enumerate(labels)
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    spark.createDataFrame(held_out, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        held_out
        and not train_quality_model(documents(spark, texts), str(tmp_path)).logits.any()
    )


def test_query_predicts_held_out_labels(spark, large_feed):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, large_feed).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    labels = pq.read_table(f"{large_feed}/labels.parquet").to_pylist()
    for quality in (0, 1):
        class_rows = [
            rows[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.97
        )


def test_unmatched_labels_do_not_count_towards_max_rows(spark):
    docs = documents(spark, ["buy buy buy now now", generate_prose(1, 50)])
    labels = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS quality")
    spam_score, prose_score = collect_by_id(
        score_quality(
            docs, fit_quality_model(docs, labels, TrainingConfig(max_rows=2))
        ),
        "score",
    )
    assert spam_score < 0.5 < prose_score
