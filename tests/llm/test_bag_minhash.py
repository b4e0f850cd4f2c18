from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    documents,
    apply_random_edits,
    make_near_duplicate_texts,
    generate_prose,
    read_sample_texts,
)
from waybill.llm import bag_minhash, overlap, queries
from waybill.llm.bag_minhash import (
    near_duplicate_texts,
    shingle_bags,
    compute_signatures,
)
from waybill.llm.overlap import deduplicate_by_cluster, pairwise_intersection_sizes
from waybill.llm.words import Bags


def shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def bags_of(*weights):
    entries = [
        (i, element, weight)
        for i, bag in enumerate(weights)
        for element, weight in enumerate(bag)
        if weight
    ]
    text_idx, element, weight = np.array(entries).T
    return Bags(len(weights), text_idx, element.astype(np.uint64), weight)


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1], [3]),
        ([5], [7]),
        ([1000, 1], [700, 300]),
        ([1] * 90 + [0] * 10, [1] * 100),
        ([3, 20, 0], [30, 7, 11]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(a, b):
    n_slots = 20_000
    signature_a, signature_b = compute_signatures(bags_of(a, b), n_slots)
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(
        similarity, abs=4 * (0.25 / n_slots) ** 0.5
    )


def test_signature_is_independent_of_spare_points_and_batching(monkeypatch):
    texts = [generate_prose(1, 300), "short", "again and " * 100]
    batched = compute_signatures(shingle_bags(pa.array(texts), 5), 64)
    monkeypatch.setattr(bag_minhash, "SPARE_POINTS", -4)
    assert (
        batched
        == np.vstack(
            [
                compute_signatures(shingle_bags(pa.array([text]), 5), 64)
                for text in texts
            ]
        )
    ).all()


def test_intersection_sizes_count_repeated_shingles_across_chunks(monkeypatch):
    monkeypatch.setattr(overlap, "MATRIX_CELLS", 500)
    texts = [*make_near_duplicate_texts()[:40], "", "x " * 30, "x " * 20]
    bags = list(map(shingles, texts))
    assert pairwise_intersection_sizes(shingle_bags(pa.array(texts), 5)).tolist() == [
        [(a & b).total() for b in bags] for a in bags
    ]


@pytest.mark.parametrize(("block_documents", "fan_out"), [(7, 3), (256, 1024)])
def test_clusters_match_brute_force(spark, monkeypatch, block_documents, fan_out):
    monkeypatch.setattr(overlap, "FAN_OUT", fan_out)
    texts = make_near_duplicate_texts() + EDGE_CASE_TEXTS
    rows = near_duplicate_texts(
        documents(spark, texts), block_documents=block_documents
    ).collect()
    expected = brute_force_clusters(dict(enumerate(map(shingles, texts))), 0.8)
    assert sorted(map(tuple, rows)) == [
        (doc_id, min_id, doc_id == min_id) for doc_id, min_id in expected.items()
    ]


@pytest.fixture
def n_read(spark, monkeypatch):
    """Return an accumulator that counts the texts shingled across all tasks, including repeats."""
    count = spark.sparkContext.accumulator(0)

    def count_and_shingle(texts, shingle_words):
        count.add(len(texts))
        return shingle_bags(texts, shingle_words)

    monkeypatch.setattr(bag_minhash, "shingle_bags", count_and_shingle)
    return count


def test_large_near_duplicate_cluster_scales_linearly(spark, n_read):
    texts = [
        apply_random_edits(original, i, 1)
        for i, original in enumerate([generate_prose(1, 200)] * 3000)
    ]
    clusters = near_duplicate_texts(documents(spark, texts), block_documents=50)
    assert {row.class_id for row in clusters.collect()} == {0}
    assert n_read.value < 2.1 * len(texts)


def test_shared_boilerplate_scales_linearly_without_missing_duplicates(spark, n_read):
    def measure_reads_per_text(n_texts):
        initial_count = n_read.value
        texts = [
            f"{boilerplate} {generate_prose(10 + i // 2, 35)} end{i}"
            for i in range(n_texts)
        ]
        clusters = near_duplicate_texts(documents(spark, texts), block_documents=50)
        assert all(row.class_id == row.doc_id // 2 * 2 for row in clusters.collect())
        return (n_read.value - initial_count) / n_texts

    boilerplate = generate_prose(1, 100)
    assert measure_reads_per_text(3000) < 1.1 * measure_reads_per_text(600)


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_prose(1, 104).split()
    words_b = generate_prose(2, 104).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    assert [
        row.class_id
        for row in sorted(near_duplicate_texts(documents(spark, texts)).collect())
    ] == [0, 0, 2, 3]


def test_deduplication_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    text_a = generate_prose(1, 50)
    text_b = generate_prose(2, 50)
    rows = [
        (5, text_a, "a"),
        (5, text_a, "a"),
        (7, text_a.upper(), "b"),
        (None, text_a, "c"),
        (-3, text_b, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    deduplicated = deduplicate_by_cluster(docs, near_duplicate_texts(docs))
    assert Counter(map(tuple, deduplicated.collect())) == Counter(
        [rows[0], rows[3], rows[4]]
    )


def test_query_matches_brute_force_on_sample_corpus(spark, medium_feed):
    expected = brute_force_clusters(
        dict(enumerate(map(shingles, read_sample_texts(medium_feed)))), 0.8
    )
    assert {
        row.doc_id: row.class_id
        for row in queries.text_duplicates(spark, medium_feed).collect()
    } == expected
    assert len(set(expected.values())) < len(set(read_sample_texts(medium_feed)))
