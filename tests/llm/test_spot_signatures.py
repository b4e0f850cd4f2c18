import re
from collections import Counter

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    collect_by_id,
    documents,
    make_near_duplicate_texts,
    generate_prose,
    read_sample_texts,
    weighted_jaccard,
)
from waybill.llm import queries
from waybill.llm.spot_signatures import (
    SpotSignatureExtractor,
    fingerprint,
    likeness,
    matching_documents,
)


def spot_signatures(text, spots=SpotSignatureExtractor()):
    words = re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())
    anchors = set(spots.anchors.split())
    stopwords = anchors | set(spots.function_words.split())
    signatures, lookahead = Counter(), []
    for word in reversed(words):
        if word in anchors and (
            chain := lookahead[spots.distance - 1 :: spots.distance]
        ):
            signatures[word, *chain] += 1
        elif word not in stopwords:
            lookahead = [word, *lookahead][: spots.distance * spots.chain_length]
    if signatures.total() < min(len(words) / 25, 10):
        signatures.update(
            ("", *words[i : i + spots.chain_length]) for i in range(len(words))
        )
    return signatures


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureExtractor(),
        SpotSignatureExtractor(anchors="the", chain_length=2, distance=2),
    ],
)
@pytest.mark.parametrize("threshold", [0.0, 0.8])
def test_likeness_equals_weighted_jaccard_of_signatures(spark, spots, threshold):
    texts = sorted(make_near_duplicate_texts())[::3] + EDGE_CASE_TEXTS
    pairs = list(zip(texts, texts[1:]))
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id bigint, a string, b string",
    )
    scored_df = fingerprint(pairs_df, {"a": "a", "b": "b"}, spots).withColumn(
        "likeness", likeness("a", "b", threshold)
    )
    expected = [
        weighted_jaccard(spot_signatures(a, spots), spot_signatures(b, spots))
        for a, b in pairs
    ]
    assert collect_by_id(scored_df, "likeness") == [
        value if value >= threshold else 0 for value in expected
    ]


def test_fingerprint_ignores_leading_navigation_boilerplate(spark):
    article = "The " + generate_prose(1, 100)
    texts = [
        article,
        f"Home | News | Contact\n{article.upper()}",
        generate_prose(2, 100),
        None,
        "?!",
    ]
    plain, with_menu, unrelated, null, punctuation_only = collect_by_id(
        fingerprint(documents(spark, texts)), "fingerprint"
    )
    assert plain == with_menu != unrelated
    assert len(plain) == spot_signatures(article).total()
    assert null == punctuation_only == []


def test_long_texts_match_on_shared_paragraph_but_not_on_single_anchor(spark):
    menu, other_menu = (
        " | ".join(f"{prefix}{i}" for i in range(2_000)) for prefix in ("item", "entry")
    )
    footer = "See the small print"
    article = "The " + generate_prose(1, 100)
    texts = [
        f"{menu}\n{footer}",
        f"{other_menu}\n{footer}",
        f"Home | {menu}",
        f"{menu}\n{article}",
        article,
    ]
    assert collect_by_id(matching_documents(documents(spark, texts)), "class_id") == [
        0,
        1,
        0,
        3,
        3,
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_clusters_match_brute_force(spark, threshold):
    texts = make_near_duplicate_texts() + EDGE_CASE_TEXTS
    expected = brute_force_clusters(
        dict(enumerate(map(spot_signatures, texts))), threshold
    )
    clusters_df = matching_documents(
        documents(spark, texts), threshold, block_documents=16
    )
    assert collect_by_id(clusters_df, "class_id") == list(expected.values())


def test_fingerprint_query_matches_brute_force_on_sample_corpus(spark, small_feed):
    rows = sorted(queries.fingerprint_matches(spark, small_feed).collect())
    signatures_by_id = {
        row.doc_id: spot_signatures(text)
        for row, text in zip(rows, read_sample_texts(small_feed), strict=True)
    }
    assert {row.doc_id: row.class_id for row in rows} == brute_force_clusters(
        signatures_by_id, 0.8
    )
    assert not all(row.kept for row in rows)
