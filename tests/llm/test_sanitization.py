"""Tests for PII sanitization. All names, addresses and numbers are synthetic."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, read_sample_texts
from waybill.llm import queries
from waybill.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from waybill.llm.sanitization import SanitizationPolicy, sanitize


def is_card(match):
    digits = re.findall("[0-9]", match)[::-1]
    luhn_sum = sum(
        int("0246813579"[int(digit)] if i % 2 else digit)
        for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
]
TEXT_FRAGMENTS = [
    *"a_@.- +(0😀٣",
    "b.c",
    "a@b.c",
    "1.2",
    "256",
    "0000",
    "4111111111111111",
]


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_brute_force_and_prefilter_has_no_false_negatives(text):
    assert find_identifiers(text) == brute_force(text)
    assert re.search(PREFILTER_PATTERN, text) or not brute_force(text)


def test_long_near_matches_take_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "1.", "a@", "+1", "0"):
        find_identifiers(fragment * 200_000 + ".1.1 @")
    assert time.process_time() - start_time < 20


def test_masks_entities_and_leaves_other_texts_unchanged(spark):
    texts = [
        "😀 jo@mail.example, 192.0.2.1; call +1 (555) 010-9999",
        "+4222222222222 or 4111 1111 1111 1111",
        "1.2.3.456",
    ]
    result_df = sanitize(
        documents(spark, texts + EDGE_CASE_TEXTS), SanitizationPolicy(min_documents=2)
    )
    masked = ["😀 [EMAIL], [IP]; call [PHONE]", "[PHONE] or [CARD]", "1.2.3.456"]
    assert collect_by_id(result_df, "text") == masked + EDGE_CASE_TEXTS
    assert [
        list(map(tuple, spans)) for spans in collect_by_id(result_df, "spans")
    ] == list(map(brute_force, texts + EDGE_CASE_TEXTS))


def test_quasi_identifiers_are_generalised_or_removed(spark):
    """The email address appears in 4 of 100 texts, so its information content is log(25).

    A word that appears in those 4 texts and k others has a disclosure risk of log(100 / (4 + k)).
    """
    mentions = [
        f"Harpist Zyx of the lake, {address} writes"
        for address in ["jo@mail.example", "JO@mail.example"] * 2
    ]
    other_texts = ["the harbour of the town"] * 92 + [
        "lake",
        "writes",
        "writes",
        "Quaint once@mail.example",
    ]
    texts = collect_by_id(sanitize(documents(spark, mentions + other_texts)), "text")
    assert texts[:4] == ["Har* [REMOVED] of the [REMOVED], [EMAIL] writes"] * 4
    assert texts[4:] == [*other_texts[:-1], "[REMOVED] [EMAIL]"]

    strict_df = sanitize(
        documents(spark, mentions + other_texts),
        SanitizationPolicy(max_disclosure=0.85, min_documents=3),
    )
    assert collect_by_id(strict_df, "text")[4:] == [*other_texts[:-1], "Quaint [EMAIL]"]
    assert (
        collect_by_id(strict_df, "text")[0]
        == "Har* [REMOVED] of the [REMOVED], [EMAIL] [REMOVED]"
    )
    word_spans = [
        ("generalised", 0, 7),
        ("removed", 8, 11),
        ("removed", 19, 23),
        ("removed", 41, 47),
    ]
    assert collect_by_id(strict_df, "spans")[0] == [("email", 25, 40), *word_spans]


def test_quasi_identifiers_are_sanitized_regardless_of_distance_from_entity(spark):
    body = "the town " * 200
    expected_by_text = {
        f"Zyx {body}jo@mail.example": f"[REMOVED] {body}[EMAIL]",
        f"{body}Zyx jo@mail.example": f"{body}[REMOVED] [EMAIL]",
        f"Quaint {body}a@mail.example b@mail.example": f"[REMOVED] {body}[EMAIL] [EMAIL]",
    }
    docs = documents(spark, [*expected_by_text, *["the town"] * 50])
    assert collect_by_id(sanitize(docs), "text") == [
        *expected_by_text.values(),
        *["the town"] * 50,
    ]
    min_support_texts = collect_by_id(
        sanitize(docs, SanitizationPolicy(min_documents=2)), "text"
    )
    assert min_support_texts[:3] == [
        *list(expected_by_text.values())[:2],
        f"Quaint {body}[EMAIL] [EMAIL]",
    ]


def test_word_inside_email_address_counts_as_cooccurrence(spark):
    texts = [
        "Zyx, the zyx@mail.example",
        *["the zyx@mail.example"] * 3,
        *["the town"] * 50,
    ]
    assert collect_by_id(sanitize(documents(spark, texts)), "text")[:2] == [
        "[REMOVED], the [EMAIL]",
        "the [EMAIL]",
    ]


def test_names_listed_in_policy_are_sanitized(spark):
    texts = [
        "the oboist Zoé Madeup",
        "ZOÉ MADEUP, the oboist",
        "the oboist, zoé madeup",
        "the Zoé Madeups",
    ]
    result_df = sanitize(
        documents(spark, texts + ["the end"] * 20),
        SanitizationPolicy(names=("Zoé Madeup",)),
    )
    expected = [
        "the [REMOVED] [NAME]",
        "[NAME], the [REMOVED]",
        "the [REMOVED], [NAME]",
        "the Zoé Madeups",
    ]
    assert collect_by_id(result_df, "text")[:4] == expected


def test_personal_data_query_matches_brute_force_on_sample_corpus(spark, medium_feed):
    rows = sorted(queries.personal_data(spark, medium_feed).collect())
    for row, spans in zip(
        rows, map(brute_force, read_sample_texts(medium_feed)), strict=True
    ):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(spans)
    assert any(row.n_email for row in rows)
