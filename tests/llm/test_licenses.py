import re
import textwrap
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, takewhile

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_prose,
    read_sample_texts,
)
from waybill.llm import queries
from waybill.llm.license_templates import (
    BSD_TEXT,
    BSD_THIRD_CLAUSE,
    MIT_TEXT,
    TEMPLATES,
    Template,
    read_templates,
)
from waybill.llm.licenses import normalise_lines, scan_licenses


def bigrams(text):
    return Counter(pairwise(normalise_lines(text).split()))


TEMPLATE_BIGRAMS = [
    (template.license, bigrams(template.text)) for template in TEMPLATES
]
MAX_TEMPLATE_BIGRAMS = max(counts.total() for _, counts in TEMPLATE_BIGRAMS)
KNOWN_BIGRAMS = set().union(*(counts for _, counts in TEMPLATE_BIGRAMS))


def candidate_passages(text, threshold):
    """Return the words of every contiguous span of sentences or lines short enough to reach the threshold."""
    segments = [
        tuple(words)
        for segment in re.split(r"\n|\. ", text)
        if (words := normalise_lines(segment).split())
    ]
    max_words = int(2 * MAX_TEMPLATE_BIGRAMS / threshold) - MAX_TEMPLATE_BIGRAMS + 2
    passages = set()
    for window in {
        tuple(segments[start : start + max_words]) for start in range(len(segments))
    }:
        passages.update(
            takewhile(lambda words: len(words) <= max_words, accumulate(window))
        )
    return passages


@cache
def overlaps(known_bigrams):
    passage_counts = Counter(known_bigrams)
    return [
        ((passage_counts & counts).total(), counts.total(), name)
        for name, counts in TEMPLATE_BIGRAMS
    ]


def brute_force_scores(text, threshold):
    """Score each candidate passage and the full text against every template. Return the top score per matched license."""
    best_scores = {}
    for words in {
        tuple(normalise_lines(text).split()),
        *candidate_passages(text, threshold),
    }:
        neg_dice, _, name = min(
            (-2 * n_shared / (max(len(words) - 1, 0) + size), -size, name)
            for n_shared, size, name in overlaps(
                tuple(bigram for bigram in pairwise(words) if bigram in KNOWN_BIGRAMS)
            )
        )
        if -neg_dice >= threshold:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return best_scores


def collect_scores(scanned):
    return [
        {match.license: match.dice for match in matches}
        for matches in collect_by_id(scanned, "matches")
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_does_not_drop_matches(spark, threshold):
    license_texts = [template.text for template in TEMPLATES[::5] + TEMPLATES[-12:]]
    texts = [
        apply_random_edits(text, i, len(text.split(" ")) * i // 25)
        for text in license_texts
        for i in range(5)
    ]
    texts += [
        f"{generate_prose(i, 30)}\n\n{text} {generate_prose(i, i % 4)}\n\n{generate_prose(i, 9)}"
        for i, text in enumerate(license_texts)
    ]
    texts += EDGE_CASE_TEXTS
    scores = collect_scores(scan_licenses(documents(spark, texts), threshold=threshold))
    assert scores == [brute_force_scores(text or "", threshold) for text in texts]


def test_detects_comment_header_and_notice_with_line_numbers(spark):
    header = "\n".join(f" * {line}" for line in MIT_TEXT.strip().split("\n"))
    text = f"/* Copyright 2020 Nobody\r\n *\n{header}\n */\n{generate_prose(1, 900)}\nALL RIGHTS RESERVED!"
    (row,) = scan_licenses(
        documents(spark, [text]).selectExpr("*", "1 AS License", "2 AS matches")
    ).collect()
    assert list(map(tuple, row.matches)) == [
        ("MIT", 1.0, 3, 16),
        ("LicenseRef-All-Rights-Reserved", 1.0, 19, 19),
    ]
    assert (row.license, row.dice, len(row)) == ("MIT", 1.0, 5)


@pytest.mark.parametrize("width", [30, 72, 10_000])
def test_detects_full_license_in_long_text_without_blank_lines(spark, width):
    full_templates = [template for template in TEMPLATES if "\n" in template.text]
    prefix, suffix = (
        [generate_prose(seed + i, 15) for i in range(60)] for seed in (0, 100)
    )
    wrapped = [
        textwrap.wrap(" ".join(template.text.split()), width, break_long_words=False)
        for template in full_templates
    ]
    scanned = scan_licenses(
        documents(spark, ["\n".join(prefix + lines + suffix) for lines in wrapped])
    )
    expected = [
        [(template.license, 1.0, 61, 60 + len(lines))]
        for template, lines in zip(full_templates, wrapped)
    ]
    assert [
        list(map(tuple, matches[:1])) for matches in collect_by_id(scanned, "matches")
    ] == expected


def test_detects_license_starting_and_ending_mid_line(spark):
    text = f"{generate_prose(1, 400)}. {MIT_TEXT.strip()} {generate_prose(2, 400)}"
    assert (
        collect_scores(scan_licenses(documents(spark, [text, text.replace("\n", " ")])))
        == [{"MIT": 1.0}] * 2
    )


def test_distinguishes_similar_licenses(spark):
    cases = {
        BSD_TEXT.format(third_clause=""): "BSD-2-Clause",
        BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE).replace(
            "the copyright holder", "Example"
        ): "BSD-3-Clause",
        "Licenced under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "A photo by nobody. licensed under cc by 4.0. Taken in May": "CC-BY-4.0",
        "Released under the bridge, with a license.": None,
    }
    assert collect_by_id(
        scan_licenses(documents(spark, list(cases))), "license"
    ) == list(cases.values())


def test_reads_custom_templates_and_breaks_ties_by_name(spark, tmp_path):
    for name in ("Zed", "Own"):
        (tmp_path / f"{name}.txt").write_text("Use this as you please.")
    templates = read_templates(str(tmp_path))
    assert templates[0] == Template("Own", "Use this as you please.")
    assert collect_by_id(
        scan_licenses(documents(spark, ["use this, as you please"]), templates[::-1]),
        "license",
    ) == ["Own"]


def test_query_matches_brute_force_on_sample_corpus(spark, small_feed):
    scores = collect_scores(queries.document_licenses(spark, small_feed))
    assert scores == [
        brute_force_scores(text, 0.8) for text in read_sample_texts(small_feed)
    ]
    assert any(scores)
