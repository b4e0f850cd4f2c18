"""Licence detection by matching passages against templates. Uses only built-in functions and no shuffle.

Passages and templates are normalised to lower-case words and scored by the Dice coefficient of their
multisets of word bigrams, 2 |A n B| / (|A| + |B|). A score of t requires t / (2 - t) <= |A| / |B| <=
(2 - t) / t, so a length filter prunes most templates before comparison. The same bound is applied to
prefix sums to prune passages with too few template bigrams before those passages are built.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import to_valid_utf8
from waybill.llm.license_templates import TEMPLATES, Template

# Replacements applied in order to lower-case text; each pattern behaves the same in Java and Python.
# Only words, line breaks and sentence-ending full stops remain.
NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("https:", "http:"),
    (r"[^\p{L}\p{N}\n ](?<!\.(?= ))", " "),
)
TEMPLATES_TYPE = "array<struct<license: string, size: int, bigrams: array<string>, repeated: array<struct<bigram: string, n: int>>>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add the licence ``matches`` found in each row's ``text``, and the best match's ``license`` and ``dice``.

    Text is split into segments at line breaks and sentence boundaries. A passage is any sequence of
    consecutive segments, and matches its best template if the score is at least ``threshold``.
    ``matches`` holds the best passage per licence: license, dice, and 1-based first_line and last_line.
    Matches are sorted by score and template length descending, then by licence and lines ascending.

    Text with no match, including null or empty text, has no ``matches`` and null ``license`` and ``dice``.
    Rows are processed independently, and input columns with those three names are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    bigram_counts = [
        Counter(map(" ".join, pairwise(normalise_lines(template.text).split())))
        for template in templates
    ]
    if not bigram_counts or not all(bigram_counts):
        raise ValueError("there must be templates, of two words or more each")
    # The epsilon prevents rounding errors from pruning a passage that is exactly on a bound.
    min_ratio = threshold / (2 - threshold) - 1e-9
    sizes = [counts.total() for counts in bigram_counts]
    template_records = [
        {
            "license": template.license,
            "size": counts.total(),
            "bigrams": list(counts),
            "repeated": [
                {"bigram": bigram, "n": n} for bigram, n in counts.items() if n > 1
            ],
        }
        for template, counts in zip(templates, bigram_counts)
    ]
    template_array = F.from_json(F.lit(json.dumps(template_records)), TEMPLATES_TYPE)
    known_bigrams = sorted(set().union(*bigram_counts))

    def match_passage(passage: Column) -> Column:
        best = _best_template_match(
            template_array, passage["known"], passage["size"], threshold
        )
        return _let(
            best,
            lambda best: best.withField("first_line", passage.first).withField(
                "last_line", passage.last
            ),
        )

    segments = _build_segments(_sentences_per_line(to_valid_utf8()), known_bigrams)
    matches = _let(
        segments,
        lambda segments: _match_passages(
            segments, match_passage, min(sizes), max(sizes), min_ratio
        ),
    )
    docs_with_matches = docs.withColumn(
        "matches", _let(F.array_sort(matches), _best_match_per_license)
    )
    best = F.get("matches", 0)
    return docs_with_matches.withColumns(
        {"license": best["license"], "dice": best["dice"]}
    )


def normalise_lines(text: str) -> str:
    """Normalise text to lower-case words, preserving line breaks."""
    text = text.lower()
    for pattern, replacement in NORMALISATION_RULES:
        text = regex.sub(pattern, replacement, text)
    return text.replace(".", " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _sentences_per_line(text: Column) -> Column:
    """Normalise and tokenise text into nested arrays of lines, sentences and words."""
    text = F.lower(text)
    for pattern, replacement in NORMALISATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)

    def tokenise_line(line: Column) -> Column:
        return F.transform(
            F.split(line, r"\."),
            lambda sentence: F.array_remove(F.split(sentence, " "), ""),
        )

    return F.transform(F.split(text, "\n"), tokenise_line)


def _build_segments(lines: Column, known_bigrams: Sequence[str]) -> Column:
    """Build one segment per non-empty sentence of each line, with its ``line``, ``n_words`` and template bigrams.

    ``inner`` holds those within the segment. ``joined`` adds the one spanning the boundary with the previous segment.
    """
    first_words = sorted({bigram.split()[0] for bigram in known_bigrams})

    def filter_known(bigrams: Column) -> Column:
        return F.filter(bigrams, lambda bigram: bigram.isin(known_bigrams))

    def add_line_number(sentences: Column, index: Column) -> Column:
        return F.transform(
            sentences,
            lambda words: F.struct((index + 1).alias("line"), words.alias("words")),
        )

    def build_segment(segment: Column, previous: Column) -> Column:
        words = segment["words"]
        bigrams = F.transform(
            words,
            lambda word, i: F.when(
                word.isin(first_words), make_bigram(word, F.get(words, i + 1))
            ),
        )
        boundary_bigram = filter_known(
            F.array(make_bigram(F.element_at(previous["words"], -1), words[0]))
        )
        base_fields = (segment["line"].alias("line"), F.size(words).alias("n_words"))
        return _let(
            filter_known(bigrams),
            lambda inner: F.struct(
                *base_fields,
                inner.alias("inner"),
                F.concat(boundary_bigram, inner).alias("joined"),
            ),
        )

    def make_bigram(word: Column, next_word: Column) -> Column:
        return F.concat(word, F.lit(" "), next_word)

    non_empty = F.filter(
        F.flatten(F.transform(lines, add_line_number)),
        lambda segment: F.size(segment["words"]) > 0,
    )
    return _let(
        non_empty,
        lambda non_empty: F.transform(
            non_empty,
            lambda segment, i: build_segment(segment, F.get(non_empty, i - 1)),
        ),
    )


def _match_passages(
    segments: Column,
    match_passage: Callable[[Column], Column],
    min_size: int,
    max_size: int,
    min_ratio: float,
) -> Column:
    """Match all sequences of consecutive segments against templates of ``min_size`` to ``max_size`` bigrams.

    ``match_passage`` receives a passage's ``first`` and ``last`` line, its ``size`` and its ``known`` bigrams.
    """

    def find_matches(word_offsets: Column, known_offsets: Column) -> Column:
        def find_matches_from(segment: Column, first: Column) -> Column:
            def count_bigrams(last: Column) -> Column:
                return word_offsets[last + 1] - word_offsets[first] - 1

            def count_known(last: Column) -> Column:
                return (
                    known_offsets[last + 1]
                    - known_offsets[first + 1]
                    + F.size(segment["inner"])
                )

            def is_within_bounds(last: Column) -> Column:
                # Both counts are monotonic in passage length, so no longer passage can match once either is too high.
                within_limits = (count_bigrams(last) <= max_size / min_ratio) & (
                    count_bigrams(last) - count_known(last)
                    <= max_size / min_ratio - max_size
                )
                return F.when(last < F.size(segments), within_limits)

            def is_candidate(last: Column) -> Column:
                return (
                    count_known(last)
                    >= F.greatest(count_bigrams(last), F.lit(min_size)) * min_ratio
                )

            def build_passage(last: Column) -> Column:
                segment_bigrams = F.transform(
                    F.sequence(first, last),
                    lambda i: F.when(i == first, segment["inner"]).otherwise(
                        segments[i]["joined"]
                    ),
                )
                line_fields = (
                    segment["line"].alias("first"),
                    segments[last]["line"].alias("last"),
                )
                return F.struct(
                    *line_fields,
                    count_bigrams(last).alias("size"),
                    F.flatten(segment_bigrams).alias("known"),
                )

            end_indices = F.filter(
                F.sequence(
                    first,
                    _bisect_last(first, int(max_size / min_ratio), is_within_bounds),
                ),
                is_candidate,
            )
            return F.filter(
                F.transform(F.transform(end_indices, build_passage), match_passage),
                F.isnotnull,
            )

        return F.flatten(F.transform(segments, find_matches_from))

    known_offsets = _offsets(
        F.transform(segments, lambda segment: F.size(segment["joined"]))
    )
    return _let(
        _offsets(segments["n_words"]),
        lambda words: _let(known_offsets, lambda known: find_matches(words, known)),
    )


def _offsets(sizes: Column) -> Column:
    """Return the prefix sums of ``sizes``, starting with 0.

    Expanding each size into a countdown to 0 takes linear time, unlike repeatedly appending to an array.
    """
    countdowns = F.flatten(
        F.transform(
            F.concat(F.array(F.lit(0)), sizes), lambda size: F.sequence(size, F.lit(0))
        )
    )
    zero_positions = F.filter(
        F.transform(
            countdowns, lambda remaining, position: F.when(remaining == 0, position)
        ),
        F.isnotnull,
    )
    return F.transform(zero_positions, lambda position, i: position - i)


def _bisect_last(
    start: Column, max_steps: int, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the last index after ``start`` up to which ``predicate`` holds, or ``start`` if there is none."""
    steps = F.lit(
        [1 << bit for bit in reversed(range(min(max_steps.bit_length(), 30)))]
    )
    return F.aggregate(
        steps,
        start,
        lambda index, step: F.when(predicate(index + step), index + step).otherwise(
            index
        ),
    )


def _best_template_match(
    templates: Column, known_bigrams: Column, size: Column, threshold: float
) -> Column:
    """Return the best template match for a passage of ``size`` bigrams, or null if none reaches ``threshold``.

    ``known_bigrams`` holds the passage's bigrams that occur in any template. The struct fields are
    ordered so that better matches sort first.
    """

    def dice_score(n_shared: Column, template: Column) -> Column:
        return 2 * n_shared / (size + template["size"])

    def score_template(template: Column) -> Column:
        def add_repeats(acc: Column, entry: Column) -> Column:
            n_shared = F.least(
                entry["n"],
                F.size(known_bigrams)
                - F.size(F.array_remove(known_bigrams, entry["bigram"])),
            )
            return acc + F.greatest(n_shared - 1, F.lit(0))

        n_shared_distinct = F.size(
            F.array_intersect(known_bigrams, template["bigrams"])
        )
        score = dice_score(
            F.aggregate(template["repeated"], n_shared_distinct, add_repeats), template
        )
        return F.struct(
            (-score).alias("minus_dice"),
            -template["size"],
            template["license"].alias("license"),
        )

    def can_reach_threshold(template: Column, n_distinct: Column) -> Column:
        n_repeats = template["size"] - F.size(template["bigrams"])
        return (
            dice_score(
                F.least(
                    F.size(known_bigrams), template["size"], n_distinct + n_repeats
                ),
                template,
            )
            >= threshold
        )

    candidates = _let(
        F.size(F.array_distinct(known_bigrams)),
        lambda n: F.filter(
            templates, lambda template: can_reach_threshold(template, n)
        ),
    )
    return F.array_min(
        F.filter(
            F.transform(candidates, score_template),
            lambda match: -match["minus_dice"] >= threshold,
        )
    )


def _best_match_per_license(matches: Column) -> Column:
    def get_first_match(license_id: Column) -> Column:
        return F.get(F.filter(matches, lambda match: match["license"] == license_id), 0)

    def format_match(match: Column) -> Column:
        line_fields = (
            match[field].alias(field) for field in ("first_line", "last_line")
        )
        return F.struct(
            match["license"].alias("license"),
            (-match["minus_dice"]).alias("dice"),
            *line_fields,
        )

    return F.transform(
        F.transform(F.array_distinct(matches["license"]), get_first_match), format_match
    )
