"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "same words",
    "same words",
    "  two  spaces   and more  ",
    "İstanbul ǅ ß ſ é   ▁marker▁ ⁇",
    "日本語のテキスト 😀🧪 \U0010ffff \x00 \x1f\x85",
    "<s> </s> <unk> <0x41> <|endoftext|><|endoftext|> <|endoftext",
    "it's they'RE 12345 67.89 !!! ...",
    "a" * 30_000,
    "long text with a few words. " * 60_000,
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def read_sample_texts(corpus_dir: str) -> list[str]:
    """Read the texts from a corpus directory, ordered by doc_id."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random pseudo-words interspersed with stopwords."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("bdgklmnprstaeiou", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "a", "is"]) if rng.random() < 0.25 else word
        for word in words
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}".replace(".", "")
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    """Build near-duplicates above and below 0.8 similarity, a revision chain, texts sharing a passage and exact duplicates."""
    texts = [
        apply_random_edits(generate_prose(base_seed, 150), 100 * base_seed + i, i % 5)
        for base_seed in range(6)
        for i in range(12)
    ]
    texts += [
        apply_random_edits(generate_prose(10, 300), i, 1 + i % 4) for i in range(90)
    ]
    for i in range(25):
        texts.append(
            apply_random_edits(texts[-1] if i else generate_prose(11, 200), i, 3)
        )
    texts += [
        f"{generate_prose(12, 80)} {generate_prose(1000 + i, 4 + i // 2)}"
        for i in range(50)
    ]
    texts += [generate_prose(13, 40)] * 60 + [
        generate_prose(2000 + i, 60) for i in range(30)
    ]
    texts += [
        " ".join([generate_prose(14, 10)] * repeats) for repeats in (1, 2, 10, 11, 40)
    ]
    random.Random(0).shuffle(texts)
    return texts


def weighted_jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total() if a or b else 1.0


def min_id_per_component(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    bags: Mapping[int, Counter], threshold: float
) -> dict[int, int]:
    elements = {node: set(bag) for node, bag in bags.items()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(bags, 2)
        if not elements[a] or elements[a] & elements[b]
    )
    return min_id_per_component(
        bags,
        [
            (a, b)
            for a, b in candidate_pairs
            if weighted_jaccard(bags[a], bags[b]) >= threshold
        ],
    )
