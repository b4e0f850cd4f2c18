"""Token counts under a byte-level BPE vocabulary, for sizing a corpus without storing its token ids."""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from waybill.llm.batches import annotate, to_valid_utf8

# The byte-level BPE pre-tokenization pattern, which splits text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 32


@dataclass(frozen=True)
class BpeMerges:
    """The merge rank of each symbol pair, and the special tokens that always count as one token.

    A symbol is a byte sequence stored as Latin-1 text. ``unassigned`` characters are split like punctuation.
    """

    ranks: Mapping[tuple[str, str], int]
    specials: tuple[str, ...] = ()
    unassigned: frozenset[str] = frozenset()


def read_merges(path: str) -> BpeMerges:
    """Read a byte-level BPE file in the ``tokenizers`` format. The file is only needed on the driver."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = not (
        spec["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or model.get("ignore_merges")
    )
    if (model["type"], pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ) or not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    # The file encodes bytes that are whitespace or unprintable in Latin-1 as U+0100 and up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    ranks = {
        (left.translate(byte_decoder), right.translate(byte_decoder)): rank
        for rank, (left, right) in enumerate(pairs)
    }
    return BpeMerges(
        ranks,
        tuple(token["content"] for token in spec["added_tokens"]),
        _unassigned_letters(),
    )


def count_tokens(
    docs: DataFrame, merges: BpeMerges, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, then ``n_bytes`` and ``n_tokens`` of the full ``text``, for each input row.

    Null and empty texts count as 0. No BOS or EOS token is added, and a special token within a text
    counts as one. Duplicate rows are preserved. Output columns replace ``keep`` columns of the same name.
    """
    cache = _TokenCountCache(merges)

    def count_chunk(texts: pa.Array) -> list[pa.Array]:
        n_tokens = pa.array(map(cache.in_text, texts.to_pylist()), pa.int64())
        return [pc.binary_length(texts).cast(pa.int64()), n_tokens]

    return annotate(
        docs,
        keep,
        [to_valid_utf8()],
        count_chunk,
        {"n_bytes": "bigint", "n_tokens": "bigint"},
    )


def count_word_tokens(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count a word's tokens as bytes minus merges, in O(n log n). On ties, the leftmost pair merges first.

    The symbols form a linked list, and a heap orders adjacent pairs by rank. Stale heap entries are
    skipped when popped, because the pair at their position no longer has the recorded rank.
    """
    get_rank = ranks.get
    # The trailing empty symbol is a sentinel for both ends; the first symbol reaches it through index -1.
    symbols = [*word.encode().decode("latin-1"), ""]
    n_bytes, n_merges = len(symbols) - 1, 0
    prev_links = list(range(-1, n_bytes))
    next_links = list(range(1, n_bytes + 1))
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        next_links[left], prev_links[next_pos] = next_pos, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_pos], merged))) is not None:
            heappush(heap, (rank, prev_pos))
        if (rank := get_rank((merged, symbols[next_pos]))) is not None:
            heappush(heap, (rank, left))
    return n_bytes - n_merges


def _unassigned_letters() -> frozenset[str]:
    """Return the recently added Unicode letters and digits that ``regex`` recognizes but ``tokenizers`` does not."""
    letters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned = (letter for letter in letters if unicodedata.category(letter) == "Cn")
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    return frozenset(
        letter
        for letter in unassigned
        if len(pre_tokenizer.pre_tokenize_str("!" + letter)) == 1
    )


class _TokenCountCache(dict):
    """A bounded cache of token counts per word, computed on a cache miss."""

    def __init__(self, merges: BpeMerges):
        super().__init__()
        longest_first = sorted(merges.specials, key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._word = regex.compile(WORD_PATTERN)
        self._ranks = merges.ranks
        self._unassigned = merges.unassigned

    def __missing__(self, word: str) -> int:
        n_tokens = count_word_tokens(word, self._ranks)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens

    def in_text(self, text: str) -> int:
        parts = self._specials.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(self.__getitem__, self._words(part))) for part in parts)
        )

    def _words(self, text: str) -> list[str]:
        if text.isascii() or self._unassigned.isdisjoint(text):
            return self._word.findall(text)
        masked = "".join(
            "!" if character in self._unassigned else character for character in text
        )
        return [
            text[match.start() : match.end()] for match in self._word.finditer(masked)
        ]
