"""Tokenize a chunk of texts into flat arrays of offsets and hashes, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import mix, sizes_to_offsets, concat_ranges

# The fractional part of the golden ratio in 64 bits. It is odd, and therefore invertible modulo 2^64.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
ELEMENT_BITS = 48


class Words(NamedTuple):
    """Words in reading order. Offsets index into the source ``CodePoints``."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class CodePoints:
    """The code points of several texts in one array, with a space before each text and after the last."""

    def __init__(self, texts: pa.Array):
        self.n_texts = len(texts)
        self.codes = np.frombuffer(
            " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        # Offsets of the separator spaces.
        self.bounds = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self._powers = np.cumprod(np.full(len(self.codes), GOLDEN_RATIO_64, np.uint64))
        self._sums = np.cumsum(self._powers * self.codes)

    def where(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return a boolean mask of the code points that satisfy a ``numpy.strings`` predicate."""
        return predicate(np.arange(self.codes.max() + 1, dtype="<u4").view("<U1")).take(
            self.codes
        )

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return position-independent 64-bit hashes of the substrings ``[start, end)``."""
        shifted = (self._sums[end - 1] - self._sums[start - 1]) * self._powers[-start]
        return mix(
            shifted * pow(GOLDEN_RATIO_64, -len(self.codes), 2**64)
            + (end - start).astype(np.uint64)
        )

    def split(self) -> Words:
        """Split on whitespace, keeping punctuation."""
        return self._runs(~self.where(np.strings.isspace))

    def words(self) -> Words:
        """Return the runs of alphanumeric characters."""
        return self._runs(self.where(np.strings.isalnum))

    def _runs(self, mask: np.ndarray) -> Words:
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        start, end = edges[::2], edges[1::2]
        text_no = np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(start, self.bounds))
        )
        return Words(text_no, start, end, self.hash(start, end))


class Bags(NamedTuple):
    """One multiset per text, stored as its distinct elements in ascending order and their counts."""

    n_texts: int
    text_no: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.text_no, self.weight, self.n_texts).astype(np.int64)

    def tokens(self) -> np.ndarray:
        """Return a token per (element, occurrence index), so that set overlap equals multiset overlap."""
        occurrence = concat_ranges(0, self.weight).astype(np.uint64)
        return mix(np.repeat(self.element, self.weight) + occurrence * GOLDEN_RATIO_64)


BagExtractor = Callable[[pa.Array], Bags]


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes so they can be packed into one sort key with the text's index in its chunk."""
    return hashes >> (64 - ELEMENT_BITS)


def count_per_text(n_texts: int, text_no: np.ndarray, hashes: np.ndarray) -> Bags:
    if n_texts > 1 << (64 - ELEMENT_BITS):
        raise ValueError(f"{n_texts} texts are too many for one chunk")
    keys, counts = np.unique(
        text_no.astype(np.uint64) << ELEMENT_BITS | truncate_hashes(hashes),
        return_counts=True,
    )
    return Bags(
        n_texts,
        (keys >> ELEMENT_BITS).astype(np.int64),
        keys & (1 << ELEMENT_BITS) - 1,
        counts,
    )


def hash_word_chains(
    words: Words, starts: np.ndarray, text_no: np.ndarray, length: int, step: int = 1
) -> np.ndarray:
    """Hash ``length`` words from each index in ``starts`` with stride ``step``, truncating at the end of the text."""
    padding = np.zeros(length * step, np.int64)
    hashes = np.append(words.hash, padding.view(np.uint64))
    word_text_no = np.append(words.text_no, padding - 1)
    chains = np.zeros(len(starts), np.uint64)
    for offset in range(0, length * step, step):
        positions = starts + offset
        chains = chains * GOLDEN_RATIO_64 + hashes[positions] * (
            word_text_no[positions] == text_no
        )
    return mix(chains)
