"""Near-duplicate detection using the Jaccard similarity of word shingles, weighted by occurrence count.

Signatures follow Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018. Each unit of
a shingle's weight has its own Poisson process, whose points are assigned to random signature slots.
Each slot keeps its earliest point. The probability that two bags match in a slot equals their similarity.
"""

from __future__ import annotations

from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm.arrays import to_list_array, mix, sizes_to_offsets, concat_ranges
from waybill.llm.overlap import BLOCK_DOCUMENTS, cluster_near_duplicates
from waybill.llm.words import (
    GOLDEN_RATIO_64,
    Bags,
    CodePoints,
    hash_word_chains,
    count_per_text,
)

# Extra points per slot, on top of ln(slots), needed for about 95% of signatures to have no empty slot.
SPARE_POINTS = 3


def near_duplicate_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_slots: int = 6,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` (the minimum id in its duplicate cluster) and a ``kept`` flag.

    Candidate pairs that share an LSH band are compared exactly, so no edge is below ``threshold``. With
    the default bands, the false negative probability is 6e-5 at similarity 0.8 and 3e-7 at 0.85.

    Texts are lowercased and split on whitespace. A text shorter than a shingle counts as one shingle;
    null and blank texts have no shingles and form a single cluster. Rows with the same id are treated
    as one document, rows with a null id are dropped, and other columns are ignored.
    """
    build_bags = partial(shingle_bags, shingle_words=shingle_words)
    compute_buckets = partial(_compute_band_keys, bands=bands, band_slots=band_slots)
    return cluster_near_duplicates(
        docs, build_bags, compute_buckets, threshold, block_documents
    )


def shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    words = CodePoints(pc.utf8_lower(texts)).split()
    n_words = np.bincount(words.text_no, minlength=len(texts))
    shingle_starts = concat_ranges(
        sizes_to_offsets(n_words)[:-1],
        np.maximum(n_words - shingle_words + 1, n_words > 0),
    )
    text_no = words.text_no[shingle_starts]
    return count_per_text(
        len(texts),
        text_no,
        hash_word_chains(words, shingle_starts, text_no, shingle_words),
    )


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute each bag's signature: the earliest arrival time per slot, or infinity for an empty bag.

    Processes are simulated only up to a time horizon by which all slots are likely to be filled. Bags
    with unfilled slots are retried with double the horizon, so it does not affect the result.
    """
    signatures = np.full((bags.n_texts, n_slots), np.inf)
    sizes = bags.sizes()
    horizon = n_slots * (log(n_slots) + SPARE_POINTS) / np.maximum(sizes, 1)
    is_pending = sizes > 0
    while is_pending.any():
        mask = is_pending[bags.text_no]
        roots = _root_processes(
            bags.text_no[mask], bags.element[mask], bags.weight[mask]
        )
        _record_points(signatures, *_split_into_units(roots, horizon), horizon)
        is_pending &= signatures.max(axis=1) > horizon
        horizon *= 2
    return signatures


class _PoissonProcesses(NamedTuple):
    """Poisson processes, each a superposition of ``width`` unit processes. The first ``owned`` belong to the bag."""

    text_no: np.ndarray
    seed: np.ndarray
    first_time: np.ndarray
    width: np.ndarray
    owned: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(field.take(indices) for field in self))


def _waiting_time(seeds: np.ndarray) -> np.ndarray:
    """Derive a standard exponential variate from the upper 53 bits of each seed."""
    return -np.log(((seeds >> 11).view(np.int64) + 1) * 2.0**-53)


def _root_processes(
    text_no: np.ndarray, element: np.ndarray, weight: np.ndarray
) -> _PoissonProcesses:
    """Create one process for each range (0, 1], (1, 2], (2, 4], (4, 8], ... that overlaps an element's (0, weight]."""
    repeated_idx = np.flatnonzero(weight > 1)
    n_extra_ranges = np.frexp(weight[repeated_idx] - 1)[1]
    element_idx = np.concatenate(
        [np.arange(len(weight)), np.repeat(repeated_idx, n_extra_ranges)]
    )
    lower_bound = np.concatenate(
        [np.zeros(len(weight), np.int64), 1 << concat_ranges(0, n_extra_ranges)]
    )
    seed = mix(
        element[element_idx] + (lower_bound + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    width = np.maximum(lower_bound, 1)
    return _PoissonProcesses(
        text_no[element_idx],
        seed,
        _waiting_time(seed) / width,
        width,
        weight[element_idx] - lower_bound,
    )


def _split_into_units(
    processes: _PoissonProcesses, horizon: np.ndarray
) -> list[np.ndarray]:
    """Bisect processes into unit processes and return their text indices, seeds and first arrival times.

    Only units that belong to the bag and have a point within the horizon are returned. Each split
    assigns the first point to either half with equal probability, and the other half adds a new waiting
    time to it. Random draws are independent of the bag, so a unit yields the same points in every bag.
    """
    units = []
    while len(processes.seed):
        is_active = (processes.owned > 0) & (
            processes.first_time <= horizon[processes.text_no]
        )
        units.append(processes.where(is_active & (processes.width == 1))[:3])
        text_no, seed, time, width, owned = processes.where(
            is_active & (processes.width > 1)
        )
        halves = []
        for side in (0, 1):
            half_seed = mix(seed + side + 1)
            delay = _waiting_time(half_seed) / (width // 2) * ((seed & 1) != side)
            halves.append(
                (
                    text_no,
                    half_seed,
                    time + delay,
                    width // 2,
                    owned - side * (width // 2),
                )
            )
        processes = _PoissonProcesses(*map(np.concatenate, zip(*halves)))
    return [np.concatenate(field) for field in zip(*units)]


def _record_points(
    signatures: np.ndarray,
    text_no: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Simulate unit processes up to the horizon in batches of increasing size, updating ``signatures`` in place."""
    n_slots = signatures.shape[1]
    n_drawn, batch_size = 0, 1
    while len(seed):
        draws = mix(
            np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
            + seed
        )
        times = np.cumsum(np.vstack([time, _waiting_time(draws)]), axis=0)
        slots = ((draws & 0xFFFFFFFF) * n_slots >> 32).view(
            np.int64
        ) + text_no * n_slots
        np.minimum.at(signatures.ravel(), slots.ravel(), times[:-1].ravel())
        active_idx = np.flatnonzero(times[-1] <= horizon[text_no])
        text_no = text_no[active_idx]
        seed = seed[active_idx]
        time = times[-1, active_idx]
        n_drawn += batch_size
        batch_size = 1 + n_drawn // 2


def _compute_band_keys(bags: Bags, bands: int, band_slots: int) -> pa.ListArray:
    signatures = compute_signatures(bags, bands * band_slots).view(np.uint64)
    keys = (
        mix(
            signatures
            + np.arange(bands * band_slots, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        .reshape(-1, band_slots)
        .sum(axis=1)
    )
    return to_list_array(keys.view(np.int64), np.full(bags.n_texts, bands))
