"""Build the lower levels of a cover tree for a block of vectors and compare blocks by dual-tree traversal.

Distances are Euclidean between unit vectors, sqrt(2 - 2 cos). Based on Beygelzimer, Kakade and Langford,
"Cover trees for nearest neighbor", 2006, and Curtin et al., "Tree-independent dual-tree algorithms", 2013.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import concat_ranges, slice_by_size

# Safety margin for accepting or pruning by distance bounds, well above floating-point rounding error.
DISTANCE_TOLERANCE = 1e-6
NET_BATCH_SIZE = 256
MAX_CELLS_PER_BATCH = 1 << 21


def cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity ``threshold`` to the Euclidean distance between unit vectors."""
    return sqrt(2 - 2 * threshold)


def to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two so squares can't overflow."""
    rows = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def build_greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of a centre within ``radius`` of each point. Points not yet covered become new centres."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centres = assignments[:1].copy()
    for offset in range(1, len(points), NET_BATCH_SIZE):
        batch = np.arange(offset, min(offset + NET_BATCH_SIZE, len(points)))
        cosines = points[batch] @ points[centres].T
        nearest = cosines.argmax(axis=1)
        is_covered = cosines[np.arange(len(batch)), nearest] >= min_cosine
        assignments[batch[is_covered]] = centres[nearest[is_covered]]

        uncovered = batch[~is_covered]
        covers = np.triu(points[uncovered] @ points[uncovered].T >= min_cosine, 1)
        for i in np.flatnonzero(covers.any(axis=1)):
            if assignments[uncovered[i]] == uncovered[i]:
                assignments[uncovered[covers[i]]] = uncovered[i]
        centres = np.append(centres, uncovered[assignments[uncovered] == uncovered])
    return assignments


def build_tree_layout(
    points: np.ndarray, radii: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree level per radius, partitioning each node's points with a greedy net that includes its centre.

    Returns the depth-first order of the points, in which each node is a contiguous range starting at
    its centre, and for each position in that order the first level at which the point is a centre.
    """
    order = np.arange(len(points))
    first_level = np.full(len(points), len(radii))
    first_level[0] = 0
    for level, radius in enumerate(radii):
        starts = np.flatnonzero(first_level <= level)
        ends = np.append(starts[1:], len(points))
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            assignments = build_greedy_net(points[order[start:end]], radius)
            sort_idx = np.argsort(assignments, kind="stable")
            order[start:end] = order[start:end][sort_idx]
            first_level[start + 1 + np.flatnonzero(np.diff(assignments[sort_idx]))] = (
                level
            )
    return order, first_level


class Level(NamedTuple):
    """Tree nodes stored as contiguous ranges of points.

    A node's centre is its first point, and its radius is the maximum distance from that centre.
    """

    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray

    def take(self, nodes: np.ndarray) -> Level:
        return Level(*(field[nodes] for field in self))


class CoverTree:
    """Cover tree over rows ordered by ``build_tree_layout``. The last level holds the individual points."""

    def __init__(self, rows: np.ndarray, first_level: np.ndarray):
        self.rows = rows
        self.norms = np.linalg.norm(rows, axis=1)
        points = normalise_rows(rows)
        self.levels = []
        for level in range(first_level.max() + 1):
            start = np.flatnonzero(first_level <= level)
            size = np.diff(start, append=len(rows))
            distances = np.linalg.norm(
                points - np.repeat(points[start], size, axis=0), axis=1
            )
            self.levels.append(
                Level(start, size, np.maximum.reduceat(distances, start))
            )
        self.top_centres = points[self.levels[0].start]

    def children(self, level: int, nodes: Level) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each node's first child in the next level and its number of children."""
        child_starts = self.levels[level + 1].start
        first_child = child_starts.searchsorted(nodes.start)
        return (
            first_child,
            child_starts.searchsorted(nodes.start + nodes.size) - first_child,
        )


def linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[Level, Level]]:
    """Yield batches of node pairs covering only the point pairs with cosine >= ``threshold``, each exactly once."""
    max_distance = cosine_to_distance(threshold)
    pairs_per_batch = max(1, MAX_CELLS_PER_BATCH // left.rows.shape[1])

    def traverse(
        levels: tuple[int, int], left_idx: np.ndarray, right_idx: np.ndarray
    ) -> Iterator[tuple[Level, Level]]:
        left_nodes = left.levels[levels[0]].take(left_idx)
        right_nodes = right.levels[levels[1]].take(right_idx)
        dot_products = np.einsum(
            "ij,ij->i", left.rows[left_nodes.start], right.rows[right_nodes.start]
        )
        cosine = dot_products / (
            left.norms[left_nodes.start] * right.norms[right_nodes.start]
        )
        distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        margin = left_nodes.radius + right_nodes.radius + DISTANCE_TOLERANCE
        is_point_pair = (left_nodes.size == 1) & (right_nodes.size == 1)
        is_full_match = np.where(
            is_point_pair, cosine >= threshold, distance + margin <= max_distance
        )
        if is_full_match.any():
            yield left_nodes.take(is_full_match), right_nodes.take(is_full_match)

        needs_split = (
            ~is_point_pair & ~is_full_match & (distance - margin <= max_distance)
        )
        if not needs_split.any():
            return
        # Split the side with more levels remaining.
        side = int(len(left.levels) - levels[0] < len(right.levels) - levels[1])
        first_child, n_children = (left, right)[side].children(
            levels[side], (left_nodes, right_nodes)[side].take(needs_split)
        )
        other_idx = (right_idx, left_idx)[side][needs_split]
        for batch in slice_by_size(n_children, pairs_per_batch):
            pairs = concat_ranges(first_child[batch], n_children[batch]), np.repeat(
                other_idx[batch], n_children[batch]
            )
            yield from traverse(
                (levels[0] + 1 - side, levels[1] + side), pairs[side], pairs[1 - side]
            )

    # |x - y| <= s + r is equivalent to x.y + s r + s^2/2 + r^2/2 >= 1, so one matrix product tests all top-level pairs.
    s = left.levels[0].radius + max_distance + DISTANCE_TOLERANCE
    r = right.levels[0].radius
    augmented_left = np.column_stack([left.top_centres, s, s**2 / 2, np.ones_like(s)])
    augmented_right = np.column_stack([right.top_centres, r, np.ones_like(r), r**2 / 2])
    for row_slice in slice_by_size(np.full(len(s), len(r)), MAX_CELLS_PER_BATCH):
        candidates = np.flatnonzero(
            augmented_left[row_slice] @ augmented_right.T >= 1
        ) + row_slice.start * len(r)
        for offset in range(0, len(candidates), pairs_per_batch):
            yield from traverse(
                (0, 0),
                *np.divmod(candidates[offset : offset + pairs_per_batch], len(r)),
            )
