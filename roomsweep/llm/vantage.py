"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints, for finding all pairs within a small Hamming distance.

A node sends points within ``boundary`` bits of its vantage point to the inner branch and the rest to the outer
branch. By the triangle inequality, the distances of two points to the vantage point differ by no more than their
distance to each other. If the inner branch also receives the points up to that far beyond the boundary, every
close pair shares a branch, and the two branches never need to be compared.

Distances between fingerprints concentrate around their median, which makes that overlap expensive. However, two
points within r bits are within r // 2 bits on one of their 32-bit halves. Each half therefore has its own tree,
whose nodes measure distance on that half, and on all bits only where the half does not separate the points.
At r = 3, each level then replicates a seventh of the points instead of nearly a third.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from roomsweep.llm.arrays import batch_by_size

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_SPLIT_TRIALS = 4
_LEAF_POINTS = 256
_BLOCK_COMPARISONS = 1 << 20


@dataclass(frozen=True)
class Split:
    """A node's vantage point, distance bit mask and boundary, and how far the inner branch extends past the boundary."""

    vantage: np.uint64
    bits: np.uint64
    boundary: int
    overlap: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the points in the inner and outer branches."""
        distances = np.bitwise_count((points ^ self.vantage) & self.bits)
        return distances <= self.boundary + self.overlap, distances > self.boundary


@dataclass(frozen=True)
class ShardTree:
    """The top levels of one half's tree. Node 0 is the root; a node without an entry in ``forks`` is a shard."""

    forks: dict[int, tuple[Split, int, int]]

    @classmethod
    def fit(
        cls, sample: np.ndarray, half_mask: int, radius: int, max_leaf_size: float
    ) -> ShardTree:
        """Split until each shard has at most ``max_leaf_size`` sample points, or no split saves comparisons."""
        forks = {}
        stack = [(0, np.sort(sample))]
        rng = np.random.default_rng(0)
        while stack:
            node, points = stack.pop()
            if len(points) > max_leaf_size and (
                split := _choose_split(points, half_mask, radius, rng)
            ):
                children = 2 * len(forks) + 1, 2 * len(forks) + 2
                forks[node] = (split, *children)
                stack += [
                    (child, points[branch])
                    for child, branch in zip(children, split.branches(points))
                ]
        return cls(forks)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(shard, points)`` for each shard that receives any of the points."""
        stack = [(0, points)]
        while stack:
            node, points = stack.pop()
            if node in self.forks:
                split, *children = self.forks[node]
                branches = zip(children, split.branches(points))
                stack += [
                    (child, points[branch])
                    for child, branch in branches
                    if branch.any()
                ]
            else:
                yield node, points


def find_close_pairs(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[np.ndarray]:
    """Yield blocks of index pairs for points within ``radius`` bits of each other. Pairs may be duplicated.

    Every such pair that is within ``radius // 2`` bits under ``half_mask`` is guaranteed to be included.
    """
    stack = [np.arange(len(points))]
    rng = np.random.default_rng(0)
    while stack:
        indices = stack.pop()
        subset = points[indices]
        if len(subset) > _LEAF_POINTS and (
            split := _choose_split(subset, half_mask, radius, rng)
        ):
            stack += [indices[branch] for branch in split.branches(subset)]
            continue
        step = max(1, _BLOCK_COMPARISONS // max(1, len(subset)))
        for start in range(0, len(subset), step):
            left, right = np.nonzero(
                np.bitwise_count(subset[start : start + step, None] ^ subset[start:])
                <= radius
            )
            yield indices[start + np.column_stack([left, right])[left < right]]


def label_components(num_points: int, edge_blocks: Iterable[np.ndarray]) -> np.ndarray:
    """Label each point with the smallest index in its connected component, given blocks of index pairs as edges."""
    roots = np.arange(num_points)
    for edges in map(np.concatenate, batch_by_size(edge_blocks, _BLOCK_COMPARISONS)):
        while len(edges := _drop_self_loops(roots[edges])):
            np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    return roots


def _drop_self_loops(edges: np.ndarray) -> np.ndarray:
    return edges[edges[:, 0] != edges[:, 1]]


def _choose_split(
    points: np.ndarray, half_mask: int, radius: int, rng: np.random.Generator
) -> Split | None:
    """Try a few random vantage points and return the split with the fewest comparisons, or None if none saves any."""
    best_split = None
    min_comparisons = float(len(points)) ** 2
    for bit_mask, overlap in (
        (np.uint64(half_mask), radius // 2),
        (np.uint64(_FULL_MASK), radius),
    ):
        for vantage in rng.integers(0, 2**64, _SPLIT_TRIALS, np.uint64):
            distances = np.bitwise_count((points ^ vantage) & bit_mask)
            cum_counts = np.cumsum(
                np.bincount(distances, minlength=65 + overlap), dtype=float
            )
            comparisons = (
                cum_counts[overlap:] ** 2 + (len(points) - cum_counts[:65]) ** 2
            )
            if comparisons.min() < min_comparisons:
                best_split = Split(
                    vantage, bit_mask, int(comparisons.argmin()), overlap
                )
                min_comparisons = comparisons.min()
    return best_split
