"""Geometry for an inner-product Voronoi join: pivots, cells, and per-cell score bounds.

Every candidate lies within its cell's radius of the pivot, so its score is at most the pivot's score plus that
radius times the query norm (Ram and Gray, 2012). Bounds are computed in floating point, with a tolerance that
exceeds all rounding errors. They are used only for pruning: the scores themselves are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roomsweep.llm.arrays import lengths_to_offsets, offsets_to_row_ids

NO_SCORE = np.iinfo(np.int64).min

_TOLERANCE = 1e-9
_INT64_MAX = np.iinfo(np.int64).max
_BLOCK_CELLS = 1 << 21


def fit_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` pivots and refine them with a few k-means iterations.

    Pivots are sampled in growing batches, with each point weighted by its squared distance to the nearest pivot
    so far, as in k-means++. A cluster without a pivot would inflate the radius of a distant cell, whose bound
    would then prune no queries.
    """
    rng, pivots = np.random.default_rng(0), sample[:1]
    distances = assign_to_cells(sample, pivots)[1]
    while len(pivots) < max_pivots and distances.any():
        batch_size = min(
            max_pivots - len(pivots), len(pivots) // 8 + 1, np.count_nonzero(distances)
        )
        new_pivots = sample[
            np.argsort(-(distances**2) / rng.exponential(size=len(sample)))[:batch_size]
        ]
        pivots = np.vstack([pivots, new_pivots])
        distances = np.minimum(distances, assign_to_cells(sample, new_pivots)[1])
    for _ in range(3):
        _, cells, sizes = np.unique(
            assign_to_cells(sample, pivots)[0], return_inverse=True, return_counts=True
        )
        pivots = np.zeros((len(sizes), sample.shape[1]))
        np.add.at(pivots, cells, sample / sizes[cells, None])
    return pivots


def assign_to_cells(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell of each point and its distance to that cell's pivot."""
    half_sq_norms = (pivots**2).sum(axis=1) / 2
    step = max(1, _BLOCK_CELLS // len(pivots))
    blocks = (points[start : start + step] for start in range(0, len(points), step))
    cells = np.concatenate(
        [(block @ pivots.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )
    return cells, np.linalg.norm(points - pivots[cells], axis=1)


@dataclass(frozen=True)
class CellIndex:
    """Statistics of the non-empty cells. Neighbouring cells form *groups*; group g begins at offset ``starts[g]``.

    For each cell, the index stores its ID (``numbers``), pivot and size, along with its members' maximum distance
    from the pivot (``radii``) and maximum norm (``norms``).
    """

    numbers: np.ndarray
    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, pivots: np.ndarray, cell_stats: pa.Table, max_group_size: int
    ) -> CellIndex:
        """Build the index. A group holds at most ``max_group_size`` candidates, unless it is a single cell."""
        cell_ids, *stats = (
            cell_stats[name].to_numpy() for name in ("cell", "size", "radius", "norm")
        )
        groups = list(
            _bisect_cells(
                np.arange(len(cell_ids)), pivots[cell_ids], stats[0], max_group_size
            )
        )
        order = np.concatenate(groups)
        starts = lengths_to_offsets([len(group) for group in groups])
        return cls(
            cell_ids[order],
            pivots[cell_ids[order]],
            *(column[order] for column in stats),
            starts,
        )

    def upper_bounds(
        self, queries: np.ndarray, positions: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a query-by-cell matrix of score upper bounds, for the cells at ``positions`` (all by default)."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        radii = self.radii[positions]
        norms = self.norms[positions]
        bounds = np.minimum(
            queries @ self.pivots[positions].T + query_norms * radii,
            query_norms * norms,
        )
        return np.maximum(bounds + _TOLERANCE * query_norms * (radii + norms), NO_SCORE)

    def home_groups(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the group of each query's best-scoring pivot, among the cells large enough to fill its top ``k``."""
        eligible = np.flatnonzero(self.sizes >= min(k + 1, self.sizes.max()))
        return offsets_to_row_ids(self.starts)[
            eligible[(queries @ self.pivots[eligible].T).argmax(axis=1)]
        ]

    def needed_groups(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a query-by-group mask of the groups where a candidate could reach the query's score threshold."""
        return np.logical_or.reduceat(
            self.upper_bounds(queries) >= thresholds[:, None], self.starts[:-1], axis=1
        )

    def places_of(self, cell_ids: np.ndarray) -> np.ndarray:
        """Return the positions of the given cell IDs in this index."""
        order = np.argsort(self.numbers)
        return order[np.searchsorted(self.numbers, cell_ids, sorter=order)]


def compute_exact_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return a query-by-candidate matrix of integer inner products. Overflow saturates at plus or minus 2^63 - 1."""
    approx_scores = queries.astype(float) @ candidates.astype(float).T
    if (
        np.prod(
            [
                np.linalg.norm(matrix, axis=1).max(initial=0)
                for matrix in (queries, candidates)
            ]
        )
        < 2**52
    ):
        return approx_scores.astype(np.int64)
    # Integer arithmetic wraps on overflow, so the result is exact whenever the final sum fits in 64 bits.
    scores = queries @ candidates.T
    return np.where(
        abs(approx_scores - scores) < 2**63,
        scores,
        np.where(approx_scores > 0, _INT64_MAX, -_INT64_MAX),
    )


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row. Ties go to the earlier column."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied
        & (
            np.cumsum(tied, axis=1, dtype=np.int32)
            <= k - above.sum(axis=1, keepdims=True)
        )
    )


def _bisect_cells(
    cells: np.ndarray, pivots: np.ndarray, sizes: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Bisect the cells by projection onto their outermost pivot, until each group is one cell or fits ``max_size``."""
    if len(cells) == 1 or sizes[cells].sum() <= max_size:
        yield cells
        return
    centred = pivots[cells] - pivots[cells].mean(axis=0)
    projections = centred @ centred[(centred**2).sum(axis=1).argmax()]
    for half in np.array_split(cells[np.argsort(projections, kind="stable")], 2):
        yield from _bisect_cells(half, pivots, sizes, max_size)
