"""Leading eigenpairs of a symmetric matrix (Golub and Van Loan, Matrix Computations, chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds only the
requested eigenvalues, and inverse iteration finds their eigenvectors, which are transformed back to the original basis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps

# Eigenvalues closer than this fraction of the matrix norm form a cluster, whose eigenvectors are orthogonalised.
_CLUSTER_GAP = 1e-3
_INVERSE_ITERATIONS = 4


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Repeated eigenvalues get an arbitrary orthonormal basis. Each vector's largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reflectors[::-1]:
        vectors -= 2 * np.outer(reflector, reflector @ vectors)
    return values * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    )


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, np.ndarray]:
    """Return a similar tridiagonal matrix and the unit Householder vectors that produce it, one per row."""
    matrix, reflectors = matrix.astype(float), np.zeros(
        (max(len(matrix) - 2, 0), len(matrix))
    )
    for step, reflector in enumerate(reflectors, 1):
        column = matrix[step:, step - 1]
        submatrix = matrix[step:, step:]
        normal = reflector[step:]
        if not column[1:].any():
            continue
        scale = np.abs(column).max()
        normal[:] = column / scale
        signed_norm = np.copysign(np.linalg.norm(normal), normal[0])
        normal[0] += signed_norm
        normal /= np.linalg.norm(normal)
        update = submatrix @ normal
        update -= (normal @ update) * normal
        submatrix -= np.column_stack([normal, update]) @ (
            2 * np.array([update, normal])
        )
        column[0] = -signed_norm * scale
    return Tridiagonal(matrix.diagonal().copy(), matrix.diagonal(-1).copy()), reflectors


@dataclass(frozen=True)
class Tridiagonal:
    """A nonzero symmetric tridiagonal matrix, stored as its ``diagonal`` and off-diagonal (``beside``) entries."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (maximum absolute row sum), an upper bound on the magnitude of every eigenvalue."""
        off_diagonal = np.pad(np.abs(self.beside), 1)
        return (np.abs(self.diagonal) + off_diagonal[:-1] + off_diagonal[1:]).max()

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift as the number of negative pivots in the shifted matrix (Sturm count)."""
        counts = np.zeros(len(shifts), np.int64)
        pivots = np.ones(len(shifts))
        min_pivot = self.norm * EPSILON**4
        for entry, off_diagonal_sq in zip(self.diagonal, np.append(0, self.beside**2)):
            pivots = entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Find the ``count`` largest eigenvalues by bisection, to the limit of floating-point precision."""
        indices = len(self.diagonal) - 1 - np.arange(count)
        norm = self.norm
        low = np.full(count, -2 * norm)
        high = np.full(count, 2 * norm)
        while (
            high - low
            > 2 * EPSILON * np.maximum(np.maximum(-low, high), EPSILON * norm)
        ).any():
            middle = (low + high) / 2
            is_above = self.count_below(middle) <= indices
            low = np.where(is_above, middle, low)
            high = np.where(is_above, high, middle)
        return (low + high) / 2

    def eigenvectors(self, values: np.ndarray) -> np.ndarray:
        """Compute eigenvectors for descending ``values`` by inverse iteration from seeded random vectors.

        Clustered eigenvalues would converge to nearly the same vector, so each step orthogonalises against the
        cluster's previous vectors, twice to limit rounding error. Repeated eigenvalues are perturbed slightly.
        """
        vectors = np.random.default_rng(0).normal(
            size=(len(values), len(self.diagonal))
        )
        norm = self.norm
        cluster_start, shift = 0, np.inf
        for index, (value, vector) in enumerate(zip(values, vectors)):
            if shift - value > _CLUSTER_GAP * norm:
                cluster_start = index
            shift = min(value, shift - 4 * EPSILON * norm)
            cluster_vectors = vectors[cluster_start:index]
            for _ in range(_INVERSE_ITERATIONS):
                vector[:] = self._solve(shift, vector, EPSILON * norm)
                for _ in range(2):
                    vector -= (cluster_vectors @ vector) @ cluster_vectors
                vector /= np.linalg.norm(vector)
        return vectors.T

    def _solve(self, shift: float, rhs: np.ndarray, min_pivot: float) -> list[float]:
        """Solve the shifted system by Gaussian elimination with partial pivoting, replacing tiny pivots with ``min_pivot``."""
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        rhs = rhs.tolist()
        upper_rows = []
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]):
            pivot, other = (
                (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
            )
            factor = other[0] / pivot[0] if pivot[0] else 0.0
            upper_rows.append(pivot)
            row = (
                other[1] - factor * pivot[1],
                other[2] - factor * pivot[2],
                0.0,
                other[3] - factor * pivot[3],
            )

        solution = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, value in [row, *upper_rows[::-1]]:
            solution.append(
                (value - superdiag1 * solution[-1] - superdiag2 * solution[-2])
                / (pivot if abs(pivot) > min_pivot else min_pivot)
            )
        return solution[:1:-1]
