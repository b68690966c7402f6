"""Helpers for converting Arrow columns to Python and NumPy values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a column that contains no nulls to a list. Much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def flatten_structs(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten an array-of-structs column into row offsets and one flat array per field."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    lengths = list_array.value_lengths().to_numpy(zero_copy_only=False)
    fields = [
        field.to_numpy(zero_copy_only=False) for field in list_array.flatten().flatten()
    ]
    return np.concatenate([[0], np.cumsum(lengths)]), fields


def distinct_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate the rows within each batch."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


class BusySpans:
    """Booking intervals for multiple rooms, stored in flat arrays for vectorized overlap checks."""

    def __init__(
        self, counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        self._counts = counts
        self._starts = starts
        self._ends = ends
        self._firsts = np.cumsum(counts) - counts
        self._owners = np.repeat(np.arange(len(counts)), counts)

    @classmethod
    def from_column(cls, busy: pa.ChunkedArray) -> BusySpans:
        """Build an instance from a column with one array of intervals per room."""
        offsets, (starts, ends) = flatten_structs(busy)
        return cls(np.diff(offsets), starts, ends)

    def of_rooms(self, room_indices: np.ndarray) -> BusySpans:
        """Return the intervals of the selected rooms, in the given order."""
        counts = self._counts[room_indices]
        offset_deltas = self._firsts[room_indices] - (np.cumsum(counts) - counts)
        span_indices = np.arange(counts.sum()) + np.repeat(offset_deltas, counts)
        return BusySpans(counts, self._starts[span_indices], self._ends[span_indices])

    def free_during(self, start: int, end: int) -> np.ndarray:
        """Return a boolean mask of the rooms with no booking that overlaps ``[start, end)``."""
        is_free = np.ones(len(self._counts), dtype=bool)
        is_free[self._owners[(self._starts < end) & (self._ends > start)]] = False
        return is_free
