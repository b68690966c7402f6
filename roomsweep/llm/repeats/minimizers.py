"""Minimizers (Schleimer et al., 2003; Roberts et al., 2004): per-window keys that adjacent windows usually share.

A window's minimizer is its leftmost substring of ``gram_size`` bytes with the lowest hash. It depends only on
the window's bytes, so equal windows have the same minimizer at the same offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roomsweep.llm.arrays import GOLDEN_GAMMA, change_mask, mix64
from roomsweep.llm.parcels import make_records

WINDOW_RUN_DTYPE = np.dtype(
    [("row", "i8"), ("start", "i8"), ("windows", "i8"), ("hash", "u8")]
)

# Number of windows hashed per chunk, regardless of text length. Sized so that the arrays fit in the CPU cache.
_STRETCH = 1 << 15


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> Iterator[np.ndarray]:
    """Group all windows of ``window_size`` bytes into runs that share the same minimizer occurrence.

    ``start`` is the index in ``data`` of a run's first window. No window crosses the end of its ``row``.
    """
    buffer_size = _STRETCH + window_size
    powers = np.cumprod(np.full(buffer_size, GOLDEN_GAMMA))
    inverse_powers = (
        np.cumprod(np.full(buffer_size, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))))
        * GOLDEN_GAMMA
    )
    indices = np.arange(buffer_size, dtype=np.uint64)
    index_mask = np.uint64(2 ** buffer_size.bit_length() - 1)

    for chunk_start in range(0, len(data) - window_size + 1, _STRETCH):
        chunk = data[chunk_start : chunk_start + buffer_size - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * inverse_powers[
            : len(prefix_sums) - gram_size
        ]
        minimizers = _sliding_minimum(
            (hashes & ~index_mask) | indices[: len(hashes)], window_size - gram_size + 1
        )

        is_run_start = change_mask(minimizers)
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = chunk_start + np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], chunk_start + len(minimizers)),
            offsets[rows + 1] - window_size + 1,
        )
        runs = make_records(
            WINDOW_RUN_DTYPE,
            rows,
            starts,
            ends - starts,
            mix64(hashes[minimizers[starts - chunk_start] & index_mask]),
        )
        yield runs.compress(ends > starts)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
