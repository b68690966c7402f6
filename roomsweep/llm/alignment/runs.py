"""Sorted, compressed runs of pair-document records, and their k-way merge.

A *pair* packs an A id (high bits) and a B id into one integer, so pairs sort by A id first (*side-major* order).
A run is a list of zstandard blocks in ascending pair order. Each pair is stored with its document count, and its
*postings* (document and link count) are stored separately, so counting never has to decompress them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from roomsweep.llm.alignment.aligner import ID_BITS, Alignment
from roomsweep.llm.arrays import change_mask, lengths_to_offsets, offsets_to_row_ids
from roomsweep.llm.parcels import make_records

COUNT_DTYPE = np.dtype([("pair", "i8"), ("documents", "i8")])
TOTAL_DTYPE = np.dtype([("pair", "i8"), ("documents", "i8"), ("best", "?")])
POSTING_DTYPE = np.dtype([("step", "i4"), ("links", "u4")])
CONTRIBUTION_DTYPE = np.dtype([("step", "i4"), ("n_best", "i8"), ("count_sum", "i8")])

# Link key layout, from high to low bits: partition, remaining A id bits, B id, document row within the spill.
ROW_BITS = 63 - 2 * ID_BITS


class Block(NamedTuple):
    """The decompressed ``records`` of block ``number`` in a ``run``. Blocks sort by their ``first`` pair."""

    first: int
    run: int
    number: int
    records: np.ndarray


class BlockCodec:
    """Zstandard codec that byte-shuffles records so that their leading zeros are contiguous."""

    def __init__(self) -> None:
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def write(self, records: np.ndarray) -> bytes:
        return self._compress(
            records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()
        )

    def read(self, block: bytes, dtype: np.dtype) -> np.ndarray:
        byte_planes = np.frombuffer(self._decompress(block), np.uint8).reshape(
            dtype.itemsize, -1
        )
        return np.ascontiguousarray(byte_planes.T).ravel().view(dtype)

    def in_order(self, runs: Sequence[Sequence[bytes]]) -> Iterator[Block]:
        """Merge the count blocks of all ``runs`` in sorted order, using a heap with one decompressed block per run."""

        def read_run(run_index: int) -> Iterator[Block]:
            for block_index, block in enumerate(runs[run_index]):
                counts = self.read(block, COUNT_DTYPE)
                yield Block(int(counts["pair"][0]), run_index, block_index, counts)

        return heapq.merge(*map(read_run, range(len(runs))))


def encode_link_keys(alignment: Alignment, radix_bits: int) -> np.ndarray:
    """Pack a section's links into integer keys with zero-based rows, partitioned by the low bits of the A id."""
    a_ids = alignment.a.linked_ids()
    rotated = (
        a_ids & (1 << radix_bits) - 1
    ) << ID_BITS - radix_bits | a_ids >> radix_bits
    return (
        rotated.astype(np.int64) << ID_BITS | alignment.b.linked_ids()
    ) << ROW_BITS | offsets_to_row_ids(alignment.offsets)


def spill_sorted_runs(
    keys: np.ndarray, radix_bits: int, block_records: int
) -> Iterator[tuple[int, list[bytes], list[bytes]]]:
    """Sort keys from ``encode_link_keys`` in place and yield each partition with its count and posting blocks."""
    keys.sort()
    codec, shift = BlockCodec(), 63 - radix_bits
    bounds = [
        *np.searchsorted(keys, np.arange(1 << radix_bits) << shift).tolist(),
        len(keys),
    ]
    for partition, links in enumerate(
        keys[start:end] for start, end in pairwise(bounds)
    ):
        if not len(links):
            continue
        records, link_counts = _run_length_encode(links)
        rotated, doc_counts = _run_length_encode(
            (records & (1 << shift) - 1) >> ROW_BITS
        )
        pairs = (rotated >> ID_BITS << radix_bits | partition) << ID_BITS | rotated & (
            1 << ID_BITS
        ) - 1
        offsets = lengths_to_offsets(doc_counts)
        rows = records & (1 << ROW_BITS) - 1
        counts, postings = [], []
        for lo, hi in pairwise(
            [*np.flatnonzero(change_mask(offsets[:-1] // block_records)), len(pairs)]
        ):
            span = slice(offsets[lo], offsets[hi])
            counts.append(
                codec.write(make_records(COUNT_DTYPE, pairs[lo:hi], doc_counts[lo:hi]))
            )
            postings.append(
                codec.write(
                    make_records(
                        POSTING_DTYPE, np.diff(rows[span], prepend=0), link_counts[span]
                    )
                )
            )
        yield partition, counts, postings


def merge_counts(blocks: Iterable[Block], buffer_records: int) -> Iterator[np.ndarray]:
    """Sum counts by pair across sorted blocks, yielding ascending chunks that never split an A id.

    When a block arrives, all A ids below its first are complete. They are flushed once the buffer is full.
    """
    buffer, n_new_records = [], 0
    for block in blocks:
        if n_new_records >= buffer_records:
            counts = _sum_pair_counts(buffer)
            n_complete = np.searchsorted(
                counts["pair"], block.first >> ID_BITS << ID_BITS
            )
            if n_complete:
                yield counts[:n_complete]
            buffer, n_new_records = [counts[n_complete:]], 0
        buffer.append(block.records)
        n_new_records += len(block.records)
    if buffer:
        yield _sum_pair_counts(buffer)


def with_maxima(counts: np.ndarray) -> np.ndarray:
    """Add a ``best`` flag to a ``merge_counts`` chunk, marking all pairs with the top document count for their A id."""
    _, sizes = _run_length_encode(counts["pair"] >> ID_BITS)
    maxima = np.maximum.reduceat(counts["documents"], lengths_to_offsets(sizes)[:-1])
    return make_records(
        TOTAL_DTYPE,
        counts["pair"],
        counts["documents"],
        counts["documents"] == np.repeat(maxima, sizes),
    )


def join_block_totals(
    blocks: Iterable[Block], totals: Iterator[np.ndarray]
) -> Iterator[tuple[Block, np.ndarray]]:
    """Merge-join each block to its pair totals. Both inputs are sorted, so earlier totals can be evicted."""
    buffered = np.zeros(0, TOTAL_DTYPE)
    pairs = np.zeros(0, np.int64)
    for block in blocks:
        while not len(pairs) or pairs[-1] < block.records["pair"][-1]:
            buffered = np.concatenate(
                [buffered[np.searchsorted(pairs, block.first) :], next(totals)]
            )
            pairs = np.ascontiguousarray(buffered["pair"])
        yield block, buffered.take(np.searchsorted(pairs, block.records["pair"]))


def compute_contributions(
    counts: np.ndarray, totals: np.ndarray, postings: np.ndarray
) -> np.ndarray:
    """Compute one block's partial ``n_best`` and ``count_sum`` for each document in its postings."""
    link_counts = postings["links"].astype(np.int64)
    doc_counts = counts["documents"]
    n_best, count_sum = (
        np.repeat(totals[name], doc_counts) * link_counts
        for name in ("best", "documents")
    )
    rows, *sums = sum_by_row(np.cumsum(postings["step"]), n_best, count_sum)
    return make_records(CONTRIBUTION_DTYPE, np.diff(rows, prepend=0), *sums)


def sum_by_row(
    rows: np.ndarray, n_best: np.ndarray, count_sum: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``rows`` and the exact per-row sums of both columns. ``count_sum`` must be positive."""
    sums = np.zeros((2, rows.max() + 1), np.int64)
    np.add.at(sums[0], rows, n_best)
    np.add.at(sums[1], rows, count_sum)
    distinct_rows = np.flatnonzero(sums[1])
    return distinct_rows, sums[0].take(distinct_rows), sums[1].take(distinct_rows)


def _sum_pair_counts(chunks: list[np.ndarray]) -> np.ndarray:
    counts = np.concatenate(chunks)
    counts = counts.take(np.argsort(counts["pair"], kind="stable"))
    pairs, sizes = _run_length_encode(counts["pair"])
    return make_records(
        COUNT_DTYPE,
        pairs,
        np.add.reduceat(counts["documents"], lengths_to_offsets(sizes)[:-1]),
    )


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(change_mask(values))
    return values.take(run_starts), np.diff(run_starts, append=len(values))
