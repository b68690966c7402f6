"""Prefix doubling on run-length encoded ranks.

Given ranks for prefixes of ``prefix_length`` bytes, the ranks at ``position`` and ``position + offset`` together
identify a prefix of ``prefix_length + offset`` bytes. Each iteration sorts these pairs and assigns equal pairs
their minimum position as the new rank. A suffix whose pair is unique cannot be part of a repeat and is dropped.

A pair is stored as its ``left`` rank and the ``gap`` to its right rank, since the gap is constant within a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, shiftright

from roomsweep.llm.arrays import change_mask, concat_ranges
from roomsweep.llm.frames import checkpoint_and_free_shuffle
from roomsweep.llm.parcels import make_records
from roomsweep.llm.repeats.runs import records_to_arrow, group_by_batch, merge_runs

# Runs are split where their left rank crosses a block boundary. A block has at most 256 * 257 / 2 distinct runs per gap.
_BLOCK_BITS = 8
_BLOCK_SIZE = 1 << _BLOCK_BITS

_PAIR_DTYPE = np.dtype(
    [("position", "i8"), ("length", "i4"), ("left", "i8"), ("gap", "i8")]
)
_PAIR_SCHEMA = "position bigint, length int, left bigint, gap bigint"


def run_prefix_doubling(
    ranks: DataFrame, prefix_length: int, target_length: int, batches: int
) -> DataFrame:
    """Extend rank runs for prefixes of ``prefix_length`` bytes to the repeated prefixes of ``target_length`` bytes."""
    while prefix_length < target_length:
        offset = min(prefix_length, target_length - prefix_length)
        pairs = checkpoint_and_free_shuffle(_build_rank_pairs(ranks, offset, batches))
        if pairs.isEmpty():
            return pairs.select("position", "length", col("left").alias("rank"))
        ranks = _rerank(pairs)
        prefix_length = prefix_length + offset
    return ranks


def _build_rank_pairs(ranks: DataFrame, offset: int, batches: int) -> DataFrame:
    return group_by_batch(ranks, batches).applyInArrow(
        lambda table: _pair_ranks_in_batch(table, offset), _PAIR_SCHEMA
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Assign new ranks to repeated pairs and drop the unique ones.

    A frequent passage produces many identical runs, so they are aggregated before the sort and joined back after it.
    """
    keys = ["block", "gap"]
    pairs = pairs.withColumn("block", shiftright("left", _BLOCK_BITS))
    shared_ranges = (
        pairs.groupBy(*keys, "left", "length")
        .agg(F.min("position").alias("position"), count("*").alias("copies"))
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(
            _rank_sorted_pairs,
            "block bigint, gap bigint, low bigint, high bigint, first bigint",
        )
    )
    low = greatest("left", "low")
    high = least(col("left") + col("length"), col("high"))
    return (
        pairs.join(shared_ranges, keys)
        .filter(low < high)
        .select(
            (col("position") + (low - col("left"))).alias("position"),
            (high - low).cast("int").alias("length"),
            (col("first") + (low - col("low"))).alias("rank"),
        )
    )


def _pair_ranks_in_batch(table: pa.Table, offset: int) -> pa.Table:
    """Build the runs of rank pairs for one batch, skipping positions where either rank is missing."""
    table = table.sort_by("position")
    runs = merge_runs(
        *(table[name].to_numpy() for name in ("position", "rank", "length"))
    )
    starts = np.ascontiguousarray(runs["position"])
    ends = runs["position"] + runs["length"]

    def lookup_ranks(positions: np.ndarray) -> np.ndarray:
        run_ids = np.searchsorted(starts, positions, "right") - 1
        return np.where(
            (run_ids >= 0) & (positions < ends[run_ids]),
            runs["rank"][run_ids] + positions - starts[run_ids],
            -1,
        )

    boundaries = np.sort(np.concatenate([starts, ends, starts - offset, ends - offset]))
    positions = boundaries[:-1]
    lengths = np.diff(boundaries)
    left = lookup_ranks(positions)
    right = lookup_ranks(positions + offset)
    pairs = make_records(_PAIR_DTYPE, positions, lengths, left, right - left)
    return records_to_arrow(
        _split_at_block_boundaries(
            pairs.compress((lengths > 0) & (left >= 0) & (right >= 0))
        )
    )


def _split_at_block_boundaries(pairs: np.ndarray) -> np.ndarray:
    first_blocks = pairs["left"] // _BLOCK_SIZE
    counts = (pairs["left"] + pairs["length"] - 1) // _BLOCK_SIZE - first_blocks + 1
    pairs = np.repeat(pairs, counts)
    block_starts = concat_ranges(first_blocks, counts) * _BLOCK_SIZE
    low = np.maximum(pairs["left"], block_starts)
    high = np.minimum(pairs["left"] + pairs["length"], block_starts + _BLOCK_SIZE)
    return make_records(
        _PAIR_DTYPE,
        pairs["position"] + low - pairs["left"],
        high - low,
        low,
        pairs["gap"],
    )


def _rank_sorted_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the shared pairs in a sorted partition.

    The last (block, gap) group of an Arrow batch may continue in the next batch, so it is buffered until then.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            change_mask(batch["block"].to_numpy(), batch["gap"].to_numpy())
        )[-1]
        pending = [batch[last_group_start:]]
        yield _find_shared_pairs(batch[:last_group_start])
    yield from map(_find_shared_pairs, pending)


def _find_shared_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the ranges [``low``, ``high``) of repeated left ranks per block and gap, with the ``first`` position of ``low``."""
    block, gap, left, length, position, copies = (
        column.to_numpy() for column in batch.columns
    )
    is_group_start = change_mask(block, gap)
    # Allocate one slot per left rank in each group, plus a padding slot so that runs do not merge across groups.
    stride = _BLOCK_SIZE + 1
    slots = concat_ranges(
        (np.cumsum(is_group_start) - 1) * stride + left % _BLOCK_SIZE, length
    )
    first_positions = np.full(is_group_start.sum() * stride, np.iinfo(np.int64).max)
    np.minimum.at(first_positions, slots, concat_ranges(position, length))
    shared_slots = np.flatnonzero(np.bincount(slots, np.repeat(copies, length)) > 1)

    runs = merge_runs(shared_slots, first_positions[shared_slots])
    group_starts = np.flatnonzero(is_group_start)[runs["position"] // stride]
    low = block[group_starts] * _BLOCK_SIZE + runs["position"] % stride
    columns = [
        block[group_starts],
        gap[group_starts],
        low,
        low + runs["length"],
        np.ascontiguousarray(runs["rank"]),
    ]
    return pa.record_batch(columns, ["block", "gap", "low", "high", "first"])
