"""Initial ranks: each position is ranked by its *seed*, the first few bytes of its suffix.

Equal seeds must be shuffled to the same bucket. Partitioning by minimizer lets adjacent seeds be sent together,
as one *phrase*, instead of each carrying its own bytes. Bucket skew is limited in two ways. First, each batch
deduplicates its phrases and applies the response to the duplicates. Second, seeds whose minimizer is frequent in
many contexts are partitioned individually, by a hash of the whole seed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from roomsweep.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from roomsweep.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRouter,
    build_parcel_table,
    make_records,
    unpack_records,
)
from roomsweep.llm.repeats.minimizers import find_minimizer_runs
from roomsweep.llm.repeats.runs import (
    BATCH_POSITIONS,
    RUN_DTYPE,
    RUN_SCHEMA,
    records_to_arrow,
    assign_batches,
    group_by_batch,
    merge_runs,
)

SEED_BYTES = 32
CROWDED_SEEDS = 2 * BATCH_POSITIONS

_SKEW_SAMPLES_PER_BUCKET = 512

# Phrase body layout: seed count, phrase bytes, zero padding.
_PHRASE_BYTES = SEED_BYTES + SEED_BYTES // 2
_PHRASE_DTYPE = np.dtype([("position", "i8"), ("body", "u1", (1 + _PHRASE_BYTES,))])


def compute_seed_ranks(
    segments: DataFrame, seed_bytes: int, num_batches: int
) -> DataFrame:
    """Compute rank runs for all seeds in ``segments`` (``position``, ``text``), using as many buckets as batches."""
    skewed_buckets = _find_skewed_buckets(segments, seed_bytes, num_batches)
    request_router, response_router = (
        ShuffleRouter.to(segments.sparkSession, num_batches, dtype)
        for dtype in (_PHRASE_DTYPE, RUN_DTYPE)
    )
    phrases = group_by_batch(segments, num_batches).applyInArrow(
        lambda table: _route_phrases(
            table, seed_bytes, num_batches, skewed_buckets, request_router
        ),
        PARCEL_SCHEMA,
    )
    phrases_by_bucket = request_router.deliver(phrases).groupBy("address")
    responses = phrases_by_bucket.applyInArrow(
        lambda table: _rank_bucket(table, seed_bytes, num_batches, response_router),
        PARCEL_SCHEMA,
    )
    routed_responses = response_router.deliver(responses).withColumn(
        "batch", greatest("address", -1 - col("address"))
    )
    return routed_responses.groupBy("batch").applyInArrow(
        lambda table: _apply_bucket_responses(table, num_batches), RUN_SCHEMA
    )


def _find_skewed_buckets(
    segments: DataFrame, seed_bytes: int, buckets: int
) -> np.ndarray:
    """Return the buckets that would receive over twice their share of seeds. Fewer than half of all buckets can.

    The result only affects load balancing, so sampling a few hundred seeds per bucket by position is sufficient.
    """
    stride = CROWDED_SEEDS // _SKEW_SAMPLES_PER_BUCKET

    def sample_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_starts, (data, offsets) = batch[
                "position"
            ].to_numpy(), flatten_bytes(batch["text"])
            for runs in _iter_seed_runs(data, offsets, seed_bytes):
                positions = (
                    segment_starts[runs["row"]] + runs["start"] - offsets[runs["row"]]
                )
                is_sampled = (
                    mix64(positions.astype(np.uint64)) % np.uint64(stride)
                    < runs["windows"]
                )
                yield pa.record_batch(
                    {"bucket": _assign_buckets(runs.compress(is_sampled), buckets)}
                )

    bucket_counts = (
        segments.mapInArrow(sample_seeds, "bucket bigint").groupBy("bucket").count()
    )
    return (
        bucket_counts.filter(col("count") > _SKEW_SAMPLES_PER_BUCKET)
        .select("bucket")
        .toArrow()["bucket"]
        .to_numpy()
    )


def _route_phrases(
    table: pa.Table,
    seed_bytes: int,
    buckets: int,
    skewed_buckets: np.ndarray,
    router: ShuffleRouter,
) -> pa.Table:
    """Route a batch's distinct phrases to their buckets.

    Batch metadata passes through a negative bucket reserved for the batch and is returned with the responses. It
    contains identity runs, which rank each seed by its own position, and runs that link duplicate phrases to
    their first occurrence.
    """
    table = table.sort_by("position")
    segment_starts, (data, offsets) = table["position"].to_numpy(), flatten_bytes(
        table["text"]
    )
    runs = np.concatenate(list(_iter_seed_runs(data, offsets, seed_bytes)))
    is_skewed = np.isin(_assign_buckets(runs, buckets), skewed_buckets)
    if is_skewed.any():
        runs = _split_into_seeds(runs, is_skewed, data, seed_bytes)

    positions = segment_starts[runs["row"]] + runs["start"] - offsets[runs["row"]]
    seed_counts = runs["windows"]
    bodies = sliding_window_view(np.pad(data, (1, _PHRASE_BYTES)), 1 + _PHRASE_BYTES)[
        runs["start"]
    ]
    bodies *= (
        np.arange(1 + _PHRASE_BYTES, dtype=np.uint8)
        < (seed_counts + seed_bytes).astype(np.uint8)[:, None]
    )
    bodies[:, 0] = seed_counts
    first_positions = positions[_first_occurrence_indices(bodies)]
    is_first = first_positions == positions

    identity_runs = make_records(
        RUN_DTYPE, segment_starts, np.diff(offsets) - seed_bytes + 1, segment_starts
    )
    metadata = np.concatenate(
        [
            identity_runs,
            make_records(RUN_DTYPE, positions, seed_counts, first_positions).compress(
                ~is_first
            ),
        ]
    )
    batch_id = table["batch"][0].as_py()
    phrases = router.send(
        _assign_buckets(runs, buckets)[is_first],
        make_records(_PHRASE_DTYPE, positions[is_first], bodies[is_first]),
        batch_id,
    )
    return pa.concat_tables(
        [
            phrases,
            build_parcel_table(
                np.full(len(metadata), -1 - batch_id), metadata, batch_id
            ),
        ]
    )


def _rank_bucket(
    table: pa.Table, seed_bytes: int, num_batches: int, router: ShuffleRouter
) -> pa.Table:
    """Find a bucket's duplicate seeds and route the position of each one's first occurrence back to its batch."""
    bucket_id = table["address"][0].as_py()
    if bucket_id < 0:
        return table
    phrases = unpack_records(table["parcel"], _PHRASE_DTYPE)
    phrases = phrases.take(np.argsort(phrases["position"]))
    bodies = np.ascontiguousarray(phrases["body"])
    seed_counts = bodies[:, 0].astype(np.int64)
    starts = concat_ranges(1 + bodies.shape[1] * np.arange(len(bodies)), seed_counts)
    seeds = sliding_window_view(bodies.ravel(), seed_bytes)[starts]
    positions = concat_ranges(phrases["position"], seed_counts)
    ranks = positions[_first_occurrence_indices(seeds)]
    is_duplicate = ranks < positions
    responses = merge_runs(positions[is_duplicate], ranks[is_duplicate])
    return router.send(
        assign_batches(responses["position"], num_batches), responses, bucket_id
    )


def _apply_bucket_responses(table: pa.Table, num_batches: int) -> pa.Table:
    """Compute the ranks of all seeds in a batch from its metadata and the bucket responses."""
    runs = unpack_records(table["parcel"], RUN_DTYPE)
    identity_runs = np.sort(
        runs.compress(runs["rank"] == runs["position"]), order="position"
    )
    links = runs.compress(runs["rank"] != runs["position"])
    local_links = links.compress(
        assign_batches(links["rank"], num_batches) == table["batch"][0].as_py()
    )
    index_shifts = (
        lengths_to_offsets(identity_runs["length"])[:-1] - identity_runs["position"]
    )

    def to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return concat_ranges(
            starts
            + index_shifts[
                np.searchsorted(identity_runs["position"], starts, "right") - 1
            ],
            lengths,
        )

    positions = concat_ranges(identity_runs["position"], identity_runs["length"])
    ranks = positions.copy()
    ranks[to_indices(links["position"], links["length"])] = concat_ranges(
        links["rank"], links["length"]
    )
    ranks[to_indices(local_links["position"], local_links["length"])] = ranks[
        to_indices(local_links["rank"], local_links["length"])
    ]
    return records_to_arrow(merge_runs(positions, ranks))


def _iter_seed_runs(
    data: np.ndarray, offsets: np.ndarray, seed_bytes: int
) -> Iterator[np.ndarray]:
    return find_minimizer_runs(data, offsets, seed_bytes, (seed_bytes + 1) // 2)


def _assign_buckets(runs: np.ndarray, buckets: int) -> np.ndarray:
    return (runs["hash"] % np.uint64(buckets)).astype(np.int64)


def _split_into_seeds(
    runs: np.ndarray, split_mask: np.ndarray, data: np.ndarray, seed_bytes: int
) -> np.ndarray:
    """Expand the runs selected by ``split_mask`` into one run per seed, keyed by the hash of the whole seed."""
    counts = np.where(split_mask, runs["windows"], 1)
    starts = concat_ranges(runs["start"], counts)
    split_mask = np.repeat(split_mask, counts)
    runs = np.repeat(runs, counts)
    seed_starts = starts[split_mask]
    hashes = np.zeros(split_mask.sum(), np.uint64)
    for offset in range(seed_bytes):
        hashes = (hashes + data[seed_starts + offset]) * GOLDEN_GAMMA
    runs["start"], runs["windows"][split_mask], runs["hash"][split_mask] = (
        starts,
        1,
        mix64(hashes),
    )
    return runs


def _first_occurrence_indices(matrix: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row in a byte matrix."""
    rows = pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(matrix)]
    )
    codes = rows.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(change_mask(np.maximum.accumulate(codes)))[codes]
