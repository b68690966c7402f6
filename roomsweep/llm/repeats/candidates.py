"""Prefilter that drops unique suffixes before ranking.

Every occurrence of a window contains an occurrence of the window's minimizer, called its *anchor*. A window
whose anchor occurs once in the corpus is therefore unique. Most windows are unique, and there is only one anchor
per quarter of the window length. The filter has no false negatives: a hash collision only retains extra text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from roomsweep.kernels.arrays import flatten_structs
from roomsweep.llm.arrays import (
    batch_by_size,
    change_mask,
    find_sorted,
    flatten_bytes,
    mix64,
    offsets_to_row_ids,
    concat_ranges,
)
from roomsweep.llm.frames import (
    compute_num_buckets,
    deduplicate_by,
    checkpoint_and_free_shuffle,
    split_by_keys,
    total_bytes,
)
from roomsweep.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRouter,
    make_records,
    unpack_records,
)
from roomsweep.llm.repeats.minimizers import find_minimizer_runs
from roomsweep.llm.repeats.runs import OFFSET_BITS, SEGMENT_WINDOWS, records_to_arrow
from roomsweep.llm.repeats.spans import SPAN_DTYPE, SPAN_SCHEMA, merge_spans
from roomsweep.llm.words import to_utf8_bytes, rebatch_by_text_size

_ANCHOR_DTYPE = np.dtype([("hash", "u8"), ("span", SPAN_DTYPE)])
_ANCHORS_PER_BUCKET = 1 << 19
_ROW_BITS = 28
_SEGMENTS_PER_RANGE = 1 << 22
_MAX_RANGES = 1 << 63 - _ROW_BITS - OFFSET_BITS


def find_candidate_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the spans of ``texts`` (``doc``, ``digest``, ``text``) that may contain a repeated window.

    Long spans are split into overlapping segments so that every window lies in exactly one. Each segment is
    assigned a ``position``.
    """
    estimated_windows = total_bytes(texts) / (window_size + 3)
    sort_cols = ["doc", "digest", "start"]
    buckets = compute_num_buckets(texts, 4 * estimated_windows, _ANCHORS_PER_BUCKET)
    anchor_router, span_router = (
        ShuffleRouter.to(texts.sparkSession, buckets, dtype)
        for dtype in (_ANCHOR_DTYPE, SPAN_DTYPE)
    )
    # Sort the rows so that a retried task produces identical shuffle output.
    anchors = texts.sortWithinPartitions("doc", "digest").mapInArrow(
        lambda batches: _emit_anchors(batches, window_size, buckets, anchor_router),
        PARCEL_SCHEMA,
    )
    anchors_by_hash = anchor_router.deliver(anchors).groupBy("address")
    segments = (
        span_router.deliver(
            anchors_by_hash.applyInArrow(
                lambda table: _filter_repeated_anchors(table, buckets, span_router),
                PARCEL_SCHEMA,
            )
        )
        .groupBy("address")
        .applyInArrow(
            lambda table: _split_into_segments(table, window_size), SPAN_SCHEMA
        )
        .repartitionByRange(
            min(
                _MAX_RANGES,
                compute_num_buckets(texts, estimated_windows, _SEGMENTS_PER_RANGE),
            ),
            *sort_cols,
        )
        .sortWithinPartitions(*sort_cols)
    )
    return checkpoint_and_free_shuffle(_with_positions(segments))


def extract_segment_texts(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the ``position`` and ``text`` bytes of each segment. Texts without segments are not shuffled."""
    segments_by_doc = segments.groupBy("doc", "digest").agg(
        collect_list(struct("position", "start", "length")).alias("at")
    )
    _, matched_texts = split_by_keys(
        texts, col("doc"), segments.select("doc").distinct()
    )
    joined = deduplicate_by(matched_texts, "doc", "digest").join(
        segments_by_doc, ["doc", "digest"]
    )
    return checkpoint_and_free_shuffle(
        joined.select("text", "at").mapInArrow(
            _slice_segment_bytes, "position bigint, text binary"
        )
    )


def _with_positions(segments: DataFrame) -> DataFrame:
    """Add a ``position`` column to sorted, range-partitioned segments.

    The job fails if a partition exceeds the row limit, but partitions are sized well below it.
    """
    partition_id = spark_partition_id().cast("bigint")
    indexed = segments.withColumn(
        "position", monotonically_increasing_id() - shiftleft(partition_id, 33)
    )
    overflow_error = raise_error(
        f"A partition holds more than {1 << _ROW_BITS} segments of repeated text"
    )
    row_index = when(col("position") < 1 << _ROW_BITS, col("position")).otherwise(
        overflow_error
    )
    return indexed.withColumn(
        "position",
        shiftleft(shiftleft(partition_id, _ROW_BITS) + row_index, OFFSET_BITS),
    )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[np.ndarray]:
    """Yield anchors, each with the span of the windows that have it as their minimizer."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        docs = batch["doc"].to_numpy()
        digests = batch["digest"].to_numpy()
        for runs in find_minimizer_runs(
            data, offsets, window_size, (window_size + 1) // 2
        ):
            rows = runs["row"]
            lengths = runs["windows"] + window_size - 1
            spans = make_records(
                SPAN_DTYPE,
                docs[rows],
                digests[rows],
                runs["start"] - offsets[rows],
                lengths,
            )
            yield make_records(_ANCHOR_DTYPE, runs["hash"], spans)


def _emit_anchors(
    batches: Iterable[pa.RecordBatch],
    window_size: int,
    buckets: int,
    router: ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    """Route anchors to buckets by hash, emitting each hash at most twice per buffer.

    An anchor that repeats within a buffer is emitted once, with an empty span, so that other buffers can still
    match it. Its spans are already known to be candidates, so they are merged and each is emitted twice under
    its own hash to pass the repeat filter.
    """
    for chunks in batch_by_size(
        _extract_anchors(batches, window_size), _ANCHORS_PER_BUCKET
    ):
        anchors = np.concatenate(chunks)
        hashes = np.sort(anchors["hash"])
        repeated_hashes = np.unique(hashes[~change_mask(hashes)])
        is_repeated, _ = find_sorted(repeated_hashes, anchors["hash"])
        spans = merge_spans(anchors.compress(is_repeated)["span"])
        candidates = make_records(
            _ANCHOR_DTYPE,
            mix64(_document_hash(spans) + spans["start"].astype(np.uint64)),
            spans,
        )
        markers = make_records(_ANCHOR_DTYPE, repeated_hashes, np.zeros(1, SPAN_DTYPE))
        records = np.concatenate(
            [anchors.compress(~is_repeated), markers, candidates, candidates]
        )
        yield from router.send(
            records["hash"] % np.uint64(buckets),
            records,
            TaskContext.get().partitionId(),
        ).to_batches()


def _filter_repeated_anchors(
    table: pa.Table, buckets: int, router: ShuffleRouter
) -> pa.Table:
    """Keep the anchors that occur more than once and route their spans by document hash."""
    anchors = unpack_records(table["parcel"], _ANCHOR_DTYPE)
    _, hash_ids, counts = np.unique(
        anchors["hash"], return_inverse=True, return_counts=True
    )
    spans = np.ascontiguousarray(
        anchors.compress((counts[hash_ids] > 1) & (anchors["span"]["length"] > 0))[
            "span"
        ]
    )
    return router.send(
        _document_hash(spans) % np.uint64(buckets), spans, table["address"][0].as_py()
    )


def _split_into_segments(table: pa.Table, window_size: int) -> pa.Table:
    spans = merge_spans(unpack_records(table["parcel"], SPAN_DTYPE))
    counts = (spans["length"] - window_size) // SEGMENT_WINDOWS + 1
    segments = np.repeat(spans, counts)
    segment_offsets = concat_ranges(np.zeros_like(counts), counts) * SEGMENT_WINDOWS
    segments["start"] += segment_offsets
    segments["length"] = np.minimum(
        segments["length"] - segment_offsets, SEGMENT_WINDOWS + window_size - 1
    )
    return records_to_arrow(segments)


def _slice_segment_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts, (offsets, (positions, starts, lengths)) = to_utf8_bytes(
            batch["text"]
        ), flatten_structs(batch["at"])
        bounds = zip(
            offsets_to_row_ids(offsets).tolist(),
            starts.tolist(),
            (starts + lengths).tolist(),
        )
        segment_bytes = pa.array(
            [texts[row][start:end] for row, start, end in bounds], pa.binary()
        )
        yield pa.record_batch({"position": positions, "text": segment_bytes})


def _document_hash(spans: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(spans["doc"].astype(np.uint64)) ^ spans["digest"].astype(np.uint64)
    )
