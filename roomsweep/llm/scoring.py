"""Score texts with an n-gram model by probing its Bloom filter.

The filter and the exact vocabulary are each broadcast if they fit within a size limit. If both do, scoring is a
single scan with no shuffle. A larger part stays distributed: each slice of texts sends its distinct keys to the
matching shards as lookup requests. All strategies probe the same bits, so they produce identical scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from roomsweep.llm.arrays import (
    change_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    row_sums,
)
from roomsweep.llm.frames import checkpoint_and_free_shuffle
from roomsweep.llm.ngram_model import (
    FILTER,
    SHARD_TEXT_BYTES,
    SLICE_BYTES,
    CountStore,
    ModelSummary,
    NgramModel,
    Part,
    TokenBatch,
    is_token,
    assign_shards,
)
from roomsweep.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRouter,
    make_records,
    unpack_records,
)
from roomsweep.llm.words import rebatch_by_text_size
from roomsweep.operators.skew import cogroup_by_keys
from roomsweep.session import broadcast_value

MAX_BROADCAST_BYTES = 256 << 20

_WAVES = 6

# ``place`` is the key's index among the sorted distinct keys of its slice.
_LOOKUP_REQUEST_DTYPE = np.dtype([("key", "u8"), ("slice", "i8"), ("place", "u4")])
_LOOKUP_RESPONSE_DTYPE = np.dtype(
    [("slice", "i8"), ("place", "u4"), ("level", "u1"), ("count", "i8")]
)
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

_LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SmoothingConfig:
    """Parameters for additive smoothing of unigrams and interpolation of each higher order with the next lower one.

    A context with count c has the interpolation weight ``max_weight * c / (c + half_count)``.
    """

    pseudo_count: float = 0.1
    max_weight: float = 0.3
    half_count: float = 100.0


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the log10 probability from
    exact unigram counts. Null or empty text is scored as just the end token. Duplicate rows are each scored, and
    null ids are preserved. A model trained on no texts contains only the unknown token, so all its scores are 0.
    Empty input produces empty output. Each text is scored whole, using tens of bytes of memory per input byte.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    summary = model.summary
    remote_parts = {
        part for part, size in summary.part_bytes.items() if size > max_broadcast_bytes
    }
    store = broadcast_value(
        docs.sparkSession, model.fetch(summary.part_bytes.keys() - remote_parts)
    )
    if remote_parts:
        return _score_by_shuffle(texts, model, remote_parts, store, smoothing)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            scores = _compute_scores(
                TokenBatch.of(batch["text"]), store.value.look_up, summary, smoothing
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})
            pa.default_memory_pool().release_unused()

    return texts.mapInArrow(score_partition, _SCORE_SCHEMA)


def _compute_scores(
    tokens: TokenBatch,
    lookup_fn: _LookupFn,
    summary: ModelSummary,
    smoothing: SmoothingConfig,
) -> dict[str, np.ndarray]:
    ngram_masks, keys = zip(*tokens.ngrams(summary.order))
    distinct_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    levels, exact_counts = lookup_fn(distinct_keys)
    key_indices = np.split(
        key_indices, lengths_to_offsets([len(ngram_keys) for ngram_keys in keys])[1:-1]
    )
    estimated_counts = summary.encoding.expected_counts(levels)
    exact_counts = exact_counts[key_indices[0]]

    smoothing_mass = smoothing.pseudo_count * (summary.vocabulary + 1)
    lower_order_counts = estimated_counts[key_indices[0]]
    probabilities = (lower_order_counts + smoothing.pseudo_count) / (
        summary.quantised_tokens + smoothing_mass
    )
    for is_ngram_end, ngram_indices in zip(ngram_masks[1:], key_indices[1:]):
        context_counts = np.where(is_ngram_end, np.roll(lower_order_counts, 1), 0)
        counts = np.zeros(len(lower_order_counts))
        counts[is_ngram_end] = estimated_counts[ngram_indices]
        # An n-gram cannot be more frequent than its prefix or suffix, so capping its count removes most false positives.
        lower_order_counts = np.minimum(
            counts, np.minimum(context_counts, lower_order_counts)
        )
        weights = (
            smoothing.max_weight
            * context_counts
            / (context_counts + smoothing.half_count)
        )
        probabilities += weights * (
            lower_order_counts / np.maximum(context_counts, 1) - probabilities
        )
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": row_sums(exact_counts > 0, tokens.offsets),
        "base_score": row_sums(
            np.log10(
                (exact_counts + smoothing.pseudo_count)
                / (summary.tokens + smoothing_mass)
            ),
            tokens.offsets,
        ),
        "score": row_sums(np.log10(np.minimum(probabilities, 1)), tokens.offsets),
    }


def _score_by_shuffle(
    texts: DataFrame,
    model: NgramModel,
    remote_parts: Collection[Part],
    store: Broadcast[CountStore],
    smoothing: SmoothingConfig,
) -> DataFrame:
    """Score texts using shard lookups for ``remote_parts`` and the broadcast ``store`` for the other parts.

    Each shard is replicated enough times to keep the requests per replica proportional to the shard size.
    Responses are routed to buckets that hold about one slice each. Requests and responses are several times larger
    than the texts, so slices are processed in *waves*, each of which frees its shuffle files before the next starts.
    """
    spark, summary = texts.sparkSession, model.summary
    slices = texts.mapInArrow(
        _encode_slices, "doc_ids array<bigint>, keys binary, offsets binary"
    )
    slices = checkpoint_and_free_shuffle(
        slices.withColumn("slice", monotonically_increasing_id())
    )
    # Slice ids jump by powers of two, so use an odd modulus to distribute them evenly.
    num_buckets = slices.count() | 1
    num_waves = min(_WAVES, num_buckets)
    num_replicas = math.ceil(
        num_buckets
        / num_waves
        * SLICE_BYTES
        * summary.order
        / (summary.shard_count * SHARD_TEXT_BYTES)
    )
    request_router = ShuffleRouter.to(
        spark, summary.shard_count * num_replicas, _LOOKUP_REQUEST_DTYPE
    )
    response_router = ShuffleRouter.to(spark, num_buckets, _LOOKUP_RESPONSE_DTYPE)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, _, tokens in (
            entry for batch in batches for entry in _decode_slices(batch)
        ):
            keys = np.sort(
                np.concatenate([keys for _, keys in tokens.ngrams(summary.order)])
            )
            keys = keys[change_mask(keys)]
            key_indices = np.flatnonzero(is_token(keys) | (FILTER in remote_parts))
            replica_id = int(mix64(np.array([slice_id], np.uint64))[0]) % num_replicas
            requests = make_records(
                _LOOKUP_REQUEST_DTYPE, keys[key_indices], slice_id, key_indices
            )
            destinations = (
                assign_shards(requests["key"], summary.shard_count) * num_replicas
                + replica_id
            )
            yield from request_router.send(
                destinations, requests, slice_id
            ).to_batches()

    def handle_requests(request_table: pa.Table, shard: pa.Table) -> pa.Table:
        requests = unpack_records(request_table["parcel"], _LOOKUP_REQUEST_DTYPE)
        levels, counts = CountStore.of(summary, shard.to_pylist()).look_up(
            requests["key"]
        )
        responses = make_records(
            _LOOKUP_RESPONSE_DTYPE, requests["slice"], requests["place"], levels, counts
        ).compress(levels + counts > 0)
        return response_router.send(
            responses["slice"] % num_buckets,
            responses,
            max(shard["address"].to_pylist(), default=0),
        )

    def score_slices(slice_table: pa.Table, response_table: pa.Table) -> pa.Table:
        responses = unpack_records(response_table["parcel"], _LOOKUP_RESPONSE_DTYPE)
        score_tables = []
        for slice_id, doc_ids, tokens in _decode_slices(slice_table):
            lookup_fn = partial(
                _lookup_with_responses,
                responses.compress(responses["slice"] == slice_id),
                store.value,
            )
            score_tables.append(
                pa.table(
                    {
                        "doc_id": doc_ids,
                        **_compute_scores(tokens, lookup_fn, summary, smoothing),
                    }
                )
            )
        return pa.concat_tables(score_tables)

    def score_wave(wave_id: int) -> DataFrame:
        wave_slices = slices.filter(pmod(F.hash("slice"), num_waves) == wave_id)
        base_address = col("shard") * num_replicas
        replicas = model.only(remote_parts).withColumn(
            "address",
            explode(sequence(base_address, base_address + (num_replicas - 1))),
        )
        requests = request_router.deliver(
            wave_slices.mapInArrow(emit_requests, PARCEL_SCHEMA)
        )
        responses = response_router.deliver(
            cogroup_by_keys(requests, replicas, ["address"]).applyInArrow(
                handle_requests, PARCEL_SCHEMA
            )
        )
        bucketed_slices = wave_slices.withColumn("address", col("slice") % num_buckets)
        return checkpoint_and_free_shuffle(
            cogroup_by_keys(bucketed_slices, responses, ["address"]).applyInArrow(
                score_slices, _SCORE_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(score_wave, range(num_waves)))


def _lookup_with_responses(
    answers: np.ndarray, store: CountStore, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    levels, counts = store.look_up(keys)
    levels[answers["place"]] += answers["level"]
    counts[answers["place"]] += answers["count"]
    return levels, counts


def _encode_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        tokens, doc_ids = TokenBatch.of(batch["text"]), to_list_array(
            batch["doc_id"], np.array([0, len(batch)])
        )
        keys, offsets = (
            zstandard.compress(values.tobytes(), 1)
            for values in (tokens.keys, tokens.offsets)
        )
        yield pa.record_batch(
            {"doc_ids": doc_ids, "keys": [keys], "offsets": [offsets]}
        )


def _decode_slices(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Array, TokenBatch]]:
    for row in (rows[i : i + 1] for i in range(len(rows))):
        tokens = TokenBatch(
            unpack_records(row["keys"], np.dtype(np.uint64)),
            unpack_records(row["offsets"], np.dtype(np.int64)),
        )
        yield row["slice"][0].as_py(), row["doc_ids"][0].values, tokens
