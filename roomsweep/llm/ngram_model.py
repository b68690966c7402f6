"""Train an n-gram language model that stores its counts in a log-frequency Bloom filter.

A text is tokenised into ASCII-lowercased words followed by an end token, which also serves as the context for
the first word. N-grams are keyed by 63-bit hashes and counted exactly over all training texts. Keys are
range-partitioned into shards, and each shard builds its own part of the filter. Exact unigram counts are also
stored, to provide a baseline with no approximation error.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from roomsweep.llm.arrays import (
    GOLDEN_GAMMA,
    batch_by_size,
    change_mask,
    find_sorted,
    mix64,
    concat_ranges,
)
from roomsweep.llm.bloom import LogFrequencyFilter
from roomsweep.llm.frames import (
    compute_num_buckets,
    checkpoint_and_free_shuffle,
    total_bytes,
)
from roomsweep.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRouter,
    make_records,
    unpack_records,
)
from roomsweep.llm.words import TokenizedTexts, hash_strings, rebatch_by_text_size

# Bytes of input text per shard, for a single n-gram order.
SHARD_TEXT_BYTES = 12 << 20
# Use smaller text batches than usual, because a worker may also hold the whole model in memory.
SLICE_BYTES = 1 << 20

# The two model components, identified by their shard columns. The vocabulary is only used by the baseline.
Part = tuple[str, ...]
FILTER = ("blocks",)
VOCABULARY = ("token_keys", "token_counts")

# The lowest bit of a key is set for unigrams.
_TOKEN_BIT = np.uint64(1)
_END_TOKEN_KEY = GOLDEN_GAMMA | _TOKEN_BIT
_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])
_BUFFER_KEYS = 1_500_000
_SHARD_SCHEMA = "shard bigint, blocks binary, token_keys binary, token_counts binary, tokens bigint, quantised double"


@dataclass(frozen=True)
class TokenBatch:
    """Flattened token keys for a batch of texts. The keys of text i start at ``offsets[i]``."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        keys = (hash_strings(words.vocabulary) | _TOKEN_BIT)[words.ids]
        return cls(
            np.insert(keys, words.offsets[1:], _END_TOKEN_KEY),
            words.offsets + np.arange(len(words.offsets)),
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``order``, yield a mask of tokens that end an n-gram in their text, and the n-gram keys."""
        keys = self.keys
        positions = concat_ranges(
            np.zeros(len(self.offsets) - 1, np.int64), np.diff(self.offsets)
        )
        for n in range(1, order + 1):
            if n > 1:
                keys = mix64(np.roll(keys, 1) * GOLDEN_GAMMA + self.keys) & ~_TOKEN_BIT
            has_ngram = positions >= n - 2
            yield has_ngram, keys[has_ngram]


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata that tasks need alongside the shards. ``quantised_tokens`` is ``tokens`` after quantisation."""

    order: int
    encoding: LogFrequencyFilter
    shard_count: int
    tokens: int
    quantised_tokens: float
    vocabulary: int
    blocks: int

    @property
    def part_bytes(self) -> dict[Part, int]:
        """The size in bytes of each model component."""
        return {FILTER: 8 * self.blocks, VOCABULARY: 16 * self.vocabulary}


@dataclass(frozen=True)
class CountStore:
    """An in-memory store for some or all shards of a model."""

    summary: ModelSummary
    shards: np.ndarray
    block_offsets: np.ndarray
    blocks: np.ndarray
    token_keys: np.ndarray
    token_counts: np.ndarray

    @classmethod
    def of(cls, summary: ModelSummary, rows: Iterable[Mapping]) -> CountStore:
        """Build a store from rows sorted by shard. Rows are streamed and released one at a time."""
        count_dtype = np.min_scalar_type(summary.tokens)
        shards = []
        offsets = [0]
        blocks = bytearray()
        keys = bytearray()
        counts = bytearray()
        for row in rows:
            blocks += row["blocks"]
            keys += row["token_keys"]
            counts += (
                np.frombuffer(row["token_counts"], np.int64)
                .astype(count_dtype)
                .tobytes()
            )
            shards.append(row["shard"])
            offsets.append(len(blocks) // 8)
        arrays = (
            np.frombuffer(blocks, np.uint64),
            np.frombuffer(keys, np.uint64),
            np.frombuffer(counts, count_dtype),
        )
        return cls(summary, np.array(shards, np.int64), np.array(offsets), *arrays)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's quantisation level in the filter and, for unigrams, its exact count."""
        is_loaded, indices = find_sorted(
            self.shards, assign_shards(keys, self.summary.shard_count)
        )
        starts, sizes, counts = np.zeros((3, len(keys)), np.int64)
        starts[is_loaded], sizes[is_loaded] = (
            self.block_offsets[indices],
            np.diff(self.block_offsets)[indices],
        )
        unigram_indices = np.flatnonzero(is_token(keys))
        in_vocabulary, indices = find_sorted(self.token_keys, keys[unigram_indices])
        counts[unigram_indices[in_vocabulary]] = self.token_counts[indices]
        return self.summary.encoding.probe(self.blocks, starts, sizes, keys), counts


@dataclass(frozen=True)
class NgramModel:
    """A trained model: its summary and a checkpointed DataFrame with one row per shard."""

    summary: ModelSummary
    shards: DataFrame

    def only(self, parts: Collection[Part]) -> DataFrame:
        """Return the shards with only ``parts`` populated. Lookups in the other components return zero."""
        excluded_cols = (
            name
            for part in self.summary.part_bytes
            if part not in parts
            for name in part
        )
        return self.shards.withColumns(dict.fromkeys(excluded_cols, lit(b"")))

    def fetch(self, parts: Collection[Part]) -> CountStore:
        """Collect ``parts`` to the driver as a single store. The caller must check ``part_bytes`` first."""
        return CountStore.of(
            self.summary,
            self.only(parts).orderBy("shard").toLocalIterator() if parts else [],
        )


def train_ngram_model(
    docs: DataFrame, order: int = 2, encoding: LogFrequencyFilter = LogFrequencyFilter()
) -> NgramModel:
    """Count all n-grams up to ``order``. Null text is treated as empty, and rows are not deduplicated."""
    if order < 1:
        raise ValueError("order must be at least 1")
    shard_count = compute_num_buckets(docs, total_bytes(docs) * order, SHARD_TEXT_BYTES)
    router = ShuffleRouter.to(docs.sparkSession, shard_count, _COUNT_DTYPE)
    partial_counts = docs.select("text").mapInArrow(
        lambda batches: _emit_partial_counts(batches, order, shard_count, router),
        PARCEL_SCHEMA,
    )
    by_shard = router.deliver(partial_counts).groupBy("address")
    shards = checkpoint_and_free_shuffle(
        by_shard.applyInArrow(
            lambda table: _build_shard(table, encoding), _SHARD_SCHEMA
        )
    )
    sums = (
        F.sum(column)
        for column in ("tokens", "quantised", length("token_keys"), length("blocks"))
    )
    tokens, quantised_tokens, key_bytes, block_bytes = (
        value or 0 for value in shards.agg(*sums).first()
    )
    return NgramModel(
        ModelSummary(
            order,
            encoding,
            shard_count,
            tokens,
            quantised_tokens,
            key_bytes // 8,
            block_bytes // 8,
        ),
        shards,
    )


def is_token(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unigram keys."""
    return keys & _TOKEN_BIT > 0


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return each key's shard under range partitioning. ``shard_count`` must be at least 2."""
    return (keys // np.uint64(2**64 // shard_count + 1)).astype(np.int64)


def _emit_partial_counts(
    batches: Iterable[pa.RecordBatch],
    order: int,
    shard_count: int,
    router: ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts map-side, so a frequent n-gram is shuffled as one record per buffer."""
    text_batches = rebatch_by_text_size(batches, SLICE_BYTES)
    key_arrays = (
        keys
        for batch in text_batches
        for _, keys in TokenBatch.of(batch["text"]).ngrams(order)
    )
    for buffer in batch_by_size(key_arrays, _BUFFER_KEYS):
        counts = make_records(
            _COUNT_DTYPE, *np.unique(np.concatenate(buffer), return_counts=True)
        )
        yield from router.send(
            assign_shards(counts["key"], shard_count),
            counts,
            TaskContext.get().partitionId(),
        ).to_batches()


def _build_shard(table: pa.Table, encoding: LogFrequencyFilter) -> pa.Table:
    records = unpack_records(table["parcel"], _COUNT_DTYPE)
    records = records.take(np.argsort(records["key"]))
    group_starts = np.flatnonzero(change_mask(records["key"]))
    keys = records["key"][group_starts]
    counts = np.add.reduceat(records["count"], group_starts, dtype=np.int64)
    levels = encoding.quantise(counts)
    is_unigram = is_token(keys)
    shard = {
        "shard": table["address"][0].as_py(),
        "blocks": encoding.build(keys, levels).tobytes(),
        "token_keys": keys[is_unigram].tobytes(),
        "token_counts": counts[is_unigram].tobytes(),
        "tokens": counts[is_unigram].sum(),
        "quantised": encoding.expected_counts(levels[is_unigram]).sum(),
    }
    return pa.Table.from_pylist([shard])
