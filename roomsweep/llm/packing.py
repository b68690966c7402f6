"""Pack tokenised documents into fixed-capacity sequences with hierarchical best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). Each partition tokenises its documents and
packs the pieces locally with best-fit decreasing. Nearly full bins are final. Underfull bins become the items
of later merge rounds, with fewer groups each round, as in a tree reduction. These rounds shuffle only bin
metadata, not tokens.

Two bins that are over half full can never be merged. So n bins that are at most half full can merge with at
most n others, and an emptier bin fits wherever a fuller one would. Each round therefore needs only the 2n
emptiest underfull bins. Best fit leaves at most one half-empty bin per group, so the rounds shrink even if no
bin ever fills up. Only the ``copies_apart`` constraint can prevent this, in which case merging stops.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from roomsweep.llm.arrays import (
    binary_column,
    batch_by_size,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from roomsweep.llm.frames import checkpoint_and_free_shuffle
from roomsweep.llm.tokens import TextEncoder
from roomsweep.llm.words import hash_strings, rebatch_by_text_size
from roomsweep.operators.skew import (
    broadcast_if_small,
    find_large_groups,
    with_row_number,
)
from roomsweep.session import broadcast_value
from roomsweep.workspace import new_scratch_path

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, keys array<bigint>, "
    "sequence_id bigint, offset bigint, fill bigint, open boolean"
)
_MOVE_SCHEMA = "item bigint, keys array<bigint>, sequence_id bigint, offset bigint, fill bigint, open boolean"

_Bin = tuple[int, int, set[int]]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Sequences hold up to ``capacity`` tokens, and ``end_id`` is appended to every document. Each task packs
    ``window_tokens`` tokens at a time. Bins filled to at least ``full_share`` of capacity are final. The others
    are merged in groups of about ``fan_in`` half-empty bins and an equal number of fuller ones.

    With ``copies_apart``, duplicates of a piece never share a sequence, since that would teach a model to copy
    from its context. Rows are duplicates if they have the same ``doc_id``, or null IDs and the same text.
    """

    capacity: int = 2048
    end_id: int = 0
    window_tokens: int = 16_000_000
    full_share: float = 0.98
    fan_in: int = 1024
    copies_apart: bool = False

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError("capacity must be at least 1, and fan_in at least 2")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.
    ``ids`` holds little-endian uint32 token IDs, and ``start`` is the piece's token offset in its document. The
    pieces of a sequence are contiguous from offset 0. Null or empty text produces only the end token. Rows are
    not deduplicated, and null document IDs are preserved.

    Pieces of equal length are placed in input order unless ``copies_apart`` is set. Empty input returns an empty
    DataFrame. Each text is tokenised whole, which needs tens of bytes of memory per input byte.

    Pieces are written once to the shared scratch directory. Pieces in full bins are never shuffled.
    """
    spark = docs.sparkSession
    # A worker unpickles a broadcast value once, so all its tasks share the encoder's word cache.
    encoder = broadcast_value(
        spark, TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    packed = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _pack_partition(batches, encoder.value, config), _PIECE_SCHEMA
    )
    path = new_scratch_path(spark, "pieces")
    packed.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    ).parquet(path)
    pieces = spark.read.schema(_PIECE_SCHEMA).parquet(path)

    reassigned = _apply_moves(
        pieces.filter("open"), _merge_bins(_get_underfull_bins(pieces), config)
    )
    return (
        pieces.filter(~col("open")).unionByName(reassigned).drop("keys", "fill", "open")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``length`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def best_fit_decreasing(
    sizes: np.ndarray,
    capacity: int,
    conflict_keys: Sequence[Sequence[int]] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Place items, largest first, in the fullest bin they fit, and return each item's bin ID and offset.

    A bin's ID is the index of its first item. Items with overlapping ``conflict_keys`` never share a bin.
    """
    conflict_keys = conflict_keys or [[item] for item in range(len(sizes))]
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    open_bins, lengths = _OpenBins(), sizes.tolist()
    order = sorted(
        range(len(sizes)), key=lambda item: (-lengths[item], conflict_keys[item][0])
    )
    for _, duplicates in groupby(order, lambda item: conflict_keys[item][0]):
        # Reinsert bins only after all of an item's duplicates are placed, to avoid scanning known conflicts.
        pending_bins = []
        for item in duplicates:
            free_space, bin_id, keys = open_bins.take(
                lengths[item], conflict_keys[item]
            ) or (capacity, item, set())
            bin_ids[item], offsets[item] = bin_id, capacity - free_space
            keys.update(conflict_keys[item])
            pending_bins.append((free_space - lengths[item], bin_id, keys))
        for entry in pending_bins:
            open_bins.put(entry)
    return bin_ids, offsets


class _OpenBins:
    """Bins indexed by remaining capacity, each stored as a ``(free_space, bin_id, keys)`` tuple."""

    def __init__(self) -> None:
        self._rooms: list[int] = []
        self._bins_with: dict[int, list[_Bin]] = {}

    def take(self, size: int, keys: Sequence[int]) -> _Bin | None:
        """Pop the fullest bin that fits ``size`` and contains none of ``keys``. Ties go to the most recently added."""
        for space_idx in range(bisect_left(self._rooms, size), len(self._rooms)):
            bins = self._bins_with[self._rooms[space_idx]]
            for bin_idx in reversed(range(len(bins))):
                if bins[bin_idx][2].isdisjoint(keys):
                    if len(bins) == 1:
                        del self._bins_with[self._rooms.pop(space_idx)]
                    return bins.pop(bin_idx)
        return None

    def put(self, entry: _Bin) -> None:
        if free_space := entry[0]:
            if free_space not in self._bins_with:
                insort(self._rooms, free_space)
            self._bins_with.setdefault(free_space, []).append(entry)


def _get_underfull_bins(assignments: DataFrame) -> DataFrame:
    """Return each underfull bin as an ``item`` with its ``fill`` and ``keys`` (at most one key per token)."""
    by_bin = assignments.filter("open").groupBy(
        col("sequence_id").alias("item"), "fill"
    )
    return checkpoint_and_free_shuffle(
        by_bin.agg(sort_array(flatten(collect_list("keys"))).alias("keys"))
    )


def _merge_bins(
    bins: DataFrame, config: PackingConfig, prev_num_groups: float = math.inf
) -> DataFrame:
    """Merge ``bins`` recursively and return the final ``sequence_id`` and ``offset`` of each merge candidate."""

    def pack_group(table: pa.Table) -> pa.Table:
        items, sizes, keys = (
            table.sort_by("item").select(["item", "fill", "keys"]).columns
        )
        assignments = _pack_group(
            items.to_numpy(), sizes.to_numpy(), keys.to_pylist(), config
        )
        return pa.table({"item": items, "keys": keys, **assignments})

    num_half_empty = bins.filter(2 * col("fill") <= config.capacity).count()
    num_groups = max(1, math.ceil(num_half_empty / config.fan_in))
    bins = bins.withColumn("corpus", lit(0))
    ranked = with_row_number(
        bins, ["corpus"], ["fill", "item"], "rank", find_large_groups(bins, ["corpus"])
    )
    # Assign groups round-robin by rank to balance their bin counts and size distributions.
    candidates = ranked.filter(col("rank") <= 2 * num_half_empty).withColumn(
        "group", col("rank") % num_groups
    )
    moves = checkpoint_and_free_shuffle(
        candidates.groupBy("group").applyInArrow(pack_group, _MOVE_SCHEMA)
    )
    if 1 < num_groups < prev_num_groups:
        moves = checkpoint_and_free_shuffle(
            _apply_moves(
                moves, _merge_bins(_get_underfull_bins(moves), config, num_groups)
            )
        )
    return broadcast_if_small(moves.drop("keys"), 2 * num_half_empty)


def _apply_moves(assignments: DataFrame, moves: DataFrame) -> DataFrame:
    """Update ``sequence_id`` and ``offset`` for rows whose bin was moved. Other rows are unchanged."""
    moves = moves.select("item", "sequence_id", "offset").toDF(
        "sequence_id", "moved_to", "shift"
    )
    updates = {
        "sequence_id": coalesce("moved_to", "sequence_id"),
        "offset": col("offset") + zeroifnull("shift"),
    }
    return (
        assignments.join(moves, "sequence_id", "left")
        .withColumns(updates)
        .drop("moved_to", "shift")
    )


def _pack_group(
    item_ids: np.ndarray,
    sizes: np.ndarray,
    keys: list[list[int]],
    config: PackingConfig,
) -> dict[str, np.ndarray]:
    """Pack one group of items. Each bin takes the ID of its first item and is marked ``open`` if underfull."""
    bins, offsets = best_fit_decreasing(sizes, config.capacity, keys)
    fills = np.bincount(bins, sizes).astype(np.int64)[bins]
    is_underfull = fills < config.full_share * config.capacity
    return {
        "sequence_id": item_ids[bins],
        "offset": offsets,
        "fill": fills,
        "open": is_underfull,
    }


def _pack_partition(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    piece_batches = (
        _split_into_pieces(batch, encoder, config)
        for batch in rebatch_by_text_size(batches)
    )
    next_id = TaskContext.get().partitionId() << 36
    for window in batch_by_size(
        piece_batches, config.window_tokens, lambda pieces: pieces["length"].sum()
    ):
        sizes = np.concatenate([pieces["length"] for pieces in window])
        item_ids = next_id + np.arange(len(sizes))
        piece_hashes = [pieces.pop("identity") for pieces in window]
        keys = np.concatenate(piece_hashes) if config.copies_apart else item_ids
        assignments = {"keys": to_list_array(keys, np.arange(len(keys) + 1))}
        assignments |= _pack_group(item_ids, sizes, keys[:, None].tolist(), config)
        next_id += len(sizes)
        bounds = lengths_to_offsets([len(pieces["length"]) for pieces in window])
        for pieces, start, end in zip(window, bounds, bounds[1:]):
            yield pa.record_batch(
                pieces
                | {name: column[start:end] for name, column in assignments.items()}
            )


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: TextEncoder, config: PackingConfig
) -> dict:
    token_ids, offsets = encoder.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], config.end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // config.capacity)
    row_ids = offsets_to_row_ids(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_indices * config.capacity
    lengths = np.minimum(doc_lengths[row_ids] - starts, config.capacity)
    doc_keys = batch["doc_id"].fill_null(0).to_numpy().astype(np.uint64)
    has_null_id = batch["doc_id"].is_null()
    doc_keys[has_null_id.to_numpy(zero_copy_only=False)] = hash_strings(
        batch["text"].filter(has_null_id)
    )
    return {
        "identity": mix64(
            mix64(doc_keys)[row_ids] + piece_indices.astype(np.uint64)
        ).view(np.int64),
        "doc_id": batch["doc_id"].take(row_ids),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": lengths,
        "ids": binary_column(token_ids, lengths_to_offsets(lengths)),
    }
