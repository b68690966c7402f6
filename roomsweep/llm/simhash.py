"""Near-duplicate detection with SimHash (Charikar, 2002) and exact neighbour search in vantage-point trees.

Only distinct fingerprints are searched, so exact duplicates collapse to one point. The top levels of the trees
are fitted on a bounded sample and route all points to overlapping shards. The sample affects only shard balance,
never which pairs are found. Each shard builds the rest of its tree locally and emits a spanning forest of its
close pairs instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from roomsweep.llm.arrays import batch_by_size, flatten_bytes, concat_ranges
from roomsweep.llm.components import find_connected_components
from roomsweep.llm.frames import (
    compute_num_buckets,
    sample_by_hash,
    deduplicate_by,
    checkpoint_and_free_shuffle,
    split_by_keys,
    unique_column_name,
)
from roomsweep.llm.vantage import (
    HALF_MASKS,
    ShardTree,
    find_close_pairs,
    label_components,
)
from roomsweep.llm.words import map_text_batches, split_words
from roomsweep.operators.skew import lookup_join, repartition_by_keys
from roomsweep.session import broadcast_value

_SAMPLES_PER_SHARD = 32
_BLOCK_SIZE = 1 << 17


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and neighbour search.

    Fingerprints use shingles of ``shingle_words`` words and match at a Hamming distance of at most ``max_distance``.
    A shard holds about ``shard_points`` fingerprints. Shard boundaries are fitted on at most ``max_sample``
    fingerprints, which supports ``max_sample / 32`` shards before overlap; beyond that, the shards get larger.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    shard_points: int = 500_000
    max_sample: int = 1_000_000

    def fingerprint(self, text: Column) -> Column:
        """Return the SimHash as a bigint: the bits set in the XXH64 of more than half of the text's shingles.

        Shingles are space-joined words with A-Z lowercased, and repeated shingles count each time. A text with
        too few words forms a single shingle. A null text, or one without words, has fingerprint 0.
        """
        return map_text_batches(
            lambda texts: {"bits": _compute_fingerprints(texts, self)},
            "bits bigint",
            text,
        )["bits"]


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are matched like any other. Duplicate rows are preserved. Null ids are ignored when choosing
    ``component_id``, so it is null only if every id in the group is. Empty input gives empty output. Each text is
    fingerprinted whole, using tens of bytes of memory per input byte.
    """
    fingerprints = checkpoint_and_free_shuffle(
        docs.select("doc_id", config.fingerprint(col("text")).alias("fingerprint"))
    )
    groups = lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, "doc_id", config),
        ["fingerprint"],
    )
    return groups.select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: one with the smallest ``doc_id``, nulls last.

    Only dropped or repeated rows are shuffled.
    """
    key_col = unique_column_name(docs, "key")
    row_key = struct(
        isnull("doc_id").alias("last"), "doc_id", xxhash64("text").alias("digest")
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    fingerprints = checkpoint_and_free_shuffle(
        keyed_docs.select(key_col, config.fingerprint(col("text")).alias("fingerprint"))
    )
    representatives = (
        _find_group_representatives(fingerprints, key_col, config)
        .filter(col("leader") == col("first"))
        .select(col("first").alias(key_col))
    )
    key_status = (
        fingerprints.groupBy(key_col)
        .count()
        .join(representatives.withColumn("stays", lit(True)), key_col, "left")
    )
    duplicate_keys = checkpoint_and_free_shuffle(
        key_status.filter(isnull("stays") | (col("count") > 1))
    )
    unaffected, affected = split_by_keys(
        keyed_docs,
        col("doc_id"),
        duplicate_keys.select(col(key_col)["doc_id"].alias("doc_id")),
    )
    deduplicated = deduplicate_by(affected, key_col).join(
        duplicate_keys.filter(isnull("stays")), key_col, "anti"
    )
    return unaffected.drop(key_col).union(deduplicated.drop(key_col))


def find_spanning_edges(
    points: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct fingerprints with the same connectivity as all close pairs."""
    count = points.count()
    radius = config.max_distance
    sample_size = min(
        config.max_sample,
        count // 4,
        _SAMPLES_PER_SHARD * compute_num_buckets(points, count, config.shard_points),
    )
    points = points.select("fingerprint")
    sample = (
        sample_by_hash(points, "fingerprint", count, sample_size)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    trees = [
        ShardTree.fit(sample, half_mask, radius, _SAMPLES_PER_SHARD)
        for half_mask in HALF_MASKS
    ]
    broadcast_trees = broadcast_value(points.sparkSession, trees)

    routed = points.mapInArrow(
        lambda batches: _route_to_shards(batches, broadcast_trees.value),
        "tree int, shard int, points binary",
    )
    shards = repartition_by_keys(routed, ["tree", "shard"]).groupBy("tree", "shard")
    return shards.applyInArrow(
        lambda table: _search_shard(table, radius), "node bigint, other bigint"
    )


def _find_group_representatives(
    fingerprints: DataFrame, key_col: str, config: SimHashConfig
) -> DataFrame:
    """Return each ``fingerprint`` with its smallest key (``first``) and the smallest key in its group (``leader``)."""
    points = checkpoint_and_free_shuffle(
        fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias("first"))
    )
    components = find_connected_components(
        find_spanning_edges(points, config)
    ).withColumnRenamed("node", "fingerprint")
    labelled_points = points.join(components, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return lookup_join(
        labelled_points,
        labelled_points.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )


def _route_to_shards(
    batches: Iterable[pa.RecordBatch], trees: list[ShardTree]
) -> Iterator[pa.RecordBatch]:
    for chunks in batch_by_size(
        (batch["fingerprint"].to_numpy() for batch in batches), 8 * _BLOCK_SIZE
    ):
        points = np.concatenate(chunks).view(np.uint64)
        routes = (
            (tree_id, *shard)
            for tree_id, tree in enumerate(trees)
            for shard in tree.route(points)
        )
        for route_batch in batch_by_size(
            routes, 8 * _BLOCK_SIZE, lambda route: len(route[2])
        ):
            tree_ids, shard_ids, shard_points = zip(*route_batch)
            packed_points = pa.array(
                [chunk.tobytes() for chunk in shard_points], pa.binary()
            )
            yield pa.record_batch(
                {
                    "tree": np.int32(tree_ids),
                    "shard": np.int32(shard_ids),
                    "points": packed_points,
                }
            )


def _search_shard(table: pa.Table, radius: int) -> pa.Table:
    points = np.sort(flatten_bytes(table["points"])[0].view(np.int64))
    pairs = find_close_pairs(
        points.view(np.uint64), HALF_MASKS[table["tree"][0].as_py()], radius
    )
    roots = points[label_components(len(points), pairs)]
    return pa.table({"node": points[roots != points], "other": roots[roots != points]})


def _compute_fingerprints(texts: pa.Array, config: SimHashConfig) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    data, word_starts = flatten_bytes(
        pc.binary_join_element_wise(words, *pa.array(["", " "], words.type))
    )
    data, hash_fn, seed = data.tobytes(), xxhash.xxh64_intdigest, config.seed

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(
        word_counts - config.shingle_words + 1, np.minimum(word_counts, 1)
    )
    first_words = concat_ranges(offsets[:-1], shingle_counts)
    row_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = word_starts[first_words]
    ends = (
        word_starts[
            np.minimum(first_words + config.shingle_words, offsets[row_ids + 1])
        ]
        - 1
    )

    # Building a histogram of each hash byte first takes 8 additions per shingle instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = np.zeros((len(texts), 8, 8))
    for block_start in range(0, len(first_words), _BLOCK_SIZE):
        block = slice(block_start, block_start + _BLOCK_SIZE)
        hashes = [
            hash_fn(data[start:end], seed)
            for start, end in zip(starts[block].tolist(), ends[block].tolist())
        ]
        for byte_index, byte_values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                row_ids[block] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ byte_to_bits
    return np.packbits(
        2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")
