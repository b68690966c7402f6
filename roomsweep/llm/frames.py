"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from roomsweep.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()

# Maximum Bloom filter size in 64-bit words, about 50 MB as a broadcast table.
MAX_FILTER_WORDS = 1 << 21


def checkpoint_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark delete the upstream shuffle files immediately.

    Otherwise the shuffle files, which can be larger than the corpus, remain until a later garbage collection.
    """
    conf = rows.sparkSession.conf
    # A DataFrame captures the setting on creation, so restore it right away to limit the effect on other jobs in the session.
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            rows = rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return materialize(rows)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    return rows.withColumns(
        {name: struct[name] for name in rows.select(struct).schema[0].dataType.names}
    )


def with_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys`` and add ``build_columns(match)``, where ``match`` is the matched row or null.

    The join is null-safe. Lookup columns are wrapped in a struct, so they cannot collide with those in ``rows``.
    Both sides are reshuffled, so adaptive query execution can split skewed keys.
    """
    match_name = unique_column_name(rows, "match")
    match = col(match_name)
    join_conditions = [key.eqNullSafe(match[field]) for field, key in keys.items()]
    joined = rows.join(
        lookup_df.select(F.struct("*").alias(match_name)), join_conditions, "left"
    )
    return joined.withColumns(build_columns(match)).drop(match_name)


def split_by_keys(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and candidate matches of ``key`` in the single-column ``keys_df``.

    Only the candidates need to be joined. The split avoids shuffling ``rows`` by using a size-capped broadcast Bloom
    filter with a false positive rate of about 1%. If the keys would saturate the filter, all rows are candidates.
    """
    num_keys = keys_df.count()
    num_words = min(MAX_FILTER_WORDS, num_keys // 4 + 1)
    if num_keys > 32 * num_words:
        return rows.limit(0), rows

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        one = lit(1).cast("bigint")
        bit_positions = (
            pmod(shiftright(hashed, shift), 64).cast("int") for shift in (0, 6, 12)
        )
        bits = (call_function("shiftleft", one, position) for position in bit_positions)
        return pmod(shiftright(hashed, 18), num_words), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )

    word_col = unique_column_name(rows, "word")
    mask_col = unique_column_name(rows, "mask")
    bloom_filter = (
        keys_df.select(*hash_to_word_and_mask(keys_df[0]))
        .toDF(word_col, mask_col)
        .groupBy(word_col)
        .agg(bit_or(mask_col).alias(mask_col))
    )
    key_word, key_mask = hash_to_word_and_mask(key)
    joined = rows.join(broadcast(bloom_filter), key_word == col(word_col), "left")
    might_match = col(mask_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.filter(~might_match).drop(word_col, mask_col), joined.filter(
        might_match
    ).drop(word_col, mask_col)


def deduplicate_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per distinct value of ``keys``. Each task deduplicates locally before the shuffle."""
    row_number_col = unique_column_name(rows, "copy")
    numbered = rows.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    )
    return numbered.filter(col(row_number_col) == 1).drop(row_number_col)


def sample_by_hash(rows: DataFrame, key: str, count: int, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``key`` hashes. ``count`` is the total number of input rows."""
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    # Pre-filter so that the final sort does not receive ``limit`` rows from every partition.
    return (
        rows.filter(normalized_hash * count < 2 * limit + 100)
        .orderBy(normalized_hash, key)
        .limit(limit)
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def compute_num_buckets(rows: DataFrame, size: float, bucket_size: int) -> int:
    """Return enough hash buckets to split ``size`` into at most ``bucket_size`` each on average and use all cores."""
    return max(
        math.ceil(size / bucket_size),
        4 * rows.sparkSession.sparkContext.defaultParallelism,
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
