"""Merge document byte ranges (spans), derive them from suffix ranks, and remove them from text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roomsweep.kernels.arrays import flatten_structs
from roomsweep.llm.arrays import (
    binary_column,
    change_mask,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_ids,
)
from roomsweep.llm.frames import checkpoint_and_free_shuffle
from roomsweep.llm.repeats.runs import OFFSET_BITS, arrow_to_records, records_to_arrow

# A document is keyed by its id and the hash of its text.
SPAN_DTYPE = np.dtype(
    [("doc", "i8"), ("digest", "i8"), ("start", "i4"), ("length", "i4")]
)
SPAN_SCHEMA = "doc bigint, digest bigint, start int, length int"


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted."""
    spans = spans.take(np.lexsort((spans["start"], spans["digest"], spans["doc"])))
    starts = (np.cumsum(change_mask(spans["doc"], spans["digest"])) << 32) + spans[
        "start"
    ]
    max_ends = np.maximum.accumulate(starts + spans["length"])
    is_group_start = starts > np.append(-1, max_ends)[:-1]
    merged = spans.compress(is_group_start)
    merged["length"] = max_ends[np.roll(is_group_start, -1)] - starts[is_group_start]
    return merged


def find_duplicate_spans(
    ranks: DataFrame, segments: DataFrame, window_size: int, num_groups: int
) -> DataFrame:
    """Return each document's ``spans`` covered by duplicate windows, excluding each window's first occurrence.

    A document has at most one span per ``window_size`` bytes of text.
    """
    offset = col("position") % (1 << OFFSET_BITS)
    duplicates = ranks.filter(col("rank") < col("position")).select(
        (col("position") - offset).alias("position"),
        offset.cast("int").alias("offset"),
        "length",
    )
    return checkpoint_and_free_shuffle(
        duplicates.join(segments.drop("length"), "position")
        .withColumns(
            {
                "start": col("start") + col("offset"),
                "length": col("length") + window_size - 1,
            }
        )
        .select(
            pmod(xxhash64("doc", "digest"), num_groups).alias("group"),
            *SPAN_DTYPE.names,
        )
        .groupBy("group")
        .applyInArrow(
            lambda table: records_to_arrow(
                merge_spans(arrow_to_records(table, SPAN_DTYPE))
            ),
            SPAN_SCHEMA,
        )
        .groupBy("doc", "digest")
        .agg(sort_array(collect_list(struct("start", "length"))).alias("spans"))
    )


def kept_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``. Null text is treated as empty."""

    def remove_bytes(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(texts, span_lists, whole_characters=False)

    return arrow_udf(remove_bytes, "binary")(text, spans)


def kept_text(text: Column, spans: Column) -> Column:
    """Return ``text`` without the characters that overlap ``spans``. Null text stays null."""

    def remove_characters(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(texts, span_lists, whole_characters=True).view(pa.string())

    return when(text.isNotNull(), arrow_udf(remove_characters, "string")(text, spans))


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    span_offsets, (starts, lengths) = flatten_structs(spans)
    rows = offsets_to_row_ids(span_offsets)
    starts = starts + offsets[rows]
    ends = starts + lengths
    if whole_characters:
        # Expand to character boundaries. A UTF-8 character has up to three continuation bytes (0b10xxxxxx).
        for _ in range(3):
            starts -= (starts > offsets[rows]) & (data[starts] >> 6 == 2)
            ends += (ends < offsets[rows + 1]) & (
                data[np.minimum(ends, len(data) - 1)] >> 6 == 2
            )
    bounds = np.maximum.accumulate(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    sizes = np.diff(bounds)
    remaining_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    return binary_column(
        remaining_bytes, offsets - lengths_to_offsets(sizes[1::2])[span_offsets]
    )
