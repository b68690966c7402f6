"""Position encoding and run-length encoded rank arrays.

Candidate text is split into *segments*, numbered in corpus order. A *position* packs the segment number into
the high bits and the byte offset into the low bits, so positions sort in corpus order, with a gap between segments.

The *rank* of a suffix is the first position at which its prefix of the current length occurs. Within a duplicated
passage, position and rank increase together, so a single *run* (``position``, ``length``, ``rank``) encodes them
all. The number of rows that Spark sorts therefore scales with the number of repeats, not their size in bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from roomsweep.llm.arrays import change_mask, lengths_to_offsets
from roomsweep.llm.frames import compute_num_buckets
from roomsweep.llm.parcels import make_records

OFFSET_BITS = 15
SEGMENT_WINDOWS = MAX_LENGTH = 1 << (OFFSET_BITS - 1)
BATCH_POSITIONS = 1 << 20

RUN_DTYPE = np.dtype([("position", "i8"), ("length", "i4"), ("rank", "i8")])
RUN_SCHEMA = "position bigint, length int, rank bigint"


def compute_num_batches(segments: DataFrame) -> int:
    """Return how many *batches* of about ``BATCH_POSITIONS`` positions to partition the segments into."""
    num_positions = segments.agg(F.sum("length")).first()[0] or 0
    # Segment numbers jump by powers of two, so use an odd modulus to distribute them evenly.
    return compute_num_buckets(segments, num_positions, BATCH_POSITIONS) | 1


def assign_batches(positions: np.ndarray, num_batches: int) -> np.ndarray:
    """Return the batch id of each position."""
    return (positions >> OFFSET_BITS) % num_batches


def group_by_batch(df: DataFrame, num_batches: int) -> GroupedData:
    """Group rows by the batch id of their ``position``."""
    return df.withColumn(
        "batch", shiftright("position", OFFSET_BITS) % num_batches
    ).groupBy("batch")


def merge_runs(
    positions: np.ndarray, ranks: np.ndarray, lengths: np.ndarray | None = None
) -> np.ndarray:
    """Merge sorted runs into the fewest equivalent runs. Each input run has length 1 if ``lengths`` is omitted."""
    offsets = (
        np.arange(len(positions) + 1)
        if lengths is None
        else lengths_to_offsets(lengths)
    )
    starts = np.flatnonzero(change_mask(positions - offsets[:-1], positions - ranks))
    return make_records(
        RUN_DTYPE,
        positions[starts],
        np.diff(offsets[starts], append=offsets[-1]),
        ranks[starts],
    )


def records_to_arrow(records: np.ndarray) -> pa.Table:
    """Convert a NumPy structured array to an Arrow table."""
    return pa.table(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )


def arrow_to_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Convert an Arrow table to a NumPy structured array."""
    return make_records(dtype, *(table[name].to_numpy() for name in dtype.names))
