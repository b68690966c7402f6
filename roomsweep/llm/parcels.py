"""Batch many small records into a few rows for shuffling.

Per-row shuffle overhead is far larger than a count or position record of about a dozen bytes. Each task therefore
serialises its records for a destination into one compressed binary value (a *parcel*), and Spark groups the parcels.

The number of destinations grows with the corpus, but a task's buffer size is fixed. ``ShuffleRouter`` therefore
caps each task's fan-out and forwards records to their destinations through intermediate shuffle stages (*relays*).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from roomsweep.llm.arrays import change_mask

FAN_OUT_SETTING = "spark.roomsweep.parcelFanOut"
DEFAULT_FAN_OUT = 1024

PARCEL_SCHEMA = "address bigint, parcel binary, sender bigint"


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records of ``dtype`` to integer destinations, with one shuffle hop per entry in ``spans``.

    In each hop, an address covers ``span`` consecutive destinations and its parcels are spread over ``span`` relays.
    Each relay thus receives about as much data as one destination, and repartitions it by the next smaller span.
    """

    dtype: np.dtype
    spans: tuple[int, ...]

    @classmethod
    def to(
        cls, spark: SparkSession, num_destinations: int, dtype: np.dtype
    ) -> ShuffleRouter:
        """Create a router with the fewest hops the session's fan-out allows. The setting does not affect results."""
        fan_out = max(2, int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT))))
        num_hops = next(hops for hops in count(1) if fan_out**hops >= num_destinations)
        base = min(fan_out, math.ceil(num_destinations ** (1 / num_hops)))
        return cls(
            np.dtype(dtype), tuple(base**power for power in reversed(range(num_hops)))
        )

    def send(
        self, destinations: np.ndarray, records: np.ndarray, sender_id: int
    ) -> pa.Table:
        """Build the first hop's parcels. ``sender_id`` selects their relays, so it must be stable across task retries."""
        return self._parcels(
            destinations.astype(np.int64, copy=False), records, self.spans[0], sender_id
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Run the relay hops until each ``address`` is a final destination. Negative addresses are passed through."""
        for span, next_span in pairwise(self.spans):
            parcels = self._relayed(parcels, span, next_span)
        return parcels

    def _relayed(self, parcels: DataFrame, span: int, next_span: int) -> DataFrame:
        def forward_records(table: pa.Table) -> pa.Table:
            relay_id = table["sender"][0].as_py()
            if relay_id < 0:
                return table
            tagged_records = unpack_records(table["parcel"], self._labelled)
            destinations = (
                tagged_records["offset"].astype(np.int64) + relay_id // span * span
            )
            return self._parcels(
                destinations, tagged_records["record"], next_span, relay_id
            )

        relay_key = col("address") * span + pmod(xxhash64("sender"), span)
        return (
            parcels.withColumn("sender", relay_key)
            .groupBy("sender")
            .applyInArrow(forward_records, PARCEL_SCHEMA)
        )

    def _parcels(
        self, destinations: np.ndarray, records: np.ndarray, span: int, sender_id: int
    ) -> pa.Table:
        if span > 1:
            destinations, records = destinations // span, make_records(
                self._labelled, destinations % span, records
            )
        return build_parcel_table(destinations, records, sender_id)

    @property
    def _labelled(self) -> np.dtype:
        return np.dtype(
            [("offset", np.min_scalar_type(self.spans[0])), ("record", self.dtype)]
        )


def build_parcel_table(
    addresses: np.ndarray, records: np.ndarray, sender_id: int
) -> pa.Table:
    """Build a ``PARCEL_SCHEMA`` table that routes each record directly to its address."""
    addresses, parcels = pack_records(addresses, records)
    return pa.table(
        {
            "address": addresses,
            "parcel": parcels,
            "sender": np.full(len(addresses), sender_id),
        }
    )


def pack_records(
    destinations: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct ``destinations`` and one compressed parcel for each, preserving record order."""
    order = np.argsort(destinations, kind="stable")
    destinations, records = destinations[order], records.take(order)
    starts = np.flatnonzero(change_mask(destinations))
    bounds = [*starts.tolist(), len(records)]
    compress = zstandard.ZstdCompressor(level=1).compress
    parcels = [
        compress(records[start:end].tobytes()) for start, end in zip(bounds, bounds[1:])
    ]
    return destinations[starts].astype(np.int64), pa.array(parcels, pa.binary())


def unpack_records(parcels: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decompress ``parcels`` into a single array of records."""
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, parcels.to_pylist())),
        dtype,
    )


def make_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field. Any column except the first may be a scalar."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records
