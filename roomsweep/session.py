"""SparkSession configuration and helpers for roomsweep jobs.

Results do not depend on any of these settings, so the library also works with an externally
created session.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Streaming queries retain state for every row indefinitely, so store it on disk in RocksDB instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **STATE_STORE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share their cleaning steps, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("roomsweep").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool so their small Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def broadcast_value(spark: SparkSession, value: Result) -> Broadcast[Result]:
    """Broadcast an already size-checked object with its class definitions, so executors need not have them."""
    return spark.sparkContext.broadcast(PickleByValue(value))


class PickleByValue:
    """Pickle wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Arrays are passed as out-of-band buffers to avoid copying them.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        buffers: list[pickle.PickleBuffer] = []
        payload = cloudpickle.dumps(
            self._value, pickle.HIGHEST_PROTOCOL, buffers.append
        )
        return partial(pickle.loads, buffers=buffers), (payload,)
