"""Streaming sources and sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomsweep.kernels.arrays import distinct_per_batch
from roomsweep.session import STATE_STORE_SETTINGS
from roomsweep.sources.keyed_table import KeyedTable
from roomsweep.sources.tables import SCHEMAS


def read_feed(
    spark: SparkSession,
    table: str,
    input_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a raw table's Parquet files as they arrive in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Keep only the first occurrence of each row.

    Streaming deduplication shuffles all copies of a row to the task that holds its state, so each
    Arrow batch is deduplicated before the shuffle.
    """
    return stream.mapInArrow(distinct_per_batch, stream.schema.toNullable()).distinct()


def start_upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    trigger_interval: str | None,
    write_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of ``stream`` into ``table`` exactly once.

    ``trigger_interval`` is a duration such as ``1 minute``; if unset, the query processes available data and stops.
    ``write_batch`` overrides how a batch is stored, and must finish with an upsert under the batch ID.
    State is kept in RocksDB unless the session configures another state store.
    """
    write_batch, session_conf = (
        write_batch or table.upsert,
        stream.sparkSession.conf.getAll,
    )
    for name, value in STATE_STORE_SETTINGS.items():
        stream.sparkSession.conf.set(name, session_conf.get(name, value))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The table was ahead of the checkpoint when the query stopped. Run the batch anyway to update its state.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint").start()
