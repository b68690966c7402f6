"""Jobs that write the cleaned exports as tables.

Each job overwrites one table in ``output_dir`` and returns its stored rows. If ``output_dir`` is not set,
the table is written to the shared scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, least, lit, sequence

from roomsweep.dataset import Dataset
from roomsweep.operators import availability, cleaning
from roomsweep.operators.skew import get_group_limit, repartition_by_keys
from roomsweep.sources.tables import overwrite_table


def clean_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``bookings`` table: confirmed bookings, one row per booked room."""
    bookings = Dataset(spark, data_dir).bookings.select(*cleaning.BOOKING_COLUMNS)
    return overwrite_table(bookings, output_dir, "bookings")


def clean_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the ``shifts`` table: parseable shifts, using ``run_date`` for times that have no date."""
    dataset = Dataset(spark, data_dir)
    shifts = cleaning.clean_shifts(
        dataset.raw("worker_shifts"), run_date or dataset.run_date
    )
    return overwrite_table(shifts, output_dir, "shifts")


def clean_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``rooms`` table: listings with building, zone and priority."""
    return overwrite_table(Dataset(spark, data_dir).rooms, output_dir, "rooms")


def clean_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``positions`` table: one valid position per building."""
    return overwrite_table(Dataset(spark, data_dir).positions, output_dir, "positions")


def room_occupancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``occupancy`` table of booked intervals per room and weekday, and return it flattened."""
    occupancy = availability.room_occupancy(Dataset(spark, data_dir).bookings)
    return flatten_occupancy(overwrite_table(occupancy, output_dir, "occupancy"))


def flatten_occupancy(occupancy: DataFrame) -> DataFrame:
    """Explode to one row per booked interval, including duplicates, numbered by ``interval_no``."""
    key = ["site_id", "room", "day"]
    chunk_size = get_group_limit(occupancy.sparkSession)
    last_no = col("first_no") + col("copies") - 1
    # Explode duplicates in chunks so that a heavily repeated interval is spread across tasks.
    chunks = occupancy.select(*key, "interval_count", inline("intervals")).withColumn(
        "run_no", explode(sequence("first_no", last_no, lit(chunk_size)))
    )
    interval_numbers = sequence(
        "run_no", least(last_no, col("run_no") + chunk_size - 1)
    )
    return repartition_by_keys(chunks, [*key, "run_no"]).select(
        *key,
        explode(interval_numbers).alias("interval_no"),
        "start_ts",
        "end_ts",
        "interval_count",
    )
