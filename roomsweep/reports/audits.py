"""Data quality checks for inconsistencies in the exports that row-level validation misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    weekday,
    when,
)

from roomsweep.config import ConflictMode
from roomsweep.dataset import Dataset
from roomsweep.functions.times import day_slot, weekday_number
from roomsweep.operators.availability import explode_day_slots, to_shift_spans
from roomsweep.operators.cleaning import (
    filter_confirmed_bookings,
    filter_usable_shifts,
    with_booking_times,
)
from roomsweep.operators.listings import ROOM_KEY, distinct_rooms, is_urgent
from roomsweep.operators.near_names import find_closest_names
from roomsweep.operators.skew import lookup_join, tiled_join
from roomsweep.workspace import materialize


def unlisted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked locations that are missing from the room list, so their bookings block no room."""
    data = Dataset(spark, data_dir)
    return (
        lookup_join(
            data.bookings.filter(col("room") != ""),
            distinct_rooms(data.rooms),
            ROOM_KEY,
            "anti",
        )
        .groupBy(*ROOM_KEY)
        .agg(
            count_distinct("booking_id").alias("bookings"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
    )


def location_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unlisted location to a listed room within an edit distance of one."""
    data = Dataset(spark, data_dir)
    listed_rooms = distinct_rooms(data.rooms).filter(col("room") != "")
    booked_rooms = distinct_rooms(data.bookings).filter(col("room") != "")
    return find_closest_names(
        booked_rooms.join(listed_rooms, ROOM_KEY, "anti"), listed_rooms
    )


def conflicting_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rooms with duplicate listings, which inflate zone scores, and flag those whose listings differ."""

    def count_distinct_with_nulls(col_name: str) -> Column:
        return count_distinct(struct(col_name))

    variants = (
        Dataset(spark, data_dir)
        .rooms.groupBy(*ROOM_KEY, "zone", "priority", "room_type")
        .agg(count("*").alias("copies"), F.min("room_seq").alias("room_seq"))
    )
    return (
        variants.groupBy(*ROOM_KEY)
        .agg(
            F.sum("copies").alias("listings"),
            F.sum(when(is_urgent(), col("copies")).otherwise(0)).alias(
                "urgent_listings"
            ),
            F.min("room_seq").alias("first_room_seq"),
            count_distinct_with_nulls("zone").alias("zones"),
            count_distinct_with_nulls("priority").alias("priorities"),
            count_distinct_with_nulls("room_type").alias("room_types"),
        )
        .filter(col("listings") > 1)
        .withColumn("conflicting", greatest("zones", "priorities", "room_types") > 1)
    )


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping shifts for the same worker, whose time a plan would allocate twice."""
    shifts = filter_usable_shifts(Dataset(spark, data_dir).shifts).dropna(
        subset="person"
    )
    spans = materialize(to_shift_spans(shifts, ConflictMode.ABSOLUTE))
    worker_day_key = ["site_id", "person", "day"]
    shift_struct = struct("work_from", "shift_seq", "work_to")
    # Join on the start date of the later shift so that each pair is emitted only once.
    active_shifts = explode_day_slots(spans).select(
        *worker_day_key, "day_slot", shift_struct.alias("first")
    )
    starting_shifts = spans.select(
        *worker_day_key,
        day_slot(col("work_from")).alias("day_slot"),
        shift_struct.alias("second"),
    )

    first, second = col("first"), col("second")
    overlap_seconds = least(first["work_to"], second["work_to"]) - second["work_from"]
    has_same_times = (first["work_from"] == second["work_from"]) & (
        first["work_to"] == second["work_to"]
    )
    return (
        tiled_join(active_shifts, starting_shifts, [*worker_day_key, "day_slot"])
        .filter((first < second) & (overlap_seconds > 0))
        .select(
            *worker_day_key,
            least(first["shift_seq"], second["shift_seq"]).alias("shift_a"),
            greatest(first["shift_seq"], second["shift_seq"]).alias("shift_b"),
            (overlap_seconds / 60).alias("overlap_minutes"),
            has_same_times.alias("same_times"),
        )
    )


def weekday_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings and shifts whose weekday does not match their date, so their conflicts go undetected.

    A shift whose times have no date defaults to the run date, and is reported if its weekday differs from that date's.
    """
    data = Dataset(spark, data_dir)
    bookings = with_booking_times(filter_confirmed_bookings(data.raw("class_bookings")))
    records = bookings.select(
        lit("class_bookings"), "booking_id", "site_id", "day", "start_date"
    ).union(
        data.shifts.select(
            lit("worker_shifts"),
            "shift_seq",
            "site_id",
            "day",
            col("start_ts").cast("date"),
        )
    )
    records = records.toDF("export_name", "row_id", "site_id", "day", "start_date")
    return records.filter(
        weekday_number(col("day")) != weekday("start_date")
    ).distinct()
