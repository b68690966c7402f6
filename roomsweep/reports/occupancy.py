"""Room and building occupancy reports based on confirmed bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    max_by,
    sequence,
    struct,
    weekday,
    when,
)

from roomsweep.dataset import Dataset
from roomsweep.functions.times import (
    HOUR_SECONDS,
    WEEKDAYS,
    add_seconds,
    parse_date,
    format_seconds_of_day,
)
from roomsweep.operators import cleaning
from roomsweep.operators.intervals import (
    ROOM_DATE_KEY,
    first_hour,
    last_hour,
    merge_overlapping_bookings,
    explode_hours,
    minutes_between,
)
from roomsweep.operators.listings import ROOM_KEY, distinct_rooms, filter_listed_rooms
from roomsweep.operators.skew import (
    group_by_source_partition,
    tiled_join,
    ensure_min_partitions,
)
from roomsweep.workspace import materialize

MAX_TERM_DAYS = 366

# Each booking explodes into several sessions, so the session sort uses this many times more partitions.
_SESSION_PARTITION_FACTOR = 4


def room_day_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking count, earliest start and latest end for each listed room and weekday."""
    data = Dataset(spark, data_dir)
    is_bounded = (
        isnotnull("start_date") & isnotnull("start_second") & isnotnull("end_second")
    )
    booking_stats_df = data.bookings.groupBy(*ROOM_KEY, "day").agg(
        count("*").alias("bookings"),
        count_if(is_bounded).alias("bounded_bookings"),
        format_seconds_of_day(F.min(when(is_bounded, col("start_second")))).alias(
            "first_start"
        ),
        format_seconds_of_day(F.max(when(is_bounded, col("end_second")))).alias(
            "last_end"
        ),
    )
    room_days_df = distinct_rooms(data.rooms).withColumn(
        "day", explode(lit(list(WEEKDAYS)))
    )
    return room_days_df.join(booking_stats_df, [*ROOM_KEY, "day"], "left").fillna(0)


def busy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's unbroken stretches of use: bookings that overlap or touch count as one."""
    data = Dataset(spark, data_dir)
    partitions = data.booking_partitions
    blocks_df = merge_overlapping_bookings(
        cleaning.deduplicate_valid_bookings(data.bookings, partitions=partitions),
        partitions,
    )
    return blocks_df.select(
        *ROOM_KEY,
        _timestamp_on_start_date(col("start_second")).alias("block_start"),
        _timestamp_on_start_date(col("end_second")).alias("block_end"),
        "bookings",
    )


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping bookings for the same listed room.

    Two bookings overlap if and only if one starts while the other is active. Joining each start to the
    bookings active in its hour bucket finds every pair exactly once and limits comparisons to that bucket.
    """
    data = Dataset(spark, data_dir)
    valid_bookings_df = cleaning.deduplicate_valid_bookings(
        data.bookings, partitions=data.booking_partitions
    )
    bookings_df = materialize(filter_listed_rooms(valid_bookings_df, data.rooms))
    booking_struct = struct("start_second", "booking_id", "end_second")
    active_df = explode_hours(bookings_df).select(
        *ROOM_DATE_KEY, "hour", booking_struct.alias("first")
    )
    starts_df = bookings_df.select(
        *ROOM_DATE_KEY, first_hour().alias("hour"), booking_struct.alias("second")
    )

    overlap_start = col("second.start_second")
    overlap_end = least("first.end_second", "second.end_second")
    id_cols = ("first.booking_id", "second.booking_id")
    return (
        tiled_join(active_df, starts_df, [*ROOM_DATE_KEY, "hour"])
        .filter((col("first") < col("second")) & (overlap_start < overlap_end))
        .select(
            *ROOM_KEY,
            least(*id_cols).alias("booking_a"),
            greatest(*id_cols).alias("booking_b"),
            _timestamp_on_start_date(overlap_start).alias("overlap_start"),
            minutes_between(overlap_start, overlap_end)
            .cast("int")
            .alias("overlap_minutes"),
        )
    )


def count_weekly_sessions(
    raw_df: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return one row per booking and room, with the number of weekly ``sessions`` through its last date.

    If the last date is unparseable, before the start date or over a year after it, only the first session counts.
    For ``partitions``, see ``deduplicate_valid_bookings``.
    """
    bookings_df = cleaning.clean_bookings(raw_df, "last_date_text")
    span_days = datediff(parse_date(col("last_date_text")), "start_date")
    valid_bookings_df = cleaning.deduplicate_valid_bookings(
        cleaning.with_columns_evaluated_once(bookings_df, days=span_days),
        "days",
        partitions=partitions,
    )
    repeat_count = when(col("days").between(0, MAX_TERM_DAYS), floor(col("days") / 7))
    return valid_bookings_df.withColumn(
        "sessions", 1 + coalesce(repeat_count, lit(0)).cast("int")
    ).drop("days")


def term_room_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listed room's sessions, days and minutes of use over the term, including weekly recurrences."""
    data = Dataset(spark, data_dir)
    partitions = data.booking_partitions
    series_df = count_weekly_sessions(
        ensure_min_partitions(data.raw("class_bookings")), partitions
    )
    series_df = series_df.withColumnRenamed("sessions", "weeks")
    # All sessions in a series share a weekday, so they are exploded after the repartition and never shuffled.
    room_weekday_key = [*ROOM_KEY, "weekday"]
    sessions_df = (
        group_by_source_partition(
            series_df, [*ROOM_DATE_KEY, "start_second", "weeks"], partitions
        )
        .agg(
            count("*").alias("sessions"),
            F.sum(minutes_between()).alias("booked_minutes"),
            F.max("end_second").alias("end_second"),
        )
        .withColumn("weekday", weekday("start_date"))
        .repartition(partitions * _SESSION_PARTITION_FACTOR, *room_weekday_key)
        .withColumn("week", explode(sequence(lit(0), col("weeks") - 1)))
        .withColumn("start_date", date_add("start_date", col("week") * 7))
    )

    # Count only the minutes after the latest end of any preceding row, so overlaps are not double-counted.
    room_date_window = Window.partitionBy(*room_weekday_key, "start_date").orderBy(
        "start_second"
    )
    prev_max_end = F.max("end_second").over(
        room_date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    incremental_minutes = greatest(
        lit(0), minutes_between(greatest("start_second", "reached"))
    )
    usage_df = (
        sessions_df.withColumn("reached", prev_max_end)
        .groupBy(*ROOM_KEY)
        .agg(
            F.sum("sessions").alias("sessions"),
            count_if(isnull("reached")).alias("days_used"),
            F.sum("booked_minutes").alias("booked_minutes"),
            F.sum(incremental_minutes).alias("busy_minutes"),
        )
    )
    return distinct_rooms(data.rooms).join(usage_df, ROOM_KEY, "left").fillna(0)


def building_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of room time in use for each building and clock hour that has a class."""
    data = Dataset(spark, data_dir)
    building_key = ["site_id", "building"]
    partitions = data.booking_partitions
    rooms_df = data.rooms.select(*building_key, "room").dropna().distinct()
    room_counts_df = rooms_df.groupBy(*building_key).agg(
        count("*").alias("listed_rooms")
    )

    hour_start = col("hour") * HOUR_SECONDS
    minutes_in_hour = minutes_between(
        greatest("start_second", hour_start),
        least("end_second", hour_start + HOUR_SECONDS),
    )
    # Blocks are disjoint, so a room is already counted for an hour only if its previous block ended in that hour.
    prev_last_hour = lag(last_hour()).over(
        Window.partitionBy(*ROOM_DATE_KEY).orderBy("start_second")
    )
    is_first_in_hour = ~col("hour").eqNullSafe(col("hour_before"))
    blocks_df = (
        merge_overlapping_bookings(
            cleaning.filter_valid_bookings(data.bookings), partitions, ROOM_KEY
        )
        .withColumn("hour_before", prev_last_hour)
        .join(
            rooms_df.join(room_counts_df, building_key).repartition(
                partitions, *ROOM_KEY
            ),
            ROOM_KEY,
        )
    )
    building_hour_key = [*building_key, "listed_rooms", "start_date", "hour"]
    return (
        explode_hours(blocks_df)
        .select(
            *building_hour_key,
            is_first_in_hour.alias("is_new"),
            minutes_in_hour.alias("minutes"),
        )
        .repartition(partitions, *building_hour_key)
        .groupBy(*building_hour_key)
        .agg(
            count_if("is_new").alias("busy_rooms"),
            F.sum("minutes").alias("busy_minutes"),
        )
        .select(
            *building_key,
            _timestamp_on_start_date(hour_start).alias("hour_start"),
            "busy_rooms",
            "busy_minutes",
            "listed_rooms",
            (col("busy_minutes") / (60 * col("listed_rooms"))).alias("occupancy"),
        )
    )


def peak_busy_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of listed rooms in concurrent use per site and date, and when it first occurs."""
    data = Dataset(spark, data_dir)
    partitions = data.booking_partitions
    blocks_df = merge_overlapping_bookings(
        cleaning.filter_valid_bookings(data.bookings), partitions, ROOM_KEY
    )
    is_first_block = col("start_second") == F.min("start_second").over(
        Window.partitionBy(*ROOM_DATE_KEY)
    )
    blocks_df = filter_listed_rooms(
        blocks_df.withColumn("opens_day", is_first_block), data.rooms, partitions
    )

    def build_event(second: str, delta: int, is_first: Column) -> Column:
        return struct(
            col(second).alias("second"),
            lit(delta).alias("change"),
            is_first.alias("is_first"),
        )

    events = array(
        build_event("start_second", 1, col("opens_day")),
        build_event("end_second", -1, lit(False)),
    )
    # Pre-aggregating events by time of day leaves at most 1,440 rows per site and date for the running sum.
    site_date_key = ["site_id", "start_date"]
    rooms_in_use = F.sum("change").over(
        Window.partitionBy(*site_date_key).orderBy("second")
    )
    peak_second = max_by("second", struct("in_use", -col("second")))
    return (
        blocks_df.select(*site_date_key, inline(events))
        .groupBy(*site_date_key, "second")
        .agg(F.sum("change").alias("change"), count_if("is_first").alias("new_rooms"))
        .repartition(partitions, *site_date_key)
        .withColumn("in_use", rooms_in_use)
        .groupBy(*site_date_key)
        .agg(
            F.max("in_use").alias("peak_rooms"),
            _timestamp_on_start_date(peak_second).alias("peak_at"),
            F.sum("new_rooms").alias("rooms_used"),
        )
        .withColumnRenamed("start_date", "busy_date")
    )


def _timestamp_on_start_date(second: Column) -> Column:
    return add_seconds(col("start_date"), second)
