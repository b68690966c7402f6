"""Room availability reports: booking conflicts, gaps between classes and the best hours for a shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    getbit,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.functions.times import (
    HOUR_SECONDS,
    WEEKDAYS,
    add_seconds,
    weekday_number,
)
from roomsweep.operators import availability, cleaning, gaps, selection
from roomsweep.operators.allocation import working_shifts
from roomsweep.operators.intervals import (
    ROOM_DATE_KEY,
    merge_overlapping_bookings,
    explode_hours,
    minutes_between,
)
from roomsweep.operators.listings import (
    ROOM_KEY,
    distinct_rooms,
    is_urgent,
    get_room_priorities,
)
from roomsweep.operators.skew import lookup_join, tiled_join
from roomsweep.workspace import materialize

WORKING_HOURS = range(8, 18)


def shift_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed rooms blocked by a class during each shift, in both absolute and weekly conflict modes."""
    data = Dataset(spark, data_dir)
    return availability.find_conflicts_in_both_modes(
        cleaning.filter_usable_shifts(data.shifts), data.rooms, data.bookings
    )


def shift_access(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the site's urgent rooms that are free during each shift, to identify poorly timed shifts."""
    data = Dataset(spark, data_dir)
    mode = config.conflict_mode
    shift_spans = materialize(
        availability.to_shift_spans(working_shifts(data.shifts, config), mode)
    )
    urgent_rooms = distinct_rooms(data.rooms.filter(is_urgent(config.urgent_priority)))
    free_counts = gaps.count_free_rooms(
        shift_spans,
        availability.with_busy_spans(urgent_rooms, data.bookings, shift_spans, mode),
    )
    site_totals = urgent_rooms.groupBy("site_id").agg(count("*").alias("urgent_rooms"))
    return (
        lookup_join(free_counts, site_totals, ["site_id"], "left")
        .fillna({"urgent_rooms": 0})
        .select(
            *data.shifts.columns,
            "urgent_rooms",
            col("free_rooms").alias("free_urgent_rooms"),
        )
    )


def free_rooms(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return, for each shift, the rooms in its site's most urgent zone that are free for the whole shift."""
    data = Dataset(spark, data_dir)
    mode = config.conflict_mode
    top_zones = selection.best_zone(
        selection.compute_zone_scores(data.rooms, config.urgent_priority)
    )
    rooms = (
        selection.get_zone_candidates(data.rooms, top_zones)
        .groupBy(*ROOM_KEY, "zone")
        .agg(F.min("priority").alias("priority"))
    )
    shift_spans = availability.to_shift_spans(
        cleaning.filter_usable_shifts(data.shifts), mode
    )
    shift_spans = materialize(
        shift_spans.select("site_id", "shift_seq", "work_from", "work_to")
    )
    free_pairs = gaps.find_free_pairs(
        shift_spans,
        availability.with_busy_spans(rooms, data.bookings, shift_spans, mode),
    )
    return free_pairs.select("site_id", "shift_seq", "room", "zone", "priority")


def room_free_shifts(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return, for each room, the number of shifts during which it is free and the first such shift."""
    data = Dataset(spark, data_dir)
    mode = config.conflict_mode
    shift_spans = materialize(
        availability.to_shift_spans(working_shifts(data.shifts, config), mode)
    )
    rooms = availability.with_busy_spans(
        get_room_priorities(data.rooms), data.bookings, shift_spans, mode
    )
    site_totals = shift_spans.groupBy("site_id").agg(count("*").alias("site_shifts"))
    return (
        lookup_join(
            gaps.count_free_shifts(shift_spans, rooms), site_totals, ["site_id"], "left"
        )
        .fillna({"site_shifts": 0})
        .select(*ROOM_KEY, "priority", "site_shifts", "free_shifts", "first_free_shift")
    )


def free_windows(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the gaps within working hours that are long enough for a check, per room and shift date."""
    data = Dataset(spark, data_dir)
    open_second = WORKING_HOURS.start * HOUR_SECONDS
    close_second = WORKING_HOURS.stop * HOUR_SECONDS
    site_date_key = ["site_id", "start_date"]
    shift_dates = data.shifts.select(
        "site_id", col("start_ts").cast("date").alias("start_date")
    )
    shift_dates = materialize(shift_dates.distinct())

    in_working_hours = (col("start_second") < close_second) & (
        col("end_second") > open_second
    )
    bookings = (
        cleaning.filter_valid_bookings(data.bookings)
        .filter(in_working_hours)
        .join(shift_dates, site_date_key, "semi")
    )
    # Merged intervals are disjoint, so their sorted starts and ends pair up, and there are at most 720 per day.
    busy_bounds = (
        merge_overlapping_bookings(bookings, data.booking_partitions)
        .groupBy(*ROOM_DATE_KEY)
        .agg(
            sort_array(collect_list("start_second")).alias("starts"),
            sort_array(collect_list("end_second")).alias("ends"),
        )
    )
    windows = arrays_zip(
        array_prepend(coalesce("ends", array()), open_second).alias("start_second"),
        array_append(coalesce("starts", array()), close_second).alias("end_second"),
    )
    return (
        tiled_join(distinct_rooms(data.rooms), shift_dates, ["site_id"])
        .join(busy_bounds, ROOM_DATE_KEY, "left")
        .select(*ROOM_DATE_KEY, inline(windows))
        .filter(minutes_between() >= config.check_minutes)
        .select(
            *ROOM_KEY,
            add_seconds(col("start_date"), col("start_second")).alias("window_start"),
            add_seconds(col("start_date"), col("end_second")).alias("window_end"),
            minutes_between().cast("int").alias("free_minutes"),
        )
    )


def best_shift_slots(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each zone's ``top`` one-hour slots of the week for a new shift, ranked by free urgent rooms."""
    data = Dataset(spark, data_dir)
    zone_key = selection.ZONE_KEY
    hours_per_day = len(WORKING_HOURS)
    slots = range(len(WEEKDAYS) * hours_per_day)

    # Encode the 50 working hours of the week as one bitmask per room.
    slot_index = (
        weekday_number(col("day")) * hours_per_day + col("hour") - WORKING_HOURS.start
    )
    slot_bit = call_function("shiftleft", lit(1).cast("long"), slot_index.cast("int"))
    busy_masks = (
        explode_hours(cleaning.filter_bounded_bookings(data.bookings, "day"))
        .filter(col("hour").between(WORKING_HOURS[0], WORKING_HOURS[-1]))
        .groupBy(*ROOM_KEY)
        .agg(bit_or(slot_bit).alias("busy_slots"))
    )
    free_counts = array(*(F.sum(1 - getbit("busy_slots", lit(slot))) for slot in slots))
    slot_rank = row_number().over(
        Window.partitionBy(*zone_key).orderBy(desc("free_urgent_rooms"), "slot")
    )
    return (
        data.rooms.filter(is_urgent())
        .select(*zone_key, "room")
        .distinct()
        .join(busy_masks, ROOM_KEY, "left")
        .fillna({"busy_slots": 0})
        .groupBy(*zone_key)
        .agg(count("*").alias("urgent_rooms"), free_counts.alias("free"))
        .select(
            *zone_key,
            "urgent_rooms",
            posexplode("free").alias("slot", "free_urgent_rooms"),
        )
        .withColumn("slot_rank", slot_rank)
        .filter(col("slot_rank") <= top)
        .select(
            *zone_key,
            "slot_rank",
            get(lit(list(WEEKDAYS)), (col("slot") / hours_per_day).cast("int")).alias(
                "day"
            ),
            (col("slot") % hours_per_day + WORKING_HOURS.start).alias("start_hour"),
            "free_urgent_rooms",
            "urgent_rooms",
        )
    )
