"""Room availability: detecting conflicts between class bookings and shifts.

A booking blocks a shift if it falls on the shift's weekday, starts before the shift ends and ends
after the shift starts. Adjacent intervals and null bounds never block, and bounds are not validated.

All checks use a *timeline* of integer seconds, in which each weekday has its own disjoint range. Two
integer comparisons then test both the weekday and the overlap, in either conflict mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from roomsweep.config import ConflictMode
from roomsweep.functions import times
from roomsweep.operators.cleaning import (
    filter_bounded_bookings,
    with_columns_evaluated_once,
)
from roomsweep.operators.listings import distinct_rooms
from roomsweep.operators.skew import (
    asc_nulls_last,
    lookup_join,
    repartition_by_keys,
    tiled_join,
)
from roomsweep.workspace import materialize

# Exceeds the number of days in the years 1 to 9999, so the ranges of two weekdays never overlap.
_DAYS_PER_WEEKDAY = 4_000_000
MAX_TIMELINE_POSITION = 2**62


def to_shift_spans(shifts: DataFrame, mode: ConflictMode) -> DataFrame:
    """Add each shift's timeline positions as ``work_from`` and ``work_to``."""
    to_seconds = (
        times.second_of_day if mode == ConflictMode.WEEKLY else times.epoch_seconds
    )
    origin = _weekday_day_offset() * times.DAY_SECONDS
    start, end = (origin + to_seconds(col(bound)) for bound in ("start_ts", "end_ts"))
    return shifts.withColumns({"work_from": start, "work_to": end})


def to_booking_spans(
    bookings: DataFrame, mode: ConflictMode, *extra_cols: str
) -> DataFrame:
    """Convert bookings that can block a shift to single-day spans with ``busy_from``, ``busy_to`` and ``day_slot``."""
    epoch_day = lit(0) if mode == ConflictMode.WEEKLY else unix_date("start_date")
    source_cols = [name for name in extra_cols if name != "start_date"]
    bounded = filter_bounded_bookings(bookings, "day", *source_cols).filter(
        col("day").isNotNull()
    )
    with_timeline_day = with_columns_evaluated_once(
        bounded, timeline_day=_weekday_day_offset() + epoch_day
    )
    midnight = col("timeline_day") * times.DAY_SECONDS
    return with_timeline_day.select(
        "site_id",
        "room",
        times.day_slot(midnight).alias("day_slot"),
        (midnight + col("start_second")).alias("busy_from"),
        (midnight + col("end_second")).alias("busy_to"),
        *extra_cols,
    )


def explode_day_slots(spans: DataFrame) -> DataFrame:
    """Explode each shift span into one row per ``day_slot`` it covers, so an equi-join finds all possible overlaps."""
    return spans.withColumn(
        "day_slot", explode(times.day_buckets(col("work_from"), col("work_to")))
    )


def overlaps() -> Column:
    """Check whether the row's shift span overlaps its booking span."""
    return _overlaps_shift(col("busy_from"), col("busy_to"))


def is_free() -> Column:
    """Check that the row's shift span overlaps none of the spans in its ``busy`` array."""
    return ~exists(
        "busy", lambda span: _overlaps_shift(span["busy_from"], span["busy_to"])
    )


def always_busy() -> Column:
    """Return a ``busy`` array that overlaps every shift span."""
    return array(
        struct(
            lit(-MAX_TIMELINE_POSITION).alias("busy_from"),
            lit(MAX_TIMELINE_POSITION).alias("busy_to"),
        )
    )


def overlap_join(
    work: DataFrame, busy_spans: DataFrame, keys: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Join each shift span on ``keys`` to the rooms that are blocked during it, with one row per pair.

    ``busy_spans`` must come from ``keep_longest_spans``. Only a room's first span that ends after the shift
    starts can match, so the pairs, which may far outnumber the inputs, need no shuffle to deduplicate them.
    """
    room_window = Window.partitionBy(*keys, "room").orderBy("busy_from")
    prev_max_end = F.max("busy_to").over(
        room_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = materialize(
        busy_spans.withColumn(
            "reached", coalesce(prev_max_end, lit(-MAX_TIMELINE_POSITION))
        )
    )
    pairs = tiled_join(spans, explode_day_slots(work), [*keys, "day_slot"])
    return pairs.filter(overlaps() & (col("reached") <= col("work_from")))


def keep_longest_spans(busy_spans: DataFrame, *keys: str) -> DataFrame:
    """Keep the longest booking span per room and start time, since it blocks every shift the shorter ones do.

    Bookings start on the minute, so at most 1,440 spans remain per room and day, regardless of input size.
    """
    return busy_spans.groupBy("site_id", *keys, "room", "day_slot", "busy_from").agg(
        F.max("busy_to").alias("busy_to")
    )


def get_spans_near_shifts(
    bookings: DataFrame, work: DataFrame, mode: ConflictMode, *keys: str
) -> DataFrame:
    """Return the longest booking spans that overlap the overall time range of ``work`` per site and day slot.

    This prunes the timetable to the few rows that a plan depends on. ``bookings`` may also be the output of
    ``get_editable_spans`` for the same shifts and mode, which is already pruned.
    """
    if "busy_from" in bookings.columns:
        # These rows compress so well that partitions sized by bytes would hold several times as many rows.
        return keep_longest_spans(
            repartition_by_keys(bookings, ["site_id", "room", "day_slot", "busy_from"]),
            *keys,
        )
    shift_bounds = _get_shift_bounds(explode_day_slots(work), "site_id", "day_slot")
    joined = lookup_join(
        to_booking_spans(bookings, mode, *keys), shift_bounds, ["site_id", "day_slot"]
    )
    return keep_longest_spans(joined.filter(overlaps()), *keys)


def get_editable_spans(
    bookings: DataFrame, shifts: DataFrame, mode: ConflictMode, *extra_cols: str
) -> DataFrame:
    """Return all booking spans that overlap their site's shift hours, each with its ``booking_id``.

    Spans are not collapsed into longer ones, so individual bookings can still be removed. ``shifts`` is read twice.
    """
    shift_bounds = _get_shift_bounds(
        explode_day_slots(to_shift_spans(shifts, mode)), "site_id", "day_slot"
    )
    spans = to_booking_spans(bookings, mode, "booking_id", *extra_cols)
    # The bounds across all sites have at most 364 rows; broadcast them to filter out other days before the shuffle.
    prefiltered = (
        spans.join(broadcast(_get_shift_bounds(shift_bounds, "day_slot")), "day_slot")
        .filter(overlaps())
        .select(*spans.columns)
    )
    return (
        lookup_join(prefiltered, shift_bounds, ["site_id", "day_slot"])
        .filter(overlaps())
        .select(*spans.columns)
    )


def with_busy_spans(
    rooms: DataFrame,
    bookings: DataFrame,
    work: DataFrame,
    mode: ConflictMode,
    *keys: str,
) -> DataFrame:
    """Add ``busy``, an array of the room's booking spans that could overlap a shift span in ``work``.

    Each span includes the booking columns named in ``keys``. Spans that differ in these are never collapsed.
    """
    # The spans arrive partitioned by day, so map-side aggregation would only build lists of one or two spans.
    busy_by_room = (
        get_spans_near_shifts(bookings, work, mode, *keys)
        .repartition("site_id", "room")
        .groupBy("site_id", "room")
        .agg(collect_list(struct("busy_from", "busy_to", *keys)).alias("busy"))
    )
    joined = rooms.join(busy_by_room, ["site_id", "room"], "left")
    return joined.withColumn("busy", coalesce("busy", array()))


def shift_conflicts(
    shifts: DataFrame, bookings: DataFrame, mode: ConflictMode = ConflictMode.ABSOLUTE
) -> DataFrame:
    """Return each ``site_id``, ``shift_seq`` and ``room`` for which a booking of the room blocks the shift."""
    work = to_shift_spans(shifts, mode).select(
        "site_id", "shift_seq", "work_from", "work_to"
    )
    pairs = overlap_join(work, get_spans_near_shifts(bookings, work, mode))
    return pairs.select("site_id", "shift_seq", "room")


def find_conflicts_in_both_modes(
    shifts: DataFrame, rooms: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Find shift conflicts for the listed ``rooms`` in one pass, flagged ``blocked_absolute`` and ``blocked_weekly``.

    An absolute conflict implies a weekly one unless the shift crosses midnight, so only such shifts are joined
    in both modes. Each span carries the other mode's spans for its room and weekday. These are checked once per
    matched pair, which avoids shuffling the pairs.
    """
    is_weekly = col("weekly")
    room_day_window = Window.partitionBy("site_id", "room", "weekday")

    def strip_date_if_weekly(col_name: str) -> Column:
        return col(col_name) - when(
            is_weekly, unix_date("start_date").cast("long") * times.DAY_SECONDS
        ).otherwise(0)

    def collect_spans(condition: Column) -> Column:
        return collect_list(when(condition, struct("busy_from", "busy_to"))).over(
            room_day_window
        )

    bounds = struct("work_from", "work_to")
    absolute_shifts = to_shift_spans(shifts, ConflictMode.ABSOLUTE).withColumn(
        "dated", bounds
    )
    own_bounds, other_bounds = (
        when(condition, bounds).otherwise(col("dated"))
        for condition in (is_weekly, ~is_weekly)
    )
    work = materialize(
        to_shift_spans(absolute_shifts, ConflictMode.WEEKLY)
        .withColumn("weekly", explode(lit([False, True])))
        .withColumn(
            "joined",
            is_weekly | (_day_slot("dated.work_from") != _day_slot("dated.work_to")),
        )
        .withColumns({"own": own_bounds, "other": other_bounds})
        .select("site_id", "weekly", "joined", "shift_seq", "own.*", "other")
    )
    day_key = ["site_id", "weekly", "day_slot"]
    shift_days = (
        explode_day_slots(work).groupBy(*day_key).agg(bool_or("joined").alias("needed"))
    )
    spans = (
        to_booking_spans(bookings, ConflictMode.ABSOLUTE, "start_date")
        .withColumn("weekday", _day_slot("busy_from") - unix_date("start_date"))
        .withColumn("weekly", explode(lit([False, True])))
        .withColumns(
            {bound: strip_date_if_weekly(bound) for bound in ("busy_from", "busy_to")}
        )
        .withColumn("day_slot", times.day_slot(col("busy_from")))
    )
    busy_spans = (
        keep_longest_spans(
            lookup_join(spans, shift_days, day_key), "weekly", "weekday", "needed"
        )
        .repartition("site_id", "room")
        .join(distinct_rooms(rooms), ["site_id", "room"], "semi")
        .withColumn(
            "busy",
            when(is_weekly, collect_spans(~is_weekly)).otherwise(
                collect_spans(is_weekly)
            ),
        )
        .filter("needed")
    )
    flags = (~is_weekly | ~is_free()).alias("blocked_absolute"), is_weekly.alias(
        "blocked_weekly"
    )
    conflict_key = ["site_id", "shift_seq", "room"]
    pairs = overlap_join(
        work.filter("joined"), busy_spans, ["site_id", "weekly"]
    ).select(*conflict_key, "weekly", "busy", "other.*")
    return pairs.filter(is_weekly | is_free()).select(*conflict_key, *flags)


def join_blocking_bookings(
    candidates: DataFrame, bookings: DataFrame, mode: ConflictMode, *extra_cols: str
) -> DataFrame:
    """Join each candidate (a shift-room pair) to every booking that blocks it.

    The booking columns named in ``extra_cols`` are added to the output.
    """
    work = explode_day_slots(to_shift_spans(candidates, mode))
    pairs = to_booking_spans(bookings, mode, *extra_cols).join(
        work, ["site_id", "room", "day_slot"]
    )
    return pairs.filter(overlaps()).select(*candidates.columns, *extra_cols)


def free_rooms(
    candidates: DataFrame,
    bookings: DataFrame,
    mode: ConflictMode = ConflictMode.ABSOLUTE,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Return the candidates (shift-room pairs) that no booking blocks.

    Pass the ``shifts`` that the candidates were derived from to avoid computing the candidates twice.
    """
    candidate_spans = to_shift_spans(candidates, mode)
    shift_spans = candidate_spans if shifts is None else to_shift_spans(shifts, mode)
    with_busy = with_busy_spans(candidate_spans, bookings, shift_spans, mode)
    return with_busy.filter(is_free()).select(*candidates.columns)


def room_occupancy(bookings: DataFrame) -> DataFrame:
    """Return one row per site, room and weekday, with its ``intervals`` sorted by start and end, nulls last.

    Identical intervals are deduplicated, keeping their count as ``copies`` and the position of the first as
    ``first_no``. Row size therefore depends on the calendar, and not on how often a placeholder such as
    ``Online`` is booked.
    """
    key = ["site_id", "room", "day"]
    bounds = ["start_ts", "end_ts"]
    running_count = F.sum("copies").over(
        Window.partitionBy(*key).orderBy(*asc_nulls_last(*bounds))
    )
    intervals = sort_array(collect_list(struct("first_no", *bounds, "copies")))
    return (
        bookings.dropna(subset=["room", "day"])
        .groupBy(*key, *bounds)
        .agg(count("*").alias("copies"))
        .withColumn("first_no", running_count - col("copies") + 1)
        .groupBy(*key)
        .agg(intervals.alias("intervals"), F.sum("copies").alias("interval_count"))
    )


def with_room_day_bookings(candidates: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Add the ``intervals`` for each row's room and weekday, or an empty array if there are no bookings."""
    joined = candidates.join(
        occupancy.drop("interval_count"), ["site_id", "room", "day"], "left"
    )
    return joined.withColumn("intervals", coalesce("intervals", array()))


def _get_shift_bounds(work: DataFrame, *keys: str) -> DataFrame:
    return work.groupBy(*keys).agg(
        F.min("work_from").alias("work_from"), F.max("work_to").alias("work_to")
    )


def _overlaps_shift(busy_from: Column, busy_to: Column) -> Column:
    return (busy_from < col("work_to")) & (busy_to > col("work_from"))


def _weekday_day_offset() -> Column:
    return times.weekday_number(col("day")).cast("long") * _DAYS_PER_WEEKDAY


def _day_slot(col_name: str) -> Column:
    return floor(col(col_name) / times.DAY_SECONDS)
