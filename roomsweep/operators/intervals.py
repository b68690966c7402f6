"""Merge a room's bookings into continuous occupancy intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lag,
    lead,
    sequence,
)

from roomsweep.functions.times import HOUR_SECONDS
from roomsweep.operators.skew import group_by_source_partition, estimate_num_partitions

ROOM_DATE_KEY = ["site_id", "room", "start_date"]


def merge_overlapping_bookings(
    bookings: DataFrame,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = ROOM_DATE_KEY,
) -> DataFrame:
    """Merge each room's overlapping or adjacent bookings into intervals, and count the ``bookings`` in each.

    Bookings are minute-aligned and end later on the same date. Pre-aggregating by start time limits the
    window to 1,440 rows per room, date and input partition, however skewed the data is.

    If ``num_partitions`` is omitted, it is estimated by counting the bookings. The output is partitioned by
    ``partition_by``, a subset of ``ROOM_DATE_KEY``, so a join on those columns does not need to reshuffle it.
    """
    num_partitions = num_partitions or estimate_num_partitions(bookings)
    ordered_window = Window.partitionBy(*ROOM_DATE_KEY).orderBy(
        "start_second", "_source"
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "first_start": F.min("start_second").over(cumulative_window),
        "next_start": lead("start_second").over(ordered_window),
        "reached": F.max("end_second").over(cumulative_window),
        "total": F.sum("bookings").over(cumulative_window),
    }
    # Keep the last row of each merged interval, and take its start from the previous interval's ``next_start``.
    return (
        group_by_source_partition(
            bookings, [*ROOM_DATE_KEY, "start_second"], num_partitions
        )
        .agg(F.max("end_second").alias("end_second"), count("*").alias("bookings"))
        .repartition(num_partitions, *partition_by)
        .withColumns(window_columns)
        .filter(isnull("next_start") | (col("next_start") > col("reached")))
        .select(
            *ROOM_DATE_KEY,
            coalesce(lag("next_start").over(ordered_window), "first_start").alias(
                "start_second"
            ),
            col("reached").alias("end_second"),
            (col("total") - lag("total", default=0).over(ordered_window)).alias(
                "bookings"
            ),
        )
    )


def minutes_between(
    start: Column | str = "start_second", end: Column | str = "end_second"
) -> Column:
    """Return the number of minutes between two minute-aligned times of day."""
    start, end = (
        col(bound) if isinstance(bound, str) else bound for bound in (start, end)
    )
    return floor((end - start) / 60)


def first_hour() -> Column:
    """Return the hour of day in which the row's interval starts."""
    return floor(col("start_second") / HOUR_SECONDS)


def last_hour() -> Column:
    """Return the last hour of day that starts before the row's interval ends."""
    return floor((col("end_second") - 1) / HOUR_SECONDS)


def explode_hours(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``hour`` of day that it overlaps."""
    overlapping = intervals.filter(first_hour() <= last_hour())
    return overlapping.withColumn("hour", explode(sequence(first_hour(), last_hour())))
