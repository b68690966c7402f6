"""Reports on picks that satisfy the planning rules but may still conflict with a class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count_distinct, transform

from roomsweep.config import ConflictMode
from roomsweep.dataset import Dataset
from roomsweep.functions.budget import usable_minutes
from roomsweep.operators import availability
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.plans.standard import compute_one_week_picks
from roomsweep.reports.audits import location_name_matches
from roomsweep.workspace import materialize

_PICK_COLUMNS = [*ROOM_KEY, "shift_seq", "person", "day"]


def recurring_class_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picks whose room is free on the shift date but booked at that weekday and time in another week."""
    data = Dataset(spark, data_dir)
    clashes = availability.join_blocking_bookings(
        compute_one_week_picks(data),
        data.bookings,
        ConflictMode.WEEKLY,
        "booking_id",
        "start_date",
    )
    return clashes.groupBy(*_PICK_COLUMNS).agg(
        count_distinct("booking_id").alias("bookings"),
        F.min("start_date").alias("first_date"),
    )


def misspelt_class_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picks whose room appears free only because a class is booked under a misspelling of its name.

    Only unambiguous matches count: no other listed room may be equally close to the misspelling.
    """
    data = Dataset(spark, data_dir)
    unambiguous_matches = materialize(
        location_name_matches(spark, data_dir).filter(col("candidates") == 1)
    )
    corrected_bookings = data.bookings.join(unambiguous_matches, ROOM_KEY).withColumns(
        {"booked_as": col("room"), "room": col("suggested_room")}
    )
    clashes = availability.join_blocking_bookings(
        compute_one_week_picks(data),
        corrected_bookings,
        ConflictMode.ABSOLUTE,
        "booking_id",
        "booked_as",
    )
    return clashes.groupBy(*_PICK_COLUMNS, "booked_as").agg(
        count_distinct("booking_id").alias("bookings")
    )


def tight_picks(
    spark: SparkSession, data_dir: str, margin_minutes: int = 10
) -> DataFrame:
    """Return picks with a class just before or after the shift, where an overrun would cause a conflict.

    ``minutes_before`` and ``minutes_after`` hold the smallest gap on each side, or null if none is within the margin.
    """
    data = Dataset(spark, data_dir)
    picks = availability.with_room_day_bookings(
        compute_one_week_picks(data), availability.room_occupancy(data.bookings)
    )

    def min_gap_within_margin(gaps: Column) -> Column:
        return array_min(
            F.filter(gaps, lambda gap: (gap >= 0) & (gap < margin_minutes))
        )

    valid_intervals = F.filter(
        "intervals", lambda interval: interval["start_ts"] < interval["end_ts"]
    )
    gap_before = min_gap_within_margin(
        transform(
            valid_intervals,
            lambda interval: usable_minutes(interval["end_ts"], col("start_ts")),
        )
    )
    gap_after = min_gap_within_margin(
        transform(
            valid_intervals,
            lambda interval: usable_minutes(col("end_ts"), interval["start_ts"]),
        )
    )
    margins = picks.select(
        *_PICK_COLUMNS,
        gap_before.alias("minutes_before"),
        gap_after.alias("minutes_after"),
    )
    return margins.dropna(how="all", subset=["minutes_before", "minutes_after"])
