"""Midweek planning based on the inspections that workers have logged so far."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, min_by, struct

from roomsweep.config import DEFAULT_CONFIG, RESUME_AT, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.functions.times import iso_week, timestamp_ntz_literal
from roomsweep.operators import selection
from roomsweep.operators.allocation import allocate_rooms, working_shifts
from roomsweep.operators.listings import (
    ROOM_KEY,
    get_room_priorities,
    build_zone_queues,
)
from roomsweep.operators.rota import to_assignment_records
from roomsweep.operators.skew import lookup_join
from roomsweep.workspace import materialize


def get_rooms_checked_this_week(checks: DataFrame, now: datetime) -> DataFrame:
    """Return the room keys of checks logged from Monday of the current week up to ``now`` (exclusive)."""
    week_start = datetime.combine(now.date() - timedelta(days=now.weekday()), time.min)
    checked_at = col("checked_at")
    is_this_week = (checked_at >= timestamp_ntz_literal(week_start)) & (
        checked_at < timestamp_ntz_literal(now)
    )
    return checks.filter(is_this_week).select(*ROOM_KEY)


def remaining_rooms(
    spark: SparkSession, data_dir: str, now: datetime = RESUME_AT
) -> DataFrame:
    """Return the listings whose room has not yet been checked this week."""
    dataset = Dataset(spark, data_dir)
    return selection.exclude_taken_rooms(
        dataset.rooms, get_rooms_checked_this_week(dataset.checks, now)
    )


def zone_scores(
    spark: SparkSession, data_dir: str, now: datetime = RESUME_AT
) -> DataFrame:
    """Rank each site's zones by their number of unchecked urgent listings."""
    return selection.rank_zones(
        selection.compute_zone_scores(remaining_rooms(spark, data_dir, now))
    )


def allocate_next_shift(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RESUME_AT,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Allocate rooms to each site's first upcoming shift, in sheet order."""
    dataset = Dataset(spark, data_dir)
    upcoming_shifts = working_shifts(
        _filter_upcoming_shifts(dataset.shifts, now), config
    )
    first_shift = min_by(struct(*upcoming_shifts.columns), "shift_seq").alias("first")
    next_shifts = materialize(
        upcoming_shifts.groupBy("site_id").agg(first_shift).select("first.*")
    )
    checked_rooms = get_rooms_checked_this_week(dataset.checks, now)
    picks = selection.allocate_next_shift(
        next_shifts, dataset.rooms, dataset.bookings, checked_rooms, config
    )
    return to_assignment_records(picks)


def midweek_replan(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RESUME_AT,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Allocate the rooms not yet checked this week to the upcoming shifts."""
    dataset = Dataset(spark, data_dir)
    shifts = _filter_upcoming_shifts(dataset.shifts, now)
    rooms = remaining_rooms(spark, data_dir, now)
    return to_assignment_records(
        allocate_rooms(shifts, rooms, dataset.bookings, config)
    )


def not_taken_this_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unchecked rooms for every ISO week in which their site has shifts."""
    dataset = Dataset(spark, data_dir)
    site_weeks = dataset.shifts.groupBy("site_id").agg(
        collect_set(iso_week(col("start_ts"))).alias("weeks")
    )
    due_rooms = lookup_join(
        get_room_priorities(dataset.rooms), site_weeks, ["site_id"]
    ).select("site_id", explode("weeks").alias("iso_week"), "room", "priority")
    checked_rooms = dataset.checks.withColumn("iso_week", iso_week(col("checked_at")))
    return selection.exclude_taken_in_same_week(due_rooms, checked_rooms)


def room_pick_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's deduplicated room queue, ranked in both one-week and two-week plan order."""
    queues = materialize(build_zone_queues(Dataset(spark, data_dir).rooms))
    queues = queues.select(
        "site_id", "zone", "room", "room_seq", "building", "priority"
    )
    ranked = selection.rank_by_priority(queues, selection.ZONE_KEY, "one_week_rank")
    return selection.rank_by_location(ranked, selection.ZONE_KEY, "two_week_rank")


def _filter_upcoming_shifts(shifts: DataFrame, now: datetime) -> DataFrame:
    return shifts.filter(col("start_ts") >= timestamp_ntz_literal(now))
