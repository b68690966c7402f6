"""Build the one-week plan and the two-week rota from cleaned shifts, rooms and bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.functions.budget import effective_check_minutes
from roomsweep.operators.allocation import TurnRules, allocate_rooms
from roomsweep.operators.rota import (
    to_assignment_records,
    pick_order,
    to_rota_records,
    split_weeks,
)
from roomsweep.workspace import materialize

ONE_WEEK = "one_week"
TWO_WEEK = "two_week"


def one_week_plan(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame | None,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fill each shift, in sheet order, with as many free rooms from one zone as fit, urgent rooms first.

    ``bookings`` may be None only if ``rooms`` comes from ``build_busy_queues`` and so already includes them.
    """
    return to_assignment_records(allocate_rooms(shifts, rooms, bookings, config))


def two_week_picks(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the rota's picks before the split into weeks, allocated by building at the reduced check time."""
    room_minutes = effective_check_minutes(config.check_minutes, config.time_factor)
    rules = TurnRules(room_minutes=room_minutes, by_location=True)
    return allocate_rooms(shifts, rooms, bookings, config, rules)


def two_week_rota(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fill shifts at the reduced check time, then split each worker's picks per weekday across two weeks."""
    return to_rota_records(materialize(two_week_picks(shifts, rooms, bookings, config)))


def build_both_plans(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the picks of both plans in a single scan of the timetable, labelled by ``plan_name``.

    ``room_minutes`` is the time allowed per room. If ``shifts`` has a ``check_minutes``,
    ``time_factor`` or ``buffer_minutes`` column, it overrides the corresponding ``config`` value.
    """

    def resolve_setting(name: str) -> Column:
        return col(name) if name in shifts.columns else lit(getattr(config, name))

    is_rota = col("plan_name") == TWO_WEEK
    reduced_minutes = effective_check_minutes(
        resolve_setting("check_minutes"), resolve_setting("time_factor")
    )
    plan_shifts = shifts.withColumn(
        "plan_name", explode(lit([ONE_WEEK, TWO_WEEK]))
    ).withColumn(
        "room_minutes",
        when(is_rota, reduced_minutes).otherwise(resolve_setting("check_minutes")),
    )
    rules = TurnRules(
        scenario=["plan_name"],
        room_minutes=col("room_minutes"),
        buffer_minutes=resolve_setting("buffer_minutes"),
        by_location=is_rota,
    )
    return allocate_rooms(plan_shifts, rooms, bookings, config, rules)


def with_week_numbers(picks: DataFrame) -> DataFrame:
    """Add ``week_no`` to the output of ``build_both_plans``; it is always 1 in the one-week plan."""
    picks = materialize(picks)
    one_week_picks = picks.filter(col("plan_name") == ONE_WEEK).withColumn(
        "week_no", lit(1)
    )
    return one_week_picks.unionByName(
        split_weeks(picks.filter(col("plan_name") == TWO_WEEK))
    )


def compute_one_week_picks(
    data: Dataset, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the picks of the one-week plan for a dataset."""
    return allocate_rooms(data.shifts, data.rooms, data.bookings, config)


def pick_sequence(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the one-week plan from the Parquet tables, with ``pick_order`` numbering the picks within each site."""
    picks = materialize(compute_one_week_picks(Dataset(spark, data_dir), config))
    return to_assignment_records(pick_order(picks), "pick_order")
