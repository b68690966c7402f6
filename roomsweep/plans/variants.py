"""Variants of the standard plans, each changing a single rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from roomsweep.config import DEFAULT_CONFIG, ConflictMode, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.functions.text import NO_ZONE
from roomsweep.functions.times import add_seconds, iso_week
from roomsweep.geography.clusters import cluster_buildings
from roomsweep.operators.allocation import (
    TurnRules,
    allocate_rooms,
    filter_picks,
    run_allocation,
    prepare_allocation,
    working_shifts,
)
from roomsweep.operators.listings import (
    ROOM_KEY,
    distinct_rooms,
    is_urgent,
    get_room_priorities,
)
from roomsweep.operators.rota import to_assignment_records, label_weeks, union_weeks
from roomsweep.operators.selection import exclude_taken_rooms
from roomsweep.operators.skew import find_large_sites, lookup_join, with_row_number
from roomsweep.plans.standard import TWO_WEEK, build_both_plans, with_week_numbers
from roomsweep.workspace import materialize


def with_site_settings(
    shifts: DataFrame, settings: DataFrame, config: PlanConfig
) -> DataFrame:
    """Join per-site settings onto ``shifts``, falling back to ``config`` for missing or invalid values."""
    validity_checks = {
        "check_minutes": col("check_minutes") >= 1,
        "time_factor": (col("time_factor") > 0) & (col("time_factor") <= 1),
        "buffer_minutes": col("buffer_minutes") >= 0,
    }
    return shifts.join(settings, "site_id", "left").withColumns(
        {
            name: when(is_valid, col(name)).otherwise(getattr(config, name))
            for name, is_valid in validity_checks.items()
        }
    )


def configured_plans(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build both plans using each site's check time, time factor and buffer from ``site_settings``."""
    data = Dataset(spark, data_dir)
    shifts = with_site_settings(data.shifts, data.raw("site_settings"), config)
    return with_week_numbers(
        build_both_plans(shifts, data.rooms, data.bookings, config)
    ).select(
        "plan_name",
        "site_id",
        "shift_seq",
        "pick_seq",
        "room",
        "zone",
        "priority",
        "week_no",
        "room_minutes",
    )


def recurring_class_plan(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build both plans in weekly conflict mode, where a class blocks its room every week."""
    data = Dataset(spark, data_dir)
    picks = with_week_numbers(
        build_both_plans(
            data.shifts, data.rooms, data.bookings, _with_weekly_conflict_mode(config)
        )
    )
    is_rota = col("plan_name") == TWO_WEEK
    labelled_picks = picks.filter(~is_rota).unionByName(
        label_weeks(picks.filter(is_rota))
    )
    return to_assignment_records(labelled_picks, "plan_name")


def weekly_reset_plan(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Plan each ISO week independently, so that every room is due again each week."""
    data = Dataset(spark, data_dir)
    shifts = data.shifts.withColumn("iso_week", iso_week(col("start_ts")))
    rules = TurnRules(scenario=["iso_week"])
    picks = allocate_rooms(shifts, data.rooms, data.bookings, config, rules)
    return to_assignment_records(picks, "iso_week")


def fallback_zone_plan(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Plan the week, skipping zones whose unassigned rooms are all booked during the shift."""
    data = Dataset(spark, data_dir)
    rules = TurnRules(fallback=True)
    return to_assignment_records(
        allocate_rooms(data.shifts, data.rooms, data.bookings, config, rules)
    )


def fair_turn_plan(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate rooms round-robin across workers; ``turn_no`` numbers each worker's shifts."""
    data = Dataset(spark, data_dir)
    shifts = with_row_number(
        working_shifts(data.shifts, config),
        ["site_id", "person"],
        ["shift_seq"],
        "turn_no",
        find_large_sites(data.raw("worker_shifts")),
    ).withColumn("turn_no", col("turn_no").cast("int"))
    rules = TurnRules(order=["turn_no", "shift_seq"])
    picks = allocate_rooms(shifts, data.rooms, data.bookings, config, rules)
    return to_assignment_records(picks, "turn_no")


def between_classes_plan(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Schedule each check in a time slot, so that a class blocks its room only for the slots it overlaps."""
    data = Dataset(spark, data_dir)
    allocation = run_allocation(
        data.shifts, data.rooms, data.bookings, config, TurnRules(timed=True)
    )
    offset_seconds = (col("slot_no").cast("long") - 1) * config.check_minutes * 60
    check_start = add_seconds(col("start_ts"), offset_seconds).alias("check_start")
    return filter_picks(allocation).select(
        "site_id",
        "shift_seq",
        "slot_no",
        check_start,
        "person",
        "room",
        "zone",
        "priority",
    )


def proximity_cluster_plan(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Plan the week with clusters of nearby buildings in place of the listed zones."""
    data = Dataset(spark, data_dir)
    building_key = ["site_id", "building"]
    clusters = cluster_buildings(data.positions).select(*building_key, "cluster_name")
    rooms = lookup_join(data.rooms, clusters, building_key, "left").withColumn(
        "zone", coalesce("cluster_name", lit(NO_ZONE))
    )
    return to_assignment_records(
        allocate_rooms(data.shifts, rooms, data.bookings, config)
    )


def check_time_scenarios(
    spark: SparkSession,
    data_dir: str,
    check_minutes: Sequence[int] = (5, 10, 15),
    buffer_minutes: Sequence[int] = (0, 10),
) -> DataFrame:
    """Compute each site's weekly coverage for every combination of check time and buffer."""
    data = Dataset(spark, data_dir)
    scenario_cols = ["check_minutes", "buffer_minutes"]
    combinations = [
        struct(*(lit(value).alias(name) for name, value in zip(scenario_cols, values)))
        for values in product(set(check_minutes), set(buffer_minutes))
    ]
    exploded_scenarios = inline(array(*combinations))

    rules = TurnRules(
        scenario=scenario_cols,
        room_minutes=col("check_minutes"),
        buffer_minutes=col("buffer_minutes"),
    )
    shifts = data.shifts.select("*", exploded_scenarios)
    coverage = (
        allocate_rooms(shifts, data.rooms, data.bookings, rules=rules)
        .groupBy("site_id", *scenario_cols)
        .agg(
            count("*").alias("picked_rooms"),
            count_if(is_urgent()).alias("urgent_picks"),
            count_if(col("pick_seq") == 1).alias("working_shifts"),
        )
    )
    room_counts = (
        distinct_rooms(data.rooms)
        .groupBy("site_id")
        .count()
        .select("*", exploded_scenarios)
    )
    return (
        room_counts.join(coverage, ["site_id", *scenario_cols], "left")
        .fillna(0)
        .withColumn("rooms_left", col("count") - col("picked_rooms"))
        .drop("count")
    )


def weeks_to_cover(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the week and shift that cover each room when shifts repeat weekly, or null if it is never covered."""
    data = Dataset(spark, data_dir)
    rules = TurnRules(repeat=True)
    allocation = run_allocation(
        data.shifts,
        data.rooms,
        data.bookings,
        _with_weekly_conflict_mode(config),
        rules,
    )
    covered_rooms = allocation.select(
        *ROOM_KEY, col("lap").alias("week_no"), "shift_seq"
    )
    return get_room_priorities(data.rooms).join(covered_rooms, ROOM_KEY, "left")


def full_time_rota(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a two-week rota that never overruns by running all shifts twice at the full check time.

    The second week is allocated the rooms left over from the first. A class blocks its room in both weeks.
    """
    data = Dataset(spark, data_dir)
    problem = prepare_allocation(
        data.shifts, data.rooms, data.bookings, _with_weekly_conflict_mode(config)
    )
    first_week = materialize(filter_picks(problem.play()))
    second_week = filter_picks(
        replace(
            problem, queues=materialize(exclude_taken_rooms(problem.queues, first_week))
        ).play()
    )
    return to_assignment_records(union_weeks(first_week, second_week), "week_no")


def _with_weekly_conflict_mode(config: PlanConfig) -> PlanConfig:
    return replace(config, conflict_mode=ConflictMode.WEEKLY)
