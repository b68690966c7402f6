"""Reports on room coverage by plan and the reasons rooms remain unassigned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnull,
    lit,
    when,
)

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.operators import availability
from roomsweep.operators.allocation import run_allocation
from roomsweep.operators.coverage import get_room_details, get_unassigned_room_names
from roomsweep.operators.gaps import count_free_shifts
from roomsweep.operators.listings import ROOM_KEY, main_listings
from roomsweep.operators.selection import ZONE_KEY, extend_taken
from roomsweep.operators.skew import lookup_join
from roomsweep.plans.standard import ONE_WEEK, TWO_WEEK, build_both_plans
from roomsweep.workspace import materialize


def coverage_rollup(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the share of rooms each plan covers at priority, zone, site and overall grain."""
    data = Dataset(spark, data_dir)
    plans = (ONE_WEEK, TWO_WEEK)
    plan_flags_df = (
        build_both_plans(data.shifts, data.rooms, data.bookings, config)
        .groupBy(*ROOM_KEY)
        .agg(*(bool_or(col("plan_name") == plan).alias(plan) for plan in plans))
    )
    grain = (
        when(grouping("site_id") == 1, "all")
        .when(grouping("zone") == 1, "site")
        .when(grouping("priority") == 1, "zone")
        .otherwise("priority")
    )
    count_cols = [f"{plan}_rooms" for plan in plans]
    share_cols = (
        (col(f"{plan}_rooms") / col("rooms")).alias(f"{plan}_share") for plan in plans
    )
    return (
        main_listings(data.rooms)
        .join(plan_flags_df, ROOM_KEY, "left")
        .rollup("site_id", "zone", "priority")
        .agg(
            grain.alias("grain"),
            count("*").alias("rooms"),
            *(count_if(plan).alias(name) for plan, name in zip(plans, count_cols)),
        )
        .select(
            "grain", "site_id", "zone", "priority", "rooms", *count_cols, *share_cols
        )
    )


def rooms_in_neither_plan(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the room listings that neither the one-week nor the two-week plan assigns."""
    data = Dataset(spark, data_dir)
    picks_df = materialize(
        build_both_plans(data.shifts, data.rooms, data.bookings, config).select(
            "plan_name", *ROOM_KEY
        )
    )
    assigned_df = extend_taken(
        *(picks_df.filter(col("plan_name") == plan) for plan in (ONE_WEEK, TWO_WEEK))
    )
    return get_room_details(
        data.rooms, get_unassigned_room_names(data.rooms, assigned_df)
    )


def unchecked_reasons(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify each unassigned room by cause: no shifts, zone never chosen, class conflicts or lack of time."""
    data = Dataset(spark, data_dir)
    conflict_mode = config.conflict_mode
    allocation_df = materialize(
        run_allocation(data.shifts, data.rooms, data.bookings, config)
    )
    is_first_shift_row = coalesce("pick_seq", lit(1)) == 1
    visits_df = availability.to_shift_spans(
        allocation_df.filter(is_first_shift_row), conflict_mode
    )
    visits_df = materialize(
        visits_df.select(*ZONE_KEY, "shift_seq", "work_from", "work_to")
    )
    unassigned_df = (
        data.rooms.join(allocation_df, ROOM_KEY, "anti")
        .groupBy(*ZONE_KEY, "room")
        .agg(F.min("priority").alias("priority"))
    )
    free_shift_counts_df = count_free_shifts(
        visits_df,
        availability.with_busy_spans(
            unassigned_df, data.bookings, visits_df, conflict_mode
        ),
        ZONE_KEY,
    )
    room_stats_df = (
        lookup_join(
            free_shift_counts_df, visits_df.groupBy(*ZONE_KEY).count(), ZONE_KEY, "left"
        )
        .groupBy(*ROOM_KEY)
        .agg(
            F.min("priority").alias("priority"),
            coalesce(F.sum("count"), lit(0)).alias("zone_visits"),
            F.sum("free_shifts").alias("free_visits"),
        )
    )
    # While any room is unassigned, every shift with capacity gets a zone, so visits identify staffed sites.
    staffed_sites_df = visits_df.groupBy("site_id").agg(lit(True).alias("is_staffed"))
    reason = (
        when(isnull("is_staffed"), "no_shifts")
        .when(col("zone_visits") == 0, "zone_never_chosen")
        .when(col("free_visits") == 0, "always_busy")
        .otherwise("out_of_time")
    )
    return lookup_join(room_stats_df, staffed_sites_df, ["site_id"], "left").select(
        *ROOM_KEY, "priority", "zone_visits", "free_visits", reason.alias("reason")
    )
