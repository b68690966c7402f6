"""Staffing reports: shift capacity, utilisation and worker load under each plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.functions import budget
from roomsweep.functions.times import clock_label, iso_week, seconds_between
from roomsweep.operators import rota
from roomsweep.operators.allocation import run_allocation, room_capacity
from roomsweep.operators.cleaning import filter_usable_shifts
from roomsweep.operators.listings import ROOM_KEY, is_urgent, main_listings
from roomsweep.operators.selection import SHIFT_KEY, ZONE_KEY
from roomsweep.operators.skew import lookup_join
from roomsweep.plans.standard import two_week_picks, compute_one_week_picks
from roomsweep.workspace import materialize


def shift_capacity(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each usable shift's available minutes and its room capacity under each plan."""
    usable_minutes = budget.shift_minutes(config.buffer_minutes)
    effective_check_minutes = budget.effective_check_minutes(
        config.check_minutes, config.time_factor
    )
    return filter_usable_shifts(
        Dataset(spark, data_dir).shifts, config.buffer_minutes
    ).select(
        *SHIFT_KEY,
        "person",
        "day",
        iso_week(col("start_ts")).alias("iso_week"),
        clock_label(col("start_ts")).alias("shift_start"),
        clock_label(col("end_ts")).alias("shift_end"),
        usable_minutes.alias("usable_minutes"),
        budget.shift_capacity(usable_minutes, config.check_minutes).alias(
            "one_week_capacity"
        ),
        budget.shift_capacity(usable_minutes, effective_check_minutes).alias(
            "two_week_capacity"
        ),
    )


def daily_load(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each worker's rooms per weekday in the two-week rota, with the split between the two weeks."""
    data = Dataset(spark, data_dir)
    return rota.compute_daily_load(
        two_week_picks(data.shifts, data.rooms, data.bookings, config)
    )


def shift_outcomes(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each shift's assigned zone, idle minutes and allocation outcome in the one-week plan."""
    data = Dataset(spark, data_dir)
    shift_stats_df = (
        run_allocation(data.shifts, data.rooms, data.bookings, config)
        .groupBy(*SHIFT_KEY, "zone")
        .agg(
            count("pick_seq").alias("picks"),
            F.min("zone_rooms_left").alias("rooms_left"),
        )
    )
    idle_minutes = greatest(
        budget.shift_minutes(), lit(0)
    ) - config.check_minutes * col("picks")
    outcome = (
        when(col("capacity") == 0, "too_short")
        .when(isnull("zone"), "nothing_left")
        .when(col("picks") == col("capacity"), "full")
        .when(col("rooms_left") == 0, "zone_finished")
        .otherwise("rooms_busy")
    )
    return (
        data.shifts.join(shift_stats_df, SHIFT_KEY, "left")
        .fillna({"picks": 0})
        .withColumns({"capacity": room_capacity(config), "idle_minutes": idle_minutes})
        .select(
            *SHIFT_KEY,
            "capacity",
            "zone",
            "picks",
            "idle_minutes",
            outcome.alias("outcome"),
        )
    )


def worker_fairness(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each worker's picks in the one-week plan with a share of site picks proportional to their hours."""
    data = Dataset(spark, data_dir)
    duration_seconds = seconds_between(col("start_ts"), col("end_ts"))
    shifts_df = filter_usable_shifts(data.shifts).select(
        "site_id", "person", duration_seconds.alias("seconds")
    )
    picks_df = compute_one_week_picks(data, config).select(
        "site_id", "person", "priority"
    )
    worker_totals_df = materialize(
        shifts_df.unionByName(picks_df, allowMissingColumns=True)
        .groupBy("site_id", "person")
        .agg(
            count("seconds").alias("shifts"),
            F.sum("seconds").alias("seconds"),
            count("priority").alias("picks"),
            count_if(is_urgent(config.urgent_priority)).alias("urgent_picks"),
        )
    )
    site_totals_df = worker_totals_df.groupBy("site_id").agg(
        F.sum("picks").alias("site_picks"),
        (F.sum("seconds") / 60).alias("site_minutes"),
    )
    shift_minutes = col("seconds") / 60
    return lookup_join(worker_totals_df, site_totals_df, ["site_id"]).select(
        "site_id",
        "person",
        "shifts",
        shift_minutes.alias("shift_minutes"),
        "picks",
        "urgent_picks",
        (config.check_minutes * col("picks") / shift_minutes).alias("utilisation"),
        (col("site_picks") * shift_minutes / col("site_minutes")).alias("fair_picks"),
    )


def staffing_gap(
    spark: SparkSession,
    data_dir: str,
    config: PlanConfig = DEFAULT_CONFIG,
    extra_minutes: int = 60,
) -> DataFrame:
    """Compute how many additional shifts of ``extra_minutes`` each site needs to cover its unassigned rooms."""
    rooms_per_shift = (extra_minutes - config.buffer_minutes) // config.check_minutes
    if rooms_per_shift < 1:
        raise ValueError(f"A shift of {extra_minutes} minutes has no time for a room")

    def sum_required_shifts(room_count_col: str) -> Column:
        return F.sum(ceil(col(room_count_col) / rooms_per_shift))

    data = Dataset(spark, data_dir)
    picks_df = compute_one_week_picks(data, config).select(*ROOM_KEY, "pick_seq")
    is_unassigned = isnull("pick_seq")
    site_totals_df = (
        main_listings(data.rooms)
        .join(picks_df, ROOM_KEY, "left")
        .groupBy(*ZONE_KEY)
        .agg(
            count("pick_seq").alias("picks"),
            count_if(is_unassigned).alias("open"),
            count_if(is_unassigned & is_urgent(config.urgent_priority)).alias("urgent"),
        )
        .groupBy("site_id")
        .agg(
            F.sum("picks").alias("picks"),
            F.sum("open").alias("open_rooms"),
            F.sum("urgent").alias("urgent_open_rooms"),
            sum_required_shifts("open").alias("extra_shifts"),
            sum_required_shifts("urgent").alias("urgent_extra_shifts"),
        )
    )
    capacity_df = data.shifts.groupBy("site_id").agg(
        F.sum(room_capacity(config)).alias("capacity")
    )
    return site_totals_df.join(capacity_df, "site_id", "left").select(
        "site_id",
        "open_rooms",
        "urgent_open_rooms",
        (coalesce("capacity", lit(0)) - col("picks")).alias("spare_capacity"),
        "extra_shifts",
        "urgent_extra_shifts",
    )


def rota_overruns(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the shifts that overrun in a rota week if every check takes the full ``check_minutes``."""
    data = Dataset(spark, data_dir)
    picks_df = materialize(
        two_week_picks(data.shifts, data.rooms, data.bookings, config)
    )
    shift_week_key = [*SHIFT_KEY, "week_no", "person"]
    needed_minutes = config.check_minutes * col("picks")
    return (
        rota.split_weeks(picks_df)
        .groupBy(*shift_week_key, budget.shift_minutes().alias("shift_minutes"))
        .agg(count("*").alias("picks"))
        .select(
            *shift_week_key,
            "picks",
            needed_minutes.alias("needed_minutes"),
            "shift_minutes",
        )
        .withColumn("overrun_minutes", col("needed_minutes") - col("shift_minutes"))
        .filter(col("overrun_minutes") > 0)
    )
