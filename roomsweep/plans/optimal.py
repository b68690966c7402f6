"""Upper bound on urgent room coverage, and an optimized plan that approaches it."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.operators.allocation import (
    AllocationProblem,
    filter_picks,
    prepare_allocation,
)
from roomsweep.operators.exchanges import optimize_shift_zones
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.operators.matching import maximum_matching
from roomsweep.operators.rota import to_assignment_records
from roomsweep.operators.selection import SHIFT_KEY, ZONE_KEY, rank_by_priority
from roomsweep.operators.skew import DEFAULT_GROUP_LIMIT, lookup_join
from roomsweep.workspace import materialize

_PICK_COLUMNS = [*SHIFT_KEY, "zone", "room"]


def max_urgent_coverage(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each site's urgent rooms, how many the plan covers, and the maximum any assignment could cover."""
    data = Dataset(spark, data_dir)
    problem = prepare_allocation(data.shifts, data.rooms, data.bookings, config)
    urgent_rooms = problem.queues.filter(col("urgent_listings") > 0).dropDuplicates(
        ROOM_KEY
    )
    matching = maximum_matching(
        _get_shift_capacities(problem), materialize(urgent_rooms)
    )
    picks = filter_picks(problem.play()).select(*ROOM_KEY, "pick_seq")
    counts = (
        matching.join(picks, ROOM_KEY, "left")
        .groupBy("site_id")
        .agg(
            count("*").alias("urgent_rooms"),
            count("pick_seq").alias("plan_covered"),
            count("seat").alias("max_covered"),
        )
    )
    return (
        problem.queues.select("site_id")
        .distinct()
        .join(counts, "site_id", "left")
        .fillna(0)
    )


def build_improved_plan(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build a one-week plan that optimizes zones and rooms jointly across all shifts of a site.

    The result has the standard plan's schema and meets the same constraints: one zone per shift, no busy
    rooms, no duplicate rooms, no shift over capacity. The steps are the same for sites of any size:

    1. Run a local search from the standard plan's zones, moving and swapping shifts until coverage stops improving.
    2. Assign each zone's urgent rooms to its shifts with an exact maximum matching.
    3. Fill each shift's spare capacity, in turn order, with rooms from its zone.

    The zones are a local optimum, so a better plan may exist; ``max_urgent_coverage`` gives an upper bound. A room
    listed in several zones counts in only one of them. A site falls back to the standard plan if that covers more.
    """
    problem = prepare_allocation(shifts, rooms, bookings, config)
    allocation = materialize(problem.play().select(*_PICK_COLUMNS, "pick_seq"))
    standard_picks = filter_picks(allocation).select(*_PICK_COLUMNS)
    room_zones = materialize(_assign_home_zones(problem.queues))
    capacities = _get_shift_capacities(problem)
    # A shift has no zone in the standard plan only if all rooms at its site were taken, so it can be dropped.
    initial_zones = materialize(
        capacities.join(allocation.select(*SHIFT_KEY, "zone").distinct(), SHIFT_KEY)
    )
    shift_zones = materialize(
        optimize_shift_zones(initial_zones, room_zones).join(
            _get_zone_ids(room_zones), ZONE_KEY
        )
    )
    picks = materialize(
        _match_urgent_rooms(capacities.join(shift_zones, SHIFT_KEY), room_zones)
    )
    picks = materialize(
        picks.unionByName(_fill_spare_capacity(problem, shift_zones, picks, room_zones))
    )

    best_picks = _select_best_plan_per_site(
        [picks, standard_picks], room_zones.filter("is_urgent")
    )
    enriched_picks = materialize(
        best_picks.join(problem.queues.drop("busy"), [*ZONE_KEY, "room"])
    )
    return to_assignment_records(
        rank_by_priority(enriched_picks, SHIFT_KEY, "pick_seq").join(
            problem.turns, SHIFT_KEY
        )
    )


def optimal_one_zone_plan(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run ``build_improved_plan`` for all sites in ``data_dir``."""
    data = Dataset(spark, data_dir)
    return build_improved_plan(data.shifts, data.rooms, data.bookings, config)


def _get_shift_capacities(problem: AllocationProblem) -> DataFrame:
    return problem.turns.select(
        *SHIFT_KEY, "work_from", "work_to", col("slot_capacity").alias("capacity")
    )


def _assign_home_zones(queues: DataFrame) -> DataFrame:
    """Assign each room to a single zone: of those that list it, the one with the most urgent listings.

    Shifts are sent to that zone anyway. This makes zones independent of each other, so ``zone_id``,
    which is unique across sites, can replace ``site_id`` as the grouping key.
    """
    zones = queues.groupBy(*ZONE_KEY).agg(F.sum("urgent_listings").alias("work"))
    listings = queues.join(
        materialize(zones.withColumn("zone_id", monotonically_increasing_id())),
        ZONE_KEY,
    )
    home_listing = min_by(
        struct(*queues.columns, "zone_id"), struct(-col("work"), "zone")
    )
    room_zones = listings.groupBy(*ROOM_KEY).agg(
        home_listing.alias("home"), (F.sum("urgent_listings") > 0).alias("is_urgent")
    )
    return room_zones.select("home.*", "is_urgent")


def _match_urgent_rooms(shift_zones: DataFrame, room_zones: DataFrame) -> DataFrame:
    # Use a fixed group limit so that tie-breaking between maximum matchings does not depend on the session.
    matching = maximum_matching(
        _rekey_by_zone(shift_zones),
        _rekey_by_zone(room_zones.filter("is_urgent")),
        DEFAULT_GROUP_LIMIT,
    )
    matched_rooms = matching.dropna(subset="seat").withColumnsRenamed(
        {"site_id": "zone_id", "seat": "shift_seq"}
    )
    return matched_rooms.join(_get_zone_ids(room_zones), "zone_id").select(
        *_PICK_COLUMNS
    )


def _fill_spare_capacity(
    problem: AllocationProblem,
    shift_zones: DataFrame,
    picks: DataFrame,
    room_zones: DataFrame,
) -> DataFrame:
    """Return additional picks that fill each shift's remaining capacity from its assigned zone."""
    zone_ids = _get_zone_ids(room_zones)
    turns = (
        problem.turns.join(shift_zones, SHIFT_KEY)
        .join(picks.groupBy(*SHIFT_KEY).count(), SHIFT_KEY, "left")
        .withColumn("slot_capacity", col("slot_capacity") - zeroifnull("count"))
        .filter(col("slot_capacity") > 0)
    )
    turns = materialize(_rekey_by_zone(turns).select(*problem.turns.columns))
    queues = materialize(
        _rekey_by_zone(room_zones.join(picks, ROOM_KEY, "anti")).select(
            *problem.queues.columns
        )
    )
    extra_picks = filter_picks(replace(problem, turns=turns, queues=queues).play())
    return (
        extra_picks.select(col("site_id").alias("zone_id"), "shift_seq", "room")
        .join(zone_ids, "zone_id")
        .select(*_PICK_COLUMNS)
    )


def _select_best_plan_per_site(plans: list[DataFrame], urgent: DataFrame) -> DataFrame:
    """Return, per site, the picks of the plan covering the most ``urgent`` rooms. Ties go to the earlier plan."""
    picks = reduce(
        DataFrame.unionByName,
        (plan.withColumn("plan", lit(index)) for index, plan in enumerate(plans)),
    )
    coverage = picks.join(urgent, ROOM_KEY, "semi").groupBy("site_id", "plan").count()
    best_plans = coverage.groupBy("site_id").agg(
        min_by("plan", struct(-col("count"), "plan")).alias("best")
    )
    is_best = col("plan") == coalesce("best", lit(0))
    return (
        lookup_join(picks, best_plans, ["site_id"], "left")
        .filter(is_best)
        .select(*_PICK_COLUMNS)
    )


def _get_zone_ids(room_zones: DataFrame) -> DataFrame:
    return room_zones.select(*ZONE_KEY, "zone_id").distinct()


def _rekey_by_zone(rows: DataFrame) -> DataFrame:
    return rows.withColumn("site_id", col("zone_id"))
