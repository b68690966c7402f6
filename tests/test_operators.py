"""Tests for individual operators and their consistency with the full allocation."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from roomsweep import (
    ConflictMode,
    PlanConfig,
    TurnRules,
    allocate_next_shift,
    allocate_rooms,
)
from roomsweep.operators import availability, coverage, rota, selection
from roomsweep.operators.cleaning import BOOKING_COLUMNS, filter_usable_shifts
from roomsweep.operators.listings import ROOM_KEY, distinct_rooms
from roomsweep.plans.standard import compute_one_week_picks
from roomsweep.workspace import materialize
from tests.support import collect_sorted

PICK_COLUMNS = ("shift_seq", "pick_seq", "room", "zone", "priority", "room_type")


@pytest.fixture(scope="module")
def picks(data):
    return materialize(compute_one_week_picks(data))


def test_incremental_allocation_matches_batch_allocation(data):
    config = PlanConfig(
        check_minutes=4,
        buffer_minutes=3,
        urgent_priority=1,
        conflict_mode=ConflictMode.WEEKLY,
    )
    turn_col = row_number().over(Window.partitionBy("site_id").orderBy("shift_seq"))
    shifts = materialize(data.shifts.withColumn("turn", turn_col).filter("turn <= 3"))
    rooms = materialize(data.rooms)
    bookings = materialize(data.bookings)

    assigned_rooms, step_picks = rooms.limit(0), []
    for turn in (1, 2, 3):
        shift = shifts.filter(col("turn") == turn)
        step_picks.append(
            allocate_next_shift(
                shift, rooms, bookings, assigned_rooms, config, selection.BY_LOCATION
            )
        )
        assigned_rooms = materialize(
            selection.extend_taken(assigned_rooms, step_picks[-1])
        )

    batch_picks = allocate_rooms(
        shifts, rooms, bookings, config, TurnRules(by_location=True)
    )
    assert collect_sorted(
        reduce(DataFrame.union, step_picks), *PICK_COLUMNS
    ) == collect_sorted(batch_picks, *PICK_COLUMNS)


def test_repartitioned_inputs_produce_same_picks(data, picks):
    inputs = (data.shifts, data.rooms, data.bookings.select(*BOOKING_COLUMNS))
    assert collect_sorted(
        allocate_rooms(*(df.repartition(5) for df in inputs))
    ) == collect_sorted(picks)


def test_picks_do_not_conflict_with_bookings(data, picks):
    conflicts = availability.shift_conflicts(
        filter_usable_shifts(data.shifts), data.bookings
    )
    conflict_keys = set(collect_sorted(conflicts, "shift_seq", "room"))
    assert conflict_keys and conflict_keys.isdisjoint(
        collect_sorted(picks, "shift_seq", "room")
    )
    assert collect_sorted(
        availability.free_rooms(picks, data.bookings)
    ) == collect_sorted(picks)


def test_assigned_and_unassigned_rooms_cover_all_rooms(data, picks):
    unassigned = coverage.get_unassigned_room_names(data.rooms, picks)
    assert collect_sorted(unassigned.union(picks.select(*ROOM_KEY))) == collect_sorted(
        distinct_rooms(data.rooms)
    )
    assert collect_sorted(
        coverage.get_room_details(data.rooms, unassigned)
    ) == collect_sorted(selection.exclude_taken_rooms(data.rooms, picks))


def test_best_zone_matches_top_ranked_zone(data):
    scores = selection.compute_zone_scores(data.rooms)
    top_zones = selection.rank_zones(scores).filter("zone_rank = 1")
    assert collect_sorted(selection.best_zone(scores)) == collect_sorted(
        top_zones, "site_id", "zone"
    )


def test_union_of_split_weeks_matches_labelled_rota(picks):
    two_week_rota = materialize(rota.split_weeks(picks))
    weeks = (
        two_week_rota.filter(col("week_no") == week).drop("week_no") for week in (1, 2)
    )
    assert collect_sorted(rota.union_weeks(*weeks)) == collect_sorted(
        rota.label_weeks(two_week_rota)
    )


def test_unbooked_day_has_empty_intervals(spark, data):
    occupancy = availability.room_occupancy(data.bookings)
    room_days = spark.createDataFrame(
        [(0, "A 1", "Monday"), (0, "A 1", "Thursday")], ["site_id", "room", "day"]
    )
    intervals_by_day = {
        row.day: row.intervals
        for row in availability.with_room_day_bookings(room_days, occupancy).collect()
    }
    booking_count = data.bookings.filter(
        "site_id = 0 AND room = 'A 1' AND day = 'Monday'"
    ).count()
    assert intervals_by_day["Thursday"] == []
    assert (
        sum(interval.copies for interval in intervals_by_day["Monday"])
        == booking_count
        > 0
    )
