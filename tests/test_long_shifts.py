"""Tests that a shift with a mistyped end year explodes to a bounded number of rows without missing overlaps."""

from datetime import datetime

import pytest

from roomsweep import ConflictMode, Dataset
from roomsweep.catalog import TABLE_JOBS
from roomsweep.functions.times import NUM_DAY_BUCKETS
from roomsweep.operators import availability
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted,
    write_tables,
)

# Three Mondays; the first two are 52 weeks apart, so they share a day bucket.
MONDAYS = {"A 1": "2026-01-05", "A 2": "2027-01-04", "A 3": "2426-01-12"}
PERIODS = {
    1: ("2026-01-05 09:00", "9026-01-05 10:00"),
    2: ("2026-01-05 09:00", "2026-01-05 10:00"),
    3: ("2027-01-04 09:00", "2027-01-04 10:00"),
}


@pytest.fixture(scope="module")
def mistyped(spark, tmp_path_factory):
    worker = {"site_id": 1, "person": "Ada", "day_code": "M"}
    booking = {
        "site_id": 1,
        "status": "Confirmed",
        "day_code": "Mon",
        "start_text": "9:30 AM",
        "end_text": "11:00 AM",
    }
    rooms = list(enumerate(MONDAYS))
    data_dir = write_tables(
        tmp_path_factory.mktemp("mistyped"),
        worker_shifts=[
            worker | {"shift_seq": seq, "start_text": start, "end_text": end}
            for seq, (start, end) in PERIODS.items()
        ],
        class_bookings=[
            booking | {"booking_id": i, "locations": room, "date_text": MONDAYS[room]}
            for i, room in rooms
        ],
        room_listings=[
            {"site_id": 1, "room_seq": i, "room_name": room, "zone_name": "North"}
            for i, room in rooms
        ],
        room_checks=[
            worker
            | {
                "check_id": i,
                "room_name": room,
                "checked_at": datetime.fromisoformat(f"{MONDAYS[room]} 09:10"),
            }
            for i, room in rooms
        ],
    )
    return Dataset(spark, data_dir)


def test_shift_appears_at_most_once_per_day_bucket(mistyped):
    exploded_df = availability.explode_day_slots(
        availability.to_shift_spans(mistyped.shifts, ConflictMode.ABSOLUTE)
    )
    assert collect_sorted(exploded_df.filter("shift_seq = 1"), "day_slot") == [
        (bucket,) for bucket in range(NUM_DAY_BUCKETS)
    ]
    bucket_2026, bucket_2027 = collect_sorted(
        exploded_df.filter("shift_seq > 1"), "day_slot"
    )
    assert bucket_2026 == bucket_2027


def test_day_bucket_collisions_do_not_cause_false_conflicts(mistyped):
    conflicts = availability.shift_conflicts(mistyped.shifts, mistyped.bookings)
    assert collect_sorted(conflicts, "shift_seq", "room") == [
        (1, "A 1"),
        (1, "A 2"),
        (1, "A 3"),
        (2, "A 1"),
        (3, "A 2"),
    ]


def test_only_long_shift_overlaps_other_shifts(mistyped):
    pairs = TABLE_JOBS["overlapping_shifts"](mistyped.spark, mistyped.data_dir)
    assert collect_sorted(pairs, "shift_a", "shift_b", "overlap_minutes") == [
        (1, 2, 60),
        (1, 3, 60),
    ]


@pytest.mark.parametrize("name", ["shift_conflicts", "free_rooms", "shift_attendance"])
def test_job_matches_reference_sql(mistyped, name):
    assert_matches_sql(
        TABLE_JOBS[name](mistyped.spark, mistyped.data_dir),
        connect_duckdb(mistyped.data_dir),
        name,
    )
