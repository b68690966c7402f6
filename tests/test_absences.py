"""Tests for worker absence cover and the impact of open faults on classes. All names are synthetic."""

from datetime import datetime
from itertools import product
from random import Random

import pytest

from roomsweep.plans.absences import absence_cover, cover_absences
from roomsweep.reports.inspections import fault_class_impact
from tests.support import assert_same_rows, collect_sorted, write_tables

TURN_SCHEMA = "site_id bigint, shift_seq bigint, person string, capacity int, work_from bigint, work_to bigint"
PICK_SCHEMA = (
    "site_id bigint, room string, zone string, priority int, shift_seq bigint, person string, pick_seq int, "
    "busy array<struct<busy_from: bigint, busy_to: bigint>>"
)


def reference_cover(picks, shifts):
    for absentee_key in {(pick[0], pick[5]) for pick in picks if pick[5]}:
        zones_by_shift = {
            shift[1]: [pick[2] for pick in picks if pick[4] == shift[1]]
            for shift in shifts
        }
        for pick in sorted(
            (pick for pick in picks if (pick[0], pick[5]) == absentee_key),
            key=lambda pick: pick[3:],
        ):
            eligible_shifts = [
                (shift_seq, person)
                for site_id, shift_seq, person, capacity, start, end in sorted(shifts)
                if site_id == absentee_key[0] and person not in (None, absentee_key[1])
                if len(zones_by_shift[shift_seq]) < capacity
                and set(zones_by_shift[shift_seq]) <= {pick[2]}
                if not any(
                    busy_from < end and busy_to > start
                    for busy_from, busy_to in pick[7]
                )
            ]
            if eligible_shifts:
                zones_by_shift[eligible_shifts[0][0]].append(pick[2])
            yield *pick[:6], *(eligible_shifts[0] if eligible_shifts else (None, None))


@pytest.mark.parametrize("limit", [1_000_000, 60])
def test_cover_matches_reference_even_when_worker_spans_multiple_tasks(
    spark, limit_groups, monkeypatch, limit
):
    limit_groups(limit)
    monkeypatch.setattr("roomsweep.plans.absences._ROWS_PER_HELPER", 6)
    rng, shifts, picks = Random(4), [], []
    for site_id, _ in product(range(3), range(30)):
        person = rng.choice(["Ana", "Ana", "Ana", "ana", "Bo", "Cy", None])
        start = rng.randrange(8)
        shifts.append(
            (site_id, len(shifts), person, rng.randint(1, 9), start, start + 2)
        )
        for pick_seq in range(rng.choice([0, shifts[-1][3] // 2, shifts[-1][3]])):
            busy_intervals = [
                (hour, hour + 1) for hour in range(10) if rng.random() < 0.25
            ]
            listing = f"A {len(picks)}", "xyz"[start % 3], rng.randint(1, 3)
            picks.append(
                (site_id, *listing, shifts[-1][1], person, pick_seq, busy_intervals)
            )
    input_dfs = (
        spark.createDataFrame(*table).coalesce(1)
        for table in ((picks, PICK_SCHEMA), (shifts, TURN_SCHEMA))
    )
    assert_same_rows(cover_absences(*input_dfs), reference_cover(picks, shifts))


def test_fault_impacts_classes_between_report_and_resolution(spark, tmp_path):
    weekly_booking = {
        "site_id": 1,
        "status": "Confirmed",
        "date_text": "2026-01-05",
        "last_date_text": "2026-02-09",
    }
    weekly_booking |= {"start_text": "9:00 AM", "end_text": "10:30 AM"}
    checks = [
        ("A 1", datetime(2026, 1, 5, 9), True),
        ("A 1", datetime(2026, 1, 19, 9), False),
        ("A 1", datetime(2026, 1, 19, 9), True),
        ("A 2", datetime(2026, 2, 3), True),
        ("A 3", datetime(2026, 1, 1), True),
        ("unlisted", datetime(2026, 1, 1), True),
    ]
    data_dir = write_tables(
        tmp_path,
        class_bookings=[
            weekly_booking | {"booking_id": i, "locations": "A 1, A 1,A 2"}
            for i in (1, 1, 2)
        ],
        room_listings=[
            {"site_id": 1, "room_seq": i, "room_name": f"A {max(i, 1)}"}
            for i in range(4)
        ],
        room_checks=[
            {
                "site_id": 1,
                "check_id": i,
                "room_name": room,
                "checked_at": checked_at,
                "issue_found": issue_found,
            }
            for i, (room, checked_at, issue_found) in enumerate(checks)
        ],
    )
    columns = (
        "room",
        "episode_no",
        "sessions_hit",
        "minutes_hit",
        "next_class_at",
        "repair_rank",
    )
    assert collect_sorted(fault_class_impact(spark, data_dir), *columns) == [
        ("A 1", 1, 4, 360, None, None),
        ("A 1", 2, 4, 360, datetime(2026, 2, 2, 9), 1),
        ("A 2", 1, 0, 0, datetime(2026, 2, 9, 9), 2),
        ("A 3", 1, 0, 0, None, 3),
    ]


@pytest.mark.parametrize("job", [absence_cover, fault_class_impact])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
