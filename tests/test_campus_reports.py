"""Test reports and plan variants against manually computed expected rows."""

from datetime import date

import pytest

from roomsweep.catalog import TABLE_JOBS
from tests.campus import ANA, BEN, CAMPUS_TABLES, CY, make_timestamp
from tests.support import assert_same_rows, write_tables

# Length of 0.001 degrees at the equator, in metres.
STEP_METRES = 111.19492664

EXPECTED = {
    "pick_sequence": (
        "pick_order shift_seq room",
        [(0, ANA, "ABC 101"), (1, ANA, "ABC 103"), (2, BEN, "DEF 1")],
    ),
    "full_time_rota": (
        "day person room",
        [
            ("Monday 1", "Ana", "ABC 101"),
            ("Monday 1", "Ana", "ABC 103"),
            ("Monday 1", "Ben", "DEF 1"),
        ]
        + [("Monday 2", "Ana", "ABC 555")],
    ),
    "rooms_in_neither_plan": ("room", [("XYZ 9",)]),
    "misspelt_class_clashes": (
        "room shift_seq booked_as bookings",
        [("ABC 101", ANA, "abc-101", 1)],
    ),
    "location_name_matches": (
        "room suggested_room edit_distance candidates",
        [("abc-101", "ABC 101", 0, 1)],
    ),
    "tight_picks": ("room minutes_before minutes_after", [("DEF 1", 5.0, None)]),
    "shift_access": (
        "shift_seq urgent_rooms free_urgent_rooms",
        [(ANA, 5, 3), (BEN, 5, 4)],
    ),
    "weekday_mismatches": (
        "export_name row_id day start_date",
        [("worker_shifts", CY, "Wednesday", date(2026, 1, 6))],
    ),
    "unchecked_reasons": (
        "room zone_visits free_visits reason",
        [
            ("ABC 102", 1, 0, "always_busy"),
            ("ABC 555", 1, 1, "out_of_time"),
            ("GHI 22", 1, 1, "out_of_time"),
            ("XYZ 9", 0, 0, "zone_never_chosen"),
        ],
    ),
    "shift_outcomes": (
        "shift_seq capacity zone picks idle_minutes outcome",
        [
            (ANA, 2, "North", 2, 5.0, "full"),
            (BEN, 1, "South", 1, 0.0, "full"),
            (CY, 0, None, 0, 5.0, "too_short"),
        ],
    ),
    "staffing_gap": (
        "open_rooms urgent_open_rooms spare_capacity extra_shifts urgent_extra_shifts",
        [(4, 2, 0, 3, 2)],
    ),
    "worker_fairness": (
        "person picks utilisation fair_picks",
        [
            ("Ana", 2, 0.8, 3 * 25 / 40),
            ("Ben", 1, 1.0, 3 * 10 / 40),
            ("Cy", 0, 0.0, 3 * 5 / 40),
        ],
    ),
    "plan_vs_checks": (
        "room checks outcome",
        [
            ("ABC 101", 3, "done_in_shift"),
            ("ABC 102", 1, "unplanned"),
            ("ABC 103", 0, "missed"),
            ("DEF 1", 1, "done_that_week"),
            ("Shed", 1, "unplanned"),
        ],
    ),
    "check_log_audit": (
        "room unlisted_room repeat_in_week during_class",
        [
            *[("ABC 101", False, True, False)] * 2,
            ("ABC 102", False, False, True),
            ("Shed", True, False, False),
        ],
    ),
    "fault_episodes": (
        "room episode_no opened_at first_remark reports hours_to_clear",
        [
            ("ABC 101", 1, make_timestamp(9, 5), "lamp", 2, 25.5),
            ("Shed", 1, make_timestamp(10, 1, day=6), None, 1, None),
        ],
    ),
    "shift_attendance": (
        "person checks rooms zones minutes_to_first_check",
        [("Ana", 2, 2, 1, 5.0), ("Ben", 0, 0, 0, None), ("Cy", 1, 1, 0, 1.0)],
    ),
    "term_room_usage": (
        "sessions days_used booked_minutes busy_minutes",
        [(3, 3, 1800, 1800), (1, 1, 55, 55), *[(0, 0, 0, 0)] * 5],
    ),
    "misplaced_buildings": (
        "building nearest_building nearest_m same_zone_neighbours misplaced",
        [
            ("ABC", "DEF", STEP_METRES, 0, True),
            ("DEF", "ABC", STEP_METRES, 1, False),
            ("GHI", "DEF", 2 * STEP_METRES, 1, False),
            ("XYZ", "GHI", 3 * STEP_METRES, 0, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def campus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("campus"), **CAMPUS_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, campus, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        TABLE_JOBS[name](spark, campus).select(*columns.split()), expected_rows
    )


def test_free_windows_exclude_class_times(spark, campus):
    windows_df = TABLE_JOBS["free_windows"](spark, campus).filter(
        "room IN ('ABC 102', 'DEF 1')"
    )
    tuesday_window = make_timestamp(8, day=6), 600
    expected = [
        ("ABC 102", *tuesday_window),
        ("DEF 1", make_timestamp(8), 60),
        ("DEF 1", make_timestamp(9, 55), 485),
        ("DEF 1", *tuesday_window),
    ]
    assert_same_rows(
        windows_df.select("room", "window_start", "free_minutes"), expected
    )
