"""Tests for the streaming jobs with late data, duplicates and a crash just before a checkpoint commit."""

from datetime import date, datetime, timedelta

from roomsweep import Dataset
from roomsweep.plans.standard import compute_one_week_picks
from roomsweep.streaming.bookings import LiveBookings, PlanAlerts, RoomTotals
from roomsweep.streaming.checks import CheckSessions, WeeklyCoverage
from roomsweep.streaming.feeds import read_feed
from roomsweep.streaming.shifts import LivePlan
from tests.support import assert_matches_sql, collect_sorted, write_rows, write_tables

BASE_TIME = datetime(2026, 1, 5, 9)
ROOM_ROWS = [
    {
        "site_id": 1,
        "room_seq": i,
        "room_name": name,
        "zone_name": zone,
        "priority_text": priority,
    }
    for i, (name, zone, priority) in enumerate(
        [("A", "y", "3"), ("A", "x", "1"), ("B", "x", "4"), ("C", "x", "4")]
    )
]


def deliver(spark, base_dir, table_name, make_job, batches):
    """Restart the job for each input batch and return its final output.

    The first batch's checkpoint commit is deleted to simulate a crash and force a replay.
    """
    for batch_index, rows in enumerate(batches):
        write_rows(base_dir / "inbox" / f"{batch_index}.parquet", table_name, rows)
        job = make_job(f"{base_dir}/job")
        job.follow(read_feed(spark, table_name, f"{base_dir}/inbox")).awaitTermination()
        if batch_index == 0:
            [commits_dir] = (base_dir / "job").rglob("_checkpoint/commits")
            for commit_file in commits_dir.iterdir():
                commit_file.unlink()
    return job.read()


def make_booking(booking_id, locations, start="9:00 AM", end="9:50 AM", **overrides):
    fields = {
        "status": "Confirmed",
        "day_code": "Mon",
        "date_text": "2026-01-05",
        "locations": locations,
    }
    return (
        {"site_id": 1, "booking_id": booking_id, "start_text": start, "end_text": end}
        | fields
        | overrides
    )


def change(change_id, day, booking, is_deleted=False):
    return booking | {
        "change_id": change_id,
        "changed_at": datetime(2026, 1, day),
        "is_deleted": is_deleted,
    }


def make_check(check_id, offset_minutes, room, **overrides):
    checked_at = BASE_TIME + timedelta(minutes=offset_minutes)
    return {
        "site_id": 1,
        "check_id": check_id,
        "room_name": room,
        "person": "Ana",
        "checked_at": checked_at,
    } | overrides


def test_room_totals_deduplicate_bookings(spark, tmp_path):
    batches = [
        [
            make_booking(1, "A, A,"),
            make_booking(2, "A", day_code="Sat"),
            make_booking(3, "B", end="8:00 AM"),
        ],
        [make_booking(1, "A, A,"), make_booking(4, "A", "9:30 AM", "11:00 AM")],
    ]
    totals_df = deliver(
        spark, tmp_path, "class_bookings", lambda path: RoomTotals(spark, path), batches
    )
    assert collect_sorted(totals_df) == [
        (1, "A", "Monday", 2, 140, BASE_TIME, BASE_TIME + timedelta(hours=2))
    ]
    # Only the RocksDB state store writes changelog files.
    assert list((tmp_path / "job").rglob("*.changelog"))


def test_stale_update_does_not_restore_removed_booking(spark, tmp_path):
    export_rows = [
        make_booking(1, "A"),
        make_booking(2, "A, B"),
        make_booking(3, "A"),
        *[make_booking(4, "N/A")] * 2,
    ]
    export_df = Dataset(spark, write_tables(tmp_path, class_bookings=export_rows)).raw(
        "class_bookings"
    )
    batches = [
        [
            change(1, 3, make_booking(1, None), is_deleted=True),
            change(2, 3, make_booking(3, "A", status="Cancelled")),
        ],
        [
            change(3, 2, make_booking(1, "B")),
            change(4, 2, make_booking(3, "B")),
            change(5, 1, make_booking(2, "C, C,")),
        ],
    ]
    bookings_df = deliver(
        spark,
        tmp_path,
        "booking_changes",
        lambda path: LiveBookings(spark, path, export_df),
        batches,
    )
    assert collect_sorted(bookings_df, "booking_id", "room") == [
        (2, ""),
        (2, "C"),
        (4, None),
    ]


def test_each_conflict_emits_one_alert(spark, tmp_path):
    shift = {
        "site_id": 1,
        "shift_seq": 7,
        "day_code": "M",
        "start_text": "9:00",
        "end_text": "9:20",
    }
    picks_df = compute_one_week_picks(
        Dataset(
            spark,
            write_tables(tmp_path, room_listings=ROOM_ROWS, worker_shifts=[shift]),
        )
    )
    conflict = change(1, 3, make_booking(1, "A, A, C"))
    batches = [
        [
            conflict,
            change(2, 3, make_booking(2, "B", "9:20 AM")),
            change(3, 3, make_booking(3, "B"), is_deleted=True),
        ],
        [conflict, change(4, 1, make_booking(1, "B"))],
    ]
    alerts_df = deliver(
        spark,
        tmp_path,
        "booking_changes",
        lambda path: PlanAlerts(spark, path, picks_df),
        batches,
    )
    assert collect_sorted(
        alerts_df, "change_id", "room", "shift_seq", "class_start"
    ) == [(1, "A", 7, BASE_TIME), (4, "B", 7, BASE_TIME)]


def test_streaming_plan_matches_standard_plan(spark, data, duck, tmp_path):
    shifts = [
        row.asDict()
        for row in data.raw("worker_shifts").orderBy("site_id", "shift_seq").collect()
    ]
    # The first site's shifts are split across the two batches.
    batches = [shifts[:8][::-1], shifts[8:]]

    def make_job(path):
        return LivePlan(spark, path, data.rooms, data.bookings, data.run_date)

    assert_matches_sql(
        deliver(spark, tmp_path, "worker_shifts", make_job, batches),
        duck,
        "one_week_plan",
    )


def test_coverage_includes_late_checks_and_counts_distinct_rooms(spark, tmp_path):
    rooms_df = Dataset(spark, write_tables(tmp_path, room_listings=ROOM_ROWS)).rooms
    batches = [
        [
            make_check(1, 0, " A"),
            make_check(2, 7 * 1440, "B"),
            make_check(3, 0, "unlisted"),
        ],
        [make_check(1, 0, " A"), make_check(4, 60, "A"), make_check(5, 90, "C")],
    ]
    coverage_df = deliver(
        spark,
        tmp_path,
        "room_checks",
        lambda path: WeeklyCoverage(spark, path, rooms_df),
        batches,
    )
    assert collect_sorted(coverage_df) == [
        (1, "x", date(2026, 1, 5), 3, 2, 1, 3, 2 / 3),
        (1, "x", date(2026, 1, 12), 1, 1, 0, 3, 1 / 3),
    ]


def test_late_check_merges_two_sessions(spark, tmp_path):
    batches = [
        [
            make_check(1, 0, "A"),
            make_check(2, 60, "A", issue_found=True),
            make_check(3, 90.001, "B"),
            make_check(4, 5, "C", person=None),
        ],
        [make_check(5, 30, "B"), make_check(1, 0, "A")],
    ]
    sessions_df = deliver(
        spark, tmp_path, "room_checks", lambda path: CheckSessions(spark, path), batches
    )
    last_ts = BASE_TIME + timedelta(minutes=90.001)
    assert collect_sorted(sessions_df) == [
        (1, "Ana", BASE_TIME, BASE_TIME + timedelta(hours=1), 3, 2, 1),
        (1, "Ana", last_ts, last_ts, 1, 1, 0),
    ]
