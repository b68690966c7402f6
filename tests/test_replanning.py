"""Tests that replanning filters the timetable once for the old and new plans and matches a full recompute of both."""

from datetime import datetime

import pytest

from roomsweep import ConflictMode, Dataset, PlanConfig, clean_bookings, one_week_plan
from roomsweep.operators import allocation
from roomsweep.operators.availability import get_editable_spans
from roomsweep.plans.replanning import StoredPlan, diff_plans, replan_changed_sites
from roomsweep.warehouse.timetable import apply_changes
from tests.support import assert_matches_sql, collect_sorted, write_tables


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


def change(change_id, booking, is_deleted=False):
    return booking | {
        "change_id": change_id,
        "changed_at": datetime(2026, 1, 2),
        "is_deleted": is_deleted,
    }


@pytest.fixture(scope="module")
def edited(spark, tmp_path_factory):
    """Build synthetic tables with null keys and strings, duplicate IDs, and bookings moved into and out of the shift."""
    shift = {
        "person": "Ana",
        "day_code": "M",
        "start_text": "2026-01-05 09:30",
        "end_text": "2026-01-05 12:00",
    }
    tables = {
        "worker_shifts": [
            shift | {"site_id": site, "shift_seq": i}
            for i, site in enumerate([1, None])
        ],
        "room_listings": [
            {"site_id": site, "room_seq": i, "room_name": name, "zone_name": "x"}
            for site in (1, None)
            for i, name in enumerate("ABCDEFGHI")
        ],
        "class_bookings": [
            *[make_booking(1, "A")] * 2,
            *(make_booking(2, "B", end="11:00 AM"), make_booking(3, "B")),
            *(make_booking(4, "C"), make_booking(4, "D")),
            make_booking(5, "E", date_text="2026-01-12"),
            make_booking(6, "F"),
            make_booking(None, "G"),
            make_booking(7, "H", site_id=None),
            *(make_booking(8, None), make_booking(9, "I", start=None)),
        ],
        "booking_changes": [
            *[change(1, make_booking(1, None), is_deleted=True)] * 2,
            change(2, make_booking(2, "B", status="Cancelled")),
            change(3, make_booking(4, "")),
            change(4, make_booking(5, "E")),
            change(5, make_booking(6, "F", date_text="2026-01-12")),
            change(6, make_booking(None, "H")),
            change(7, make_booking(7, "I", site_id=None)),
        ],
    }
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("edited"), **tables))


def test_timetable_is_read_once_for_both_plans(data, duck, monkeypatch):
    dataframe_cls = type(data.bookings)
    scanned_files = []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        scanned_files.extend(
            file for file in df.inputFiles() if "class_bookings" in file
        )
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    assert_matches_sql(
        replan_changed_sites(data.spark, data.data_dir), duck, "replan_changed_sites"
    )
    assert len(scanned_files) == 1


def test_rooms_and_spans_are_joined_once_for_both_plans(edited, monkeypatch):
    joined_dfs = []
    original_with_busy_spans = allocation.with_busy_spans

    def spy_with_busy_spans(*args):
        joined_dfs.append(original_with_busy_spans(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(allocation, "with_busy_spans", spy_with_busy_spans)
    replan_changed_sites(edited.spark, edited.data_dir)
    assert len(joined_dfs) == 1


def test_old_and_new_timetables_preserve_null_keys_and_duplicates(edited):
    export_df = edited.raw("class_bookings")
    changes_df = edited.raw("booking_changes")
    combined_df = apply_changes(export_df, changes_df, keep_replaced=True)
    columns = ("site_id", "booking_id", "locations")
    assert collect_sorted(
        combined_df.filter("is_new IS NOT true"), *columns
    ) == collect_sorted(export_df, *columns)
    assert collect_sorted(
        combined_df.filter("is_new IS NOT false").drop("is_new")
    ) == collect_sorted(apply_changes(export_df, changes_df))


def test_replans_large_site_and_preserves_bookings_of_unchanged_site(
    spark, tmp_path, limit_groups
):
    shift = {
        "day_code": "M",
        "start_text": "2026-01-05 09:30",
        "end_text": "2026-01-05 12:00",
    }
    data_dir = write_tables(
        tmp_path / "tables",
        worker_shifts=[shift | {"site_id": site, "shift_seq": site} for site in (1, 2)],
        room_listings=[
            {
                "site_id": site,
                "room_seq": 10 * site + i,
                "room_name": name,
                "zone_name": "x",
            }
            for site, names in ((1, "ABCDEF"), (2, "AB"))
            for i, name in enumerate(names)
        ],
        class_bookings=[
            make_booking(1, "A"),
            make_booking(2, "C"),
            make_booking(3, "A", site_id=2),
        ],
        booking_changes=[change(1, make_booking(1, "B"))],
    )
    limit_groups(8)
    diff_df = replan_changed_sites(spark, data_dir, str(tmp_path))
    assert collect_sorted(diff_df, "site_id", "room", "change_kind") == [
        (1, "A", "added"),
        (1, "B", "dropped"),
    ]
    stored_picks = collect_sorted(
        StoredPlan(spark, f"{tmp_path}/plan").read(), "site_id", "room"
    )
    assert stored_picks == [*((1, room) for room in "ADEF"), (2, "B")]


def test_editable_spans_are_limited_to_shift_window_and_retain_shorter_spans(edited):
    spans_df = get_editable_spans(edited.bookings, edited.shifts, ConflictMode.ABSOLUTE)
    assert sorted(room for (room,) in collect_sorted(spans_df, "room")) == list(
        "AABBCDFG"
    )


@pytest.mark.parametrize(
    ("mode", "added", "dropped"),
    [(ConflictMode.ABSOLUTE, "ACDF", "EH"), (ConflictMode.WEEKLY, "ACD", "H")],
)
def test_replanning_edge_case_rows_matches_full_recompute(
    edited, tmp_path, mode, added, dropped
):
    config = PlanConfig(conflict_mode=mode)
    changes_df = edited.raw("booking_changes")
    timetables = edited.bookings, clean_bookings(
        apply_changes(edited.raw("class_bookings"), changes_df)
    )
    plans = [
        one_week_plan(edited.shifts, edited.rooms, df, config).filter("site_id = 1")
        for df in timetables
    ]

    diff_df = replan_changed_sites(
        edited.spark, edited.data_dir, str(tmp_path), config
    ).filter("site_id = 1")
    expected_changes = [(room, "added") for room in added] + [
        (room, "dropped") for room in dropped
    ]
    assert collect_sorted(diff_df, "room", "change_kind") == sorted(expected_changes)
    assert collect_sorted(diff_df) == collect_sorted(diff_plans(*plans))
    assert collect_sorted(
        StoredPlan(edited.spark, f"{tmp_path}/plan").read().filter("site_id = 1")
    ) == collect_sorted(plans[1])
    assert (
        replan_changed_sites(edited.spark, edited.data_dir, str(tmp_path), config)
        .filter("site_id = 1")
        .isEmpty()
    )


def test_empty_tables_produce_no_changes(spark, tmp_path):
    assert replan_changed_sites(spark, write_tables(tmp_path)).isEmpty()
