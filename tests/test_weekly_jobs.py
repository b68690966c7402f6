"""End-to-end CSV tests for the weekly jobs, using a synthetic campus with manually computed expected plans."""

import csv
import re
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from roomsweep import (
    ConflictMode,
    PlanConfig,
    PlanInputs,
    Publication,
    Spelling,
    one_week_plan,
    run_one_week,
)
from roomsweep.cli import main
from roomsweep.sources.watch import FilesChanged
from tests.support import read_sheet_rows, collect_sorted, write_tables

EXPORT_CSVS = {
    "bookings": """\
Status,day of week of first session,Start Date,Initial Start Time,Initial End Time,Locations
Confirmed,Mon,2025-09-15,9:10 AM,10:00 AM,"ART 201, HUM 5"
Confirmed,Mon,2025-09-15,8:00 AM,9:00 AM,SCI 102
Cancelled,Mon,2025-09-15,9:00 AM,11:00 AM,SCI 101
Confirmed,Tue,2025-09-09,1:00 PM,2:00 PM,ART 201
Confirmed,Wed,2025-09-17,9:00 AM,11:00 AM,HUM 5
Confirmed,Mon,2025-09-15,early,1:00 PM,LIB 11
""",
    "shifts": """\
person,day,start,end
Ana,M,2025-09-15 09:00,2025-09-15 09:25
Ben,M,2025-09-15 09:30,2025-09-15 09:50
Cy,Sa,2025-09-20 09:00,2025-09-20 10:00
Cy,Tu,2025-09-16 13:00,2025-09-16 13:20
Ana,M,2025-09-15 14:00,2025-09-15 14:05
Ben,W,2025-09-17 10:00,2025-09-17 10:10
Dee,Th,2025-09-18 10:00,2025-09-18 09:00
Dee,F,unknown,2025-09-19 10:00
""",
    "rooms": """\
 Complete 25Live Room Name ,Zone,PRIORITY,Type
SCI 102,East,1,Lab
SCI 101,East,1,Lecture
 ART 201 , East ,2.9,Studio
ART 202,East,tbd,Studio
LIB 10,West,1,Seminar
LIB 11,West,2,Seminar
HUM 5,West,3,Lecture
annex 1,West,4,
GYM 1,West,4,Hall
GYM 1,West,4,Hall
""",
}

EXPECTED_SHEETS = {
    "one_week_plan": """\
Student,Day,Shift Start,Shift End,Room,Building,Zone,Priority,Room Type
Ana,Monday,09:00,09:25,SCI 102,SCI,East,1,Lab
Ana,Monday,09:00,09:25,SCI 101,SCI,East,1,Lecture
Ben,Monday,09:30,09:50,LIB 10,LIB,West,1,Seminar
Ben,Monday,09:30,09:50,LIB 11,LIB,West,2,Seminar
Cy,Tuesday,13:00,13:20,ART 201,ART,East,2,Studio
Cy,Tuesday,13:00,13:20,ART 202,ART,East,5,Studio
Ben,Wednesday,10:00,10:10,HUM 5,HUM,West,3,Lecture
""",
    "unchecked_rooms": """\
room,building,zone,priority,type
GYM 1,GYM,West,4,Hall
annex 1,,West,4,
""",
    "two_week_rota": """\
Student,Day,Shift Start,Shift End,Room,Building,Zone,Priority,Room Type
Ana,Monday 1,09:00,09:25,SCI 101,SCI,East,1,Lecture
Ana,Monday 1,09:00,09:25,SCI 102,SCI,East,1,Lab
Ana,Monday 2,14:00,14:05,HUM 5,HUM,West,3,Lecture
Ana,Monday 2,09:00,09:25,ART 202,ART,East,5,Studio
Ben,Monday 1,09:30,09:50,LIB 10,LIB,West,1,Seminar
Ben,Monday 1,09:30,09:50,LIB 11,LIB,West,2,Seminar
Ben,Monday 2,09:30,09:50,GYM 1,GYM,West,4,Hall
Ben,Monday 2,09:30,09:50,annex 1,,West,4,
Cy,Tuesday 1,13:00,13:20,ART 201,ART,East,2,Studio
""",
    "two_week_unchecked": "room,building,zone,priority,type\n",
}


@pytest.fixture
def paths(tmp_path):
    for name, content in EXPORT_CSVS.items():
        (tmp_path / f"{name} - autumn.csv").write_text(content)
    return {name: str(tmp_path / f"{name} - autumn.csv") for name in EXPORT_CSVS}


def assert_sheets_match(output_dir, *sheet_names):
    for name in sheet_names:
        assert read_sheet_rows(output_dir / name / "site_id=0") == list(
            csv.reader(EXPECTED_SHEETS[name].splitlines())
        )


@pytest.mark.parametrize(
    ("command", "outputs"),
    [
        ("one-week", ("one_week_plan", "unchecked_rooms")),
        ("two-week", ("two_week_rota", "two_week_unchecked")),
    ],
)
def test_cli_overwrites_existing_output(spark, paths, tmp_path, command, outputs):
    stale_partition = tmp_path / "out" / outputs[0] / "site_id=5"
    stale_partition.mkdir(parents=True)
    main(
        [
            command,
            *(f"--{name}={path}" for name, path in paths.items()),
            f"--output={tmp_path}/out",
        ],
        spark,
    )
    assert_sheets_match(tmp_path / "out", *outputs)
    assert not stale_partition.exists()


def test_booking_from_another_week_conflicts_in_weekly_mode(spark, paths):
    config = PlanConfig(conflict_mode=ConflictMode.WEEKLY)
    plan_df = one_week_plan(*PlanInputs.from_csv(spark, **paths).cleaned(), config)
    assert collect_sorted(plan_df.where("shift_seq > 2"), "shift_seq", "room") == [
        (4, "ART 202"),
        (6, "ART 201"),
    ]


def test_cleaning_applies_custom_parsing_options(spark, paths):
    for name, path in paths.items():
        Path(path).write_text(
            re.sub(r"2025-09-(\d\d)", r"\1.9.2025", EXPORT_CSVS[name])
        )
    parsing_options = Spelling(
        {"Wed": "Wednesday"}, {"Sa": "Saturday"}, ["d.M.yyyy"], default_priority=9
    )
    shifts_df, rooms_df, bookings_df = (
        PlanInputs.from_csv(spark, **paths).spelt(parsing_options).cleaned()
    )
    assert collect_sorted(shifts_df, "day", "start_ts") == [
        ("Saturday", datetime(2025, 9, 20, 9))
    ]
    assert collect_sorted(bookings_df.dropna(), "room", "start_ts") == [
        ("HUM 5", datetime(2025, 9, 17, 9))
    ]
    assert collect_sorted(rooms_df.where("priority = 9"), "room") == [("ART 202",)]


def test_cli_parses_two_digit_years_and_month_names(spark, paths, tmp_path):
    Path(paths["bookings"]).write_text(
        re.sub(r"2025-09-0?(\d+)", r"\1-SEP-2025", EXPORT_CSVS["bookings"])
    )
    shifts = re.sub(
        r"2025-09-(\d+ \S+),2025-09-(\d+) (\S+)",
        r'9/\1,"september \2, 2025 \3"',
        EXPORT_CSVS["shifts"],
    )
    Path(paths["shifts"]).write_text(re.sub(r"(9/\d+) ", r"\1/25 ", shifts))
    formats = ["--date-formats", "M/d/yy", "d-MMM-yyyy", "MMMM d, yyyy"]
    main(
        [
            "one-week",
            *(f"--{name}={path}" for name, path in paths.items()),
            f"--output={tmp_path}",
            *formats,
        ],
        spark,
    )
    assert_sheets_match(tmp_path, "one_week_plan", "unchecked_rooms")


def test_empty_inputs_produce_header_only_output(spark, paths, tmp_path):
    for name, path in paths.items():
        Path(path).write_text(EXPORT_CSVS[name].splitlines(keepends=True)[0])
    run_one_week(PlanInputs.from_csv(spark, **paths), str(tmp_path))
    for name in ("one_week_plan", "unchecked_rooms"):
        assert read_sheet_rows(tmp_path / name) == [
            EXPECTED_SHEETS[name].splitlines()[0].split(",")
        ]


def test_resumed_run_writes_only_incomplete_outputs(spark, paths, tmp_path):
    inputs = PlanInputs.from_csv(spark, **paths)
    output_dir = tmp_path / "out"
    assert next(Publication(spark, str(output_dir)).steps(inputs)) == "one_week_plan"
    completed_files = sorted((output_dir / "one_week_plan").rglob("*"))
    # Simulate a partial file left by a job killed while writing its second output.
    partial_file = output_dir / "unchecked_rooms" / "site_id=0" / "part-0.csv"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("room,building,zone,priority,type\nGYM 1,GY")

    publication = Publication(spark, str(output_dir))
    with pytest.raises(FileNotFoundError):
        publication.read("unchecked_rooms")
    with pytest.raises(ValueError, match="other constants"):
        publication.publish(inputs, PlanConfig(check_minutes=12))

    assert publication.publish(inputs) == [
        "unchecked_rooms",
        "two_week_rota",
        "two_week_unchecked",
    ]
    assert publication.publish(inputs) == []
    assert sorted((output_dir / "one_week_plan").rglob("*")) == completed_files
    assert_sheets_match(output_dir, *EXPECTED_SHEETS)
    counts = {
        name: content.count("\n") - 1 for name, content in EXPECTED_SHEETS.items()
    }
    assert collect_sorted(publication.summary()) == sorted(
        (0, name, count, count) for name, count in counts.items()
    )


def test_writes_no_output_when_bookings_file_changes_during_run(spark, paths, tmp_path):
    inputs = PlanInputs.from_csv(spark, **paths)
    Path(paths["bookings"]).write_text(
        EXPORT_CSVS["bookings"].replace("SCI 102", '"SCI\n102"')
    )
    with pytest.raises(FilesChanged):
        run_one_week(inputs, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_retry_discards_stale_inputs_if_run_failed_before_room_assignment(
    spark, paths, tmp_path
):
    Path(paths["rooms"]).write_text(EXPORT_CSVS["rooms"].replace("LIB", "OLD"))
    inputs = PlanInputs.from_csv(spark, **paths)
    publication = Publication(spark, str(tmp_path / "out"))
    Path(paths["shifts"]).write_text(EXPORT_CSVS["shifts"] + "\n")
    with pytest.raises(FilesChanged):
        publication.publish(inputs)

    Path(paths["rooms"]).write_text(EXPORT_CSVS["rooms"])
    assert publication.publish(PlanInputs.from_csv(spark, **paths)) == list(
        EXPECTED_SHEETS
    )
    assert_sheets_match(tmp_path / "out", *EXPECTED_SHEETS)


def test_json_orc_and_parquet_inputs_produce_same_output_as_csv(spark, paths, tmp_path):
    input_dfs = []
    for path, key, fmt in zip(
        paths.values(),
        ("booking_id", "shift_seq", "room_seq"),
        ("json", "orc", "parquet"),
    ):
        pandas_df = pd.read_csv(path, keep_default_na=False).reset_index(names=key)
        spark.createDataFrame(pandas_df).write.save(str(tmp_path / fmt), fmt)
        input_dfs.append(spark.read.load(str(tmp_path / fmt), fmt))
    run_one_week(PlanInputs.from_sheets(*input_dfs), str(tmp_path / "out"))
    assert_sheets_match(tmp_path / "out", "one_week_plan", "unchecked_rooms")


def test_two_week_job_writes_one_file_per_site_and_sheet(spark, paths, tmp_path):
    main(
        [
            "two-week",
            *(f"--{name}={path}" for name, path in paths.items()),
            f"--output={tmp_path}/out",
        ],
        spark,
    )
    assert_sheets_match(tmp_path / "out", "two_week_rota", "two_week_unchecked")
    assert len(list(tmp_path.glob("out/*/site_id=0/*"))) == 2


def test_one_week_job_writes_one_file_per_site_and_sheet(spark, paths, tmp_path):
    run_one_week(PlanInputs.from_csv(spark, **paths), str(tmp_path / "out"))
    assert_sheets_match(tmp_path / "out", "one_week_plan", "unchecked_rooms")
    assert len(list(tmp_path.glob("out/*/site_id=0/*"))) == 2


def test_distinct_sites_are_not_recomputed_per_sheet(
    spark, paths, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    physical_plans = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        physical_plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    run_one_week(PlanInputs.from_csv(spark, **paths), str(tmp_path / "out"))
    assert_sheets_match(tmp_path / "out", "one_week_plan", "unchecked_rooms")
    # Each sheet requires two scans: one for its rows and one for the sites.
    assert [plan.count("Scan ") for plan in physical_plans] == [2, 2]
    assert not any("Aggregate" in plan for plan in physical_plans)


def test_null_duplicate_and_empty_sites_get_one_header_per_partition(spark, tmp_path):
    base_shift = {
        "day_code": "M",
        "start_text": "2026-01-05 09:00",
        "end_text": "2026-01-05 09:10",
    }
    shifts = [
        base_shift | {"site_id": site_id, "shift_seq": seq}
        for seq, site_id in enumerate([1, None])
    ]
    indexed_rooms = enumerate([(1, "A"), (1, "B"), (2, "A"), (None, "A")])
    rooms = [
        {"site_id": site_id, "room_seq": seq, "room_name": name}
        for seq, (site_id, name) in indexed_rooms
    ]
    bad_shift = {"site_id": 3, "shift_seq": 2}
    tables = write_tables(
        tmp_path / "tables",
        worker_shifts=[*shifts, bad_shift, bad_shift],
        room_listings=rooms * 2,
    )
    run_one_week(PlanInputs.from_tables(spark, tables), str(tmp_path))

    for name, expected_counts in (
        ("one_week_plan", [1, 0, 0, 1]),
        ("unchecked_rooms", [1, 1, 0, 1]),
    ):
        header = EXPECTED_SHEETS[name].splitlines()[0].split(",")
        partitions = [
            read_sheet_rows(partition_dir)
            for partition_dir in sorted((tmp_path / name).glob("site_id=*"))
        ]
        assert [len(rows) - 1 for rows in partitions] == expected_counts
        assert all(rows[0] == header and header not in rows[1:] for rows in partitions)
