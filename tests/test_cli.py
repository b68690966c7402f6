"""Tests for CLI commands that operate on Parquet tables."""

from datetime import datetime

import pytest

from roomsweep.cli import main
from roomsweep.dataset import RUN_DATE_SETTING
from roomsweep.streaming.checks import CheckSessions
from tests.support import collect_sorted, write_rows, write_tables

SHIFT_ROW = {
    "shift_seq": 1,
    "site_id": 1,
    "day_code": "M",
    "start_text": "9:00",
    "end_text": "10:00",
}


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "\nbusy_blocks: Each room's unbroken stretches" in capsys.readouterr().out


def test_run_applies_options(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_tables(tmp_path, worker_shifts=[SHIFT_ROW])
    options = [
        "--check-minutes=20",
        "--run-date=2026-02-02",
        f"--data={data_dir}",
        f"--output={tmp_path}",
    ]
    main(["run", "shift_capacity", *options], session)
    result_df = spark.read.parquet(f"{tmp_path}/shift_capacity")
    assert collect_sorted(
        result_df, "iso_week", "one_week_capacity", "two_week_capacity"
    ) == [(6, 3, 6)]
    assert spark.conf.get(RUN_DATE_SETTING, None) is None


def test_follow_processes_available_data_and_stops(spark, tmp_path):
    check = {
        "check_id": 1,
        "site_id": 1,
        "room_name": "A 1",
        "person": "Ana",
        "checked_at": datetime(2026, 1, 5),
    }
    write_rows(tmp_path / "inbox" / "first.parquet", "room_checks", [check, check])
    main(
        [
            "follow",
            "check-rounds",
            f"--inbox={tmp_path}/inbox",
            f"--output={tmp_path}/out",
        ],
        spark,
    )
    assert collect_sorted(
        CheckSessions(spark, f"{tmp_path}/out").read(), "person", "checks"
    ) == [("Ana", 1)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["shift_capacity", "--check-minutes=0"], "at least 1"),
        (["shift_capacity", "--time-factor=nan"], "above 0"),
        (["busy_blocks", "--check-minutes=5"], "does not use the planning constants"),
        (["busy_blocks", "--now=2026-01-07"], "does not use --now"),
    ],
)
def test_run_rejects_invalid_options(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data=in", "--output=out"])
    assert complaint in capsys.readouterr().err
