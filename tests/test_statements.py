"""Tests that every job with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from roomsweep import one_week_plan, two_week_rota, unchecked_rooms
from roomsweep.catalog import TABLE_JOBS
from tests.support import STATEMENTS, assert_matches_sql


@pytest.mark.parametrize("name", [name for name in TABLE_JOBS if name in STATEMENTS])
def test_job_matches_reference_sql(data, duck, name):
    assert_matches_sql(TABLE_JOBS[name](data.spark, data.data_dir), duck, name)


@pytest.mark.parametrize(
    ("plan", "report"),
    [(one_week_plan, "unchecked_rooms"), (two_week_rota, "two_week_unchecked")],
)
def test_standard_plan_matches_reference_sql(data, duck, plan, report):
    picks_df = plan(data.shifts, data.rooms, data.bookings)
    assert_matches_sql(picks_df, duck, plan.__name__)
    assert_matches_sql(unchecked_rooms(data.rooms, picks_df), duck, report)
