"""Tests that full-timetable reports scale their task count with input size without changing results."""

from uuid import uuid4

from roomsweep.catalog import TABLE_JOBS
from tests.support import assert_matches_sql


def assert_tasks_scale_with_timetable(data, duck, job_name):
    """Assert that a low rows-per-task target gives some stage more tasks than both cores and shuffle partitions."""
    session = data.spark.newSession()
    sc = data.spark.sparkContext
    job_group = uuid4().hex
    min_tasks = 3 * max(
        sc.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions"))
    )
    session.conf.set(
        "spark.roomsweep.taskRows", data.raw("class_bookings").count() // min_tasks
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sc.setJobGroup(job_group, job_name)
    try:
        assert_matches_sql(TABLE_JOBS[job_name](session, data.data_dir), duck, job_name)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        >= min_tasks
    )


def test_hourly_occupancy(data, duck):
    assert_tasks_scale_with_timetable(data, duck, "building_hourly_occupancy")


def test_free_windows(data, duck):
    assert_tasks_scale_with_timetable(data, duck, "free_windows")


def test_term_usage(data, duck):
    assert_tasks_scale_with_timetable(data, duck, "term_room_usage")


def test_busy_blocks(data, duck):
    assert_tasks_scale_with_timetable(data, duck, "busy_blocks")


def test_double_bookings(data, duck):
    assert_tasks_scale_with_timetable(data, duck, "double_bookings")


def test_log_audit(data, duck):
    assert_tasks_scale_with_timetable(data, duck, "check_log_audit")


def test_peak_rooms(data, duck):
    assert_tasks_scale_with_timetable(data, duck, "peak_busy_rooms")
