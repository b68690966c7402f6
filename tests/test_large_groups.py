"""Tests that skew handling preserves results, using a low group limit to trigger it on small inputs."""

from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from roomsweep import Dataset
from roomsweep.catalog import TABLE_JOBS
from roomsweep.operators.allocation import AllocationProblem
from roomsweep.operators.skew import (
    find_large_groups,
    lookup_join,
    with_running_total,
    tiled_join,
)
from roomsweep.plans.standard import pick_sequence
from roomsweep.sources.sheets import write_unchecked
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    read_sheet_rows,
    collect_sorted,
    write_tables,
)


@pytest.fixture(scope="module")
def few_shifts(spark, tmp_path_factory):
    """Return a two-site edge case dataset with few enough shifts to plan in a few passes."""
    tables = generate_edge_case_tables(seed=3, sites=(1, 2))
    tables["worker_shifts"] = (
        tables["worker_shifts"][:9] + tables["worker_shifts"][24:28]
    )
    tables["room_listings"] = (
        tables["room_listings"][:36] + tables["room_listings"][70:76]
    )
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("few"), **tables))


@pytest.mark.parametrize(
    "name",
    [
        "shift_outcomes",
        "configured_plans",
        "fallback_zone_plan",
        "between_classes_plan",
        "weeks_to_cover",
    ],
)
def test_multi_pass_plan_matches_reference_sql(few_shifts, limit_groups, name):
    limit_groups(25)
    plan = TABLE_JOBS[name](few_shifts.spark, few_shifts.data_dir)
    assert_matches_sql(plan, connect_duckdb(few_shifts.data_dir), name)


@pytest.mark.parametrize(
    "name",
    [
        "booking_history",
        "double_bookings",
        "fault_episodes",
        "misplaced_buildings",
        "overdue_rooms",
        "proximity_clusters",
        "room_free_shifts",
        "room_occupancy",
        "room_pick_order",
        "shift_attendance",
        "shift_conflicts",
        "zone_spread",
    ],
)
def test_job_with_split_groups_matches_reference_sql(data, duck, limit_groups, name):
    limit_groups(4)
    assert_matches_sql(TABLE_JOBS[name](data.spark, data.data_dir), duck, name)


def test_task_input_is_bounded_for_large_site(
    spark, tmp_path, limit_groups, monkeypatch
):
    # The first 600 rooms of the only zone are booked all morning, far more than fit in one pass's queue slice.
    site, limit = {"site_id": 1}, 100
    rooms = [
        site | {"room_seq": i, "room_name": f"A {i}", "priority_text": "1"}
        for i in range(2000)
    ]
    morning_booking = {
        "status": "Confirmed",
        "day_code": "Mon",
        "date_text": "2026-01-05",
    }
    morning_booking |= {"start_text": "8:00 AM", "end_text": "12:00 PM"}
    bookings = [
        site | morning_booking | {"booking_id": i, "locations": f"A {i}"}
        for i in range(600)
    ]
    shifts = [
        site | {"shift_seq": i, "day_code": "M", "start_text": start, "end_text": end}
        for i, (start, end) in enumerate(
            [("0:00", "23:50"), ("13:00", "14:00"), ("9:00", "10:00")]
        )
    ]
    data_dir = write_tables(
        tmp_path, room_listings=rooms, class_bookings=bookings, worker_shifts=shifts
    )

    queue_sizes = []
    original_in_tasks = AllocationProblem._in_tasks

    def record_queue_size(problem, turns, queues, order):
        queue_sizes.append(queues.count())
        return original_in_tasks(problem, turns, queues, order)

    monkeypatch.setattr(AllocationProblem, "_in_tasks", record_queue_size)
    limit_groups(limit)
    assert_matches_sql(
        pick_sequence(spark, data_dir), connect_duckdb(data_dir), "pick_sequence"
    )
    assert 0 < max(queue_sizes) <= 2 * limit


def test_only_large_sheets_are_split_into_multiple_files(spark, tmp_path, limit_groups):
    limit_groups(100)
    site_col = (col("id") < 20).cast("long").alias("site_id")
    report = spark.range(500).select(
        site_col, (-col("id")).alias("line_no"), col("id").cast("string").alias("room")
    )
    write_unchecked(report, str(tmp_path), sites=spark.range(2, 3).toDF("site_id"))
    for site_id, rooms in enumerate([range(499, 19, -1), range(19, -1, -1), []]):
        partition_dir = tmp_path / f"site_id={site_id}"
        assert [row[0] for row in read_sheet_rows(partition_dir)] == [
            "room",
            *map(str, rooms),
        ]
        assert (len(list(partition_dir.glob("*.csv"))) > 1) == (site_id == 0)


def test_running_total_with_skewed_null_key(spark, limit_groups):
    limit_groups(100)
    rng = Random(0)
    rows = [
        (rng.choice([None, None, "a", str(i % 40)]), i, rng.randrange(9))
        for i in range(900)
    ]
    input_df = spark.createDataFrame(rows, "key string, at int, value int")
    large_groups = find_large_groups(input_df, ["key"])
    totals_df = with_running_total(
        input_df, ["key"], [desc("at")], col("value"), "total", large_groups
    )
    expected = [
        (i, sum(row[2] for row in rows[i:] if row[0] == key)) for key, i, _ in rows
    ]
    assert large_groups.groups.count() == 2
    assert collect_sorted(totals_df, "at", "total") == expected


def test_tiled_join_distributes_skewed_key_across_partitions(spark, limit_groups):
    limit_groups(400)
    left, right = (
        spark.range(300).select(lit(1).alias("key"), col("id").alias(side))
        for side in "ab"
    )
    pairs = tiled_join(left, right, ["key"])
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs.distinct().count() == 300 * 300
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_join_allows_aqe_skew_join_optimization(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(50_000).withColumn(
        "key", when(col("id") % 20 == 0, col("id")).otherwise(0)
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
