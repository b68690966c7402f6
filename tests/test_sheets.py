"""Tests for writing and reading CSV sheets partitioned by site."""

import pyarrow as pa

from roomsweep.kernels.files import write_site_files
from roomsweep.sources import sheets
from roomsweep.sources.markers import MarkerStore

# Synthetic values that require CSV quoting or could be lost in serialization.
EDGE_CASE_CELLS = [
    None,
    "",
    " pad ",
    "a,b",
    'a 5" nail',
    '"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash",
    "#1",
    "Île \U0001d400",
]


def read_partition_files(output_dir):
    return sorted(
        (file.parent.name, file.read_bytes())
        for file in output_dir.glob("site_id=*/*.csv")
    )


def test_local_write_produces_one_file_per_site_and_matches_other_stores(
    spark, tmp_path, monkeypatch
):
    rows = [
        (site, -i, cell, cell, "z", i, cell)
        for site in (None, -1, 2)
        for i, cell in enumerate(EDGE_CASE_CELLS)
    ]
    report_df = spark.createDataFrame(
        rows, ["site_id", "line_no", *sheets.UNCHECKED_HEADERS]
    )
    sites_df = spark.range(3).toDF("site_id")
    local_dir = tmp_path / "on disk 100%"
    store_dir = tmp_path / "store"
    sheets.write_unchecked(report_df, str(local_dir), spark.range(5).toDF("site_id"))
    sheets.write_unchecked(report_df, f"file:{local_dir}", sites_df)
    monkeypatch.setattr(MarkerStore, "mounted_path", lambda marker_store: None)
    sheets.write_unchecked(report_df, str(store_dir), sites_df)
    assert read_partition_files(local_dir) == read_partition_files(store_dir)
    assert (
        len(list(local_dir.glob("site_id=*/*")))
        == len(read_partition_files(store_dir))
        == 5
    )
    assert (local_dir / "_SUCCESS").exists()


def test_task_retry_does_not_duplicate_lines(tmp_path):
    lines = pa.table({"site": ["1", "1", "1", "2"], "line": list("abcd")})
    for _ in range(2):
        write_site_files(lines.to_batches(2), str(tmp_path))
    assert read_partition_files(tmp_path) == [
        ("site_id=1", b"a\nb\nc\n"),
        ("site_id=2", b"d\n"),
    ]


def test_partition_discovery_does_not_launch_one_task_per_site(spark, tmp_path):
    sc = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    num_sites = 40 + sc.defaultParallelism
    original_value = spark.conf.get(conf_key)
    sheets.write_unchecked(
        spark.range(num_sites).selectExpr(
            "id AS site_id", "1 AS line_no", "'A' AS room"
        ),
        str(tmp_path),
    )
    sc.setJobGroup(tmp_path.name, "listing")
    try:
        sheets_df = sheets.read_sheets(spark, str(tmp_path), sheets.UNCHECKED_HEADERS)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.site_id for row in sheets_df.collect()) == list(range(num_sites))
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(tmp_path.name)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= sc.defaultParallelism
    )
    assert spark.conf.get(conf_key) == original_value
