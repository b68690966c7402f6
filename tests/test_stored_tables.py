"""Tests for tables maintained through upserts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, sha2

from roomsweep import clean_bookings, one_week_plan
from roomsweep.plans.replanning import StoredPlan
from roomsweep.sources.keyed_table import NUM_BUCKETS_CONF, KeyedTable
from roomsweep.sources.markers import MarkerStore
from roomsweep.sources.pruning import MAX_LISTED_SITES, build_site_filter
from roomsweep.warehouse.cleaned import clean_rooms
from roomsweep.warehouse.ledger import CheckLedger
from roomsweep.warehouse.quarantine import quarantine_bad_rows
from roomsweep.warehouse.timetable import Timetable, apply_changes
from tests.support import assert_matches_sql, collect_sorted, write_tables


def split_into_random_batches(df, num_batches):
    """Split rows into random batches to spread duplicates and versions of a key across batches."""
    rows = df.collect()
    Random(0).shuffle(rows)
    return [
        df.sparkSession.createDataFrame(rows[i::num_batches], df.schema)
        for i in range(num_batches)
    ]


def test_upserts_survive_compaction_and_uncommitted_writes(spark, tmp_path):
    def make_df(**values):
        return spark.createDataFrame(list(values.items()), "key string, value int")

    table = KeyedTable(spark, str(tmp_path), ["key"], merge_every=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_df(a=1, b=1, c=1), batch_id=0)
    snapshot_df = table.read()
    make_df(a=99).write.parquet(f"{tmp_path}/0000000001")
    assert collect_sorted(table.read()) == collect_sorted(snapshot_df)

    table.upsert(make_df(b=2), removed=make_df(a=0, b=0))
    table.upsert(make_df(d=3), removed=make_df(c=0))
    assert collect_sorted(table.read()) == [("b", 2), ("d", 3)]
    table.upsert(make_df(a=4))
    table.upsert(make_df(d=5))

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert collect_sorted(reopened.read()) == [("a", 4), ("b", 2), ("d", 5)]
    assert not any("0000000000" in file for file in reopened.read().inputFiles())
    assert reopened.has(0) and not reopened.has(1)
    assert collect_sorted(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_batch_does_not_read_or_rewrite_unaffected_buckets(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set(NUM_BUCKETS_CONF, 16)
    sites = spark.range(100).toDF("site_id")
    target_site = sites.filter("site_id = 7")
    table = KeyedTable(spark, str(tmp_path), ["site_id"], merge_every=2)
    table.upsert(sites.withColumn("value", lit(0)))
    table.upsert(target_site.withColumn("value", lit(1)))
    assert (
        len({file.split("/")[-2] for file in table.read(near=target_site).inputFiles()})
        == 1
    )
    table.upsert(target_site.withColumn("value", lit(2)))
    first_write, *later_writes = (
        list(folder.glob("bucket=*")) for folder in sorted(tmp_path.glob("0*"))
    )
    assert len(first_write) == 16 and [len(buckets) for buckets in later_writes] == [
        1,
        1,
        1,
    ]

    bucket_df = spark.read.parquet(str(later_writes[-1][0])).drop("_removed")
    assert (
        collect_sorted(table.read(near=target_site)) == [(7, 2)]
        and table.read().count() == 100
    )
    for _ in range(2):
        table.upsert(bucket_df.limit(0), removed=bucket_df)
    assert (
        KeyedTable(spark, str(tmp_path), ["site_id"]).read().count()
        == 100 - bucket_df.count()
    )


def with_version_and_noise(df, version):
    return df.withColumns(
        {"version": lit(version), "noise": sha2(concat("id", lit(version)), 256)}
    )


def stored_rows(*folders):
    return sum(
        pq.read_metadata(file).num_rows
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    )


def test_small_batches_across_all_buckets_have_low_write_amplification(spark, tmp_path):
    def make_df(start, step):
        return spark.range(start, 100_000, step, 1).withColumn(
            "site_id", col("id") % 997
        )

    table = KeyedTable(spark, str(tmp_path), ["site_id", "id"], merge_every=8)
    table.upsert(with_version_and_noise(make_df(0, 1), 0))
    for batch in range(1, 33):
        table.upsert(
            with_version_and_noise(make_df(batch % 30, 1000), batch),
            removed=make_df(500, 1000) if batch == 3 else None,
        )
    assert (
        stored_rows(tmp_path) - 100_000 < 4 * 3300
        and len(table.live_folders()) == 2 * 8
    )

    reopened = KeyedTable(spark, str(tmp_path), table.key)
    assert collect_sorted(reopened.read().groupBy("version").count()) == [
        (0, 96_900),
        *((version, 100) for version in range(3, 33)),
    ]
    assert sorted(reopened.live_folders()) == sorted(table.live_folders())


@pytest.mark.parametrize(("changed", "scans"), [(20_000, 3), (100, 5)])
def test_each_run_is_scanned_once_unless_oldest_holds_most_data(
    spark, tmp_path, changed, scans
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version, num_rows in enumerate((20_000, changed, changed)):
        table.upsert(with_version_and_noise(spark.range(0, num_rows, 1, 1), version))
    assert (
        table.read()._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        == scans
    )
    assert (
        table.read().count() == 20_000
        and table.read().filter("version = 2").count() == changed
    )


@pytest.mark.parametrize("untouched", [0, 20_000])
def test_null_duplicate_and_deleted_keys_read_consistently_across_run_sizes(
    spark, tmp_path, untouched
):
    def make_df(version, *ids):
        return spark.createDataFrame(
            [(1, row_id, version) for row_id in ids],
            "site_id long, id long, version int",
        ).coalesce(1)

    table = KeyedTable(spark, str(tmp_path), ["site_id", "id"])
    unchanged_df = spark.range(untouched).selectExpr("1L", "id + 10", "0")
    table.upsert(make_df(0, None, None, 1, 1, 2, 2, 3).union(unchanged_df).coalesce(1))
    table.upsert(make_df(1, None, 2, 4, 4))
    table.upsert(make_df(2))
    table.upsert(make_df(3, None, 5), removed=make_df(3, 3))
    expected = [(1, 0), (1, 0), (2, 1), (4, 1), (5, 3), (None, 0), (None, 0), (None, 3)]
    assert (
        collect_sorted(table.read().filter("id IS NULL OR id < 10"), "id", "version")
        == expected
    )


def test_bucket_is_fully_compacted_when_changes_reach_half_its_size(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 1).withColumn("site_id", col("id") % 40)
    table = KeyedTable(spark, str(tmp_path), ["site_id", "id"], merge_every=1)
    table.upsert(with_version_and_noise(df, 0))
    table.upsert(
        with_version_and_noise(df.filter("id < 6000"), 1),
        removed=df.filter("id >= 19000"),
    )
    assert stored_rows(*table.live_folders()) == 27_000
    table.upsert(with_version_and_noise(df.filter("id BETWEEN 3000 AND 8999"), 2))
    assert stored_rows(*table.live_folders()) == 19_000
    assert collect_sorted(table.read().groupBy("version").count()) == [
        (0, 10_000),
        (1, 3000),
        (2, 6000),
    ]


@pytest.mark.parametrize("first_rows", [6000, 600])
def test_skewed_site_is_distributed_across_all_buckets(
    spark, tmp_path, limit_groups, first_rows
):
    limit_groups(1000)
    df = spark.range(0, 6000, 1, 1).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100 + 1) AS site_id"
    )
    table = KeyedTable(spark, str(tmp_path), ["site_id", "id"], merge_every=1)
    table.upsert(with_version_and_noise(df.filter(f"id < {first_rows}"), 0))
    table.upsert(with_version_and_noise(df.filter(f"id >= {first_rows}"), 0))
    assert max(map(stored_rows, table.live_folders())) < 1300

    table, key_df = KeyedTable(spark, str(tmp_path), table.key), df.filter("id = 3")
    table.upsert(with_version_and_noise(key_df, 1), removed=df.filter("id = 6"))
    assert collect_sorted(
        table.read(near=key_df).groupBy("site_id", "version").count()
    ) == [(0, 0, 1998), (0, 1, 1)]
    assert (
        len({file.split("/")[-2] for file in table.read_keys(key_df).inputFiles()}) == 1
    )
    assert (
        collect_sorted(table.read_keys(key_df).join(key_df, table.key), "version")
        == [(1,)]
        and table.read().count() == 5999
    )


def test_buckets_are_pruned_regardless_of_batch_site_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["site_id"])
    table.upsert(spark.range(16_000).toDF("site_id"))
    bucket_df = spark.read.parquet(table.live_folders()[0])
    assert table.read(near=bucket_df).count() == bucket_df.count() > MAX_LISTED_SITES


def test_commits_are_relisted_only_after_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    table, other_writer = (KeyedTable(spark, str(tmp_path), ["id"]) for _ in range(2))
    table.upsert(spark.range(1), batch_id=0)
    listings, original_names = [], MarkerStore.names

    def record_listing(markers):
        listings.append(original_names(markers))
        return listings[-1]

    monkeypatch.setattr(MarkerStore, "names", record_listing)
    table.upsert(spark.range(1, 2), batch_id=1)
    assert (
        table.exists() and table.has(1) and collect_sorted(table.read()) == [(0,), (1,)]
    )
    assert not any("0000000000-batch-0" in listing for listing in listings)

    other_writer.upsert(spark.range(0), batch_id=2)
    other_writer.upsert(spark.range(2, 3), batch_id=3)
    assert table.has(3) and collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_lookup_pushes_down_filter_to_skip_older_rows(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["id", "week"])
    for week in range(3):
        table.upsert(spark.range(3).withColumn("week", lit(week)))
    matched_df = table.read_matching(
        spark.createDataFrame([(1, 2)], "id long, week int"), since="week"
    )
    matched_df.explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert scans and all("GreaterThanOrEqual(week,2)" in scan for scan in scans)
    assert collect_sorted(matched_df) == [(1, 2)]


@pytest.mark.parametrize("sites", [0, 3, 1500])
def test_site_filter_keeps_exactly_the_given_sites(spark, sites):
    site_filter = build_site_filter(spark.range(sites).toDF("site_id"))
    assert collect_sorted(site_filter(spark.range(2000).toDF("site_id"))) == [
        (site,) for site in range(sites)
    ]


def test_timetable_merge_is_order_independent_and_idempotent(data, duck, tmp_path):
    timetable = Timetable(data.spark, str(tmp_path))
    timetable.create(data.raw("class_bookings"))
    first, second, third = split_into_random_batches(data.raw("booking_changes"), 3)
    for batch in (third, first, second, first):
        timetable.merge(batch)
    assert_matches_sql(timetable.read(), duck, "merge_booking_changes")


def test_ledger_handles_out_of_order_and_duplicate_batches(data, duck, tmp_path):
    ledger = CheckLedger(data.spark, str(tmp_path))
    first, second = split_into_random_batches(data.raw("room_checks"), 2)
    for batch in (second, first, second):
        ledger.extend(batch)
    assert_matches_sql(ledger.read(), duck, "extend_taken")


def test_replanning_writes_only_changed_sites_and_matches_full_recompute(
    data, tmp_path
):
    plan = StoredPlan(data.spark, str(tmp_path))
    plan.create(data.shifts, data.rooms, data.bookings)
    changes = data.raw("booking_changes").filter(col("site_id") == 0)
    bookings = clean_bookings(apply_changes(data.raw("class_bookings"), changes))

    diff_df = plan.replan(changes, data.shifts, data.rooms, bookings)
    expected_df = one_week_plan(data.shifts, data.rooms, bookings)
    assert set(collect_sorted(diff_df, "site_id")) == {(0,)}
    assert set(
        collect_sorted(data.spark.read.parquet(f"{tmp_path}/0000000001"), "site_id")
    ) == {(0,)}
    assert collect_sorted(plan.read()) == collect_sorted(expected_df)


def test_rerun_overwrites_cleaned_table(data, tmp_path):
    counts = [
        clean_rooms(data.spark, data.data_dir, str(tmp_path)).count() for _ in range(2)
    ]
    assert counts == [data.spark.read.parquet(f"{tmp_path}/rooms").count()] * 2


def test_quarantine_stores_raw_values_and_counts(spark, tmp_path):
    valid_row = {
        "site_id": 1,
        "room_seq": 1,
        "room_name": "A 1",
        "zone_name": "x",
        "priority_text": "1",
    }
    invalid_row = valid_row | {"room_seq": 2, "zone_name": " ", "priority_text": "high"}
    quarantine_bad_rows(
        spark,
        write_tables(tmp_path, room_listings=[valid_row, invalid_row]),
        str(tmp_path),
    )
    [row] = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert (
        row.reasons == ["no_zone", "bad_priority"]
        and '"priority_text":"high"' in row.cells
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/quarantine_counts")) == [
        ("room_listings", 1, 2, 1)
    ]
