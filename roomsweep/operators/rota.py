"""Transformations from picks to published assignment and rota records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from roomsweep.functions.budget import first_week_size, week_label
from roomsweep.functions.times import clock_label
from roomsweep.operators.listings import LISTING_COLUMNS
from roomsweep.operators.skew import (
    LargeGroupsHint,
    LargeGroups,
    asc_nulls_last,
    find_large_sites,
    lookup_join,
    with_row_number,
)

_PERSON_DAY_KEY = ["site_id", "person", "day"]


def to_assignment_records(picks: DataFrame, *leading_cols: str) -> DataFrame:
    """Project picks to the published assignment schema, with ``leading_cols`` first."""
    return picks.select(
        *leading_cols,
        "site_id",
        "shift_seq",
        "pick_seq",
        "person",
        "day",
        clock_label(col("start_ts")).alias("shift_start"),
        clock_label(col("end_ts")).alias("shift_end"),
        *LISTING_COLUMNS,
    )


def to_rota_records(picks: DataFrame, large_sites: LargeGroupsHint = ...) -> DataFrame:
    """Split picks over two weeks and number them as a rota. Detecting large sites costs an extra scan."""
    large_sites = find_large_sites(picks, large_sites)
    if large_sites is None:
        # A single shuffle by site serves both the per-worker windows and the line numbering.
        picks = picks.repartition("site_id")
    return sort_rota(
        to_assignment_records(label_weeks(split_weeks(picks, large_sites))), large_sites
    )


def pick_order(picks: DataFrame) -> DataFrame:
    """Add ``pick_order``, the zero-based index of each pick within its site, in allocation order."""
    order_by = ["shift_seq", "pick_seq"]
    numbered = with_row_number(
        picks, ["site_id"], order_by, "pick_order", find_large_sites(picks)
    )
    return numbered.withColumn("pick_order", col("pick_order") - 1)


def compute_daily_load(picks: DataFrame) -> DataFrame:
    """Count picks, shifts and zones per worker and weekday, along with the picks in each week."""
    week1_picks = first_week_size(col("picks"))
    return (
        picks.groupBy(*_PERSON_DAY_KEY, "shift_seq", "zone")
        .agg(count("*").alias("picks"))
        .groupBy(*_PERSON_DAY_KEY)
        .agg(
            F.sum("picks").alias("picks"),
            count("*").alias("shifts"),
            count_distinct("zone").alias("zones"),
        )
        .withColumns(
            {"week1_picks": week1_picks, "week2_picks": col("picks") - week1_picks}
        )
    )


def split_weeks(picks: DataFrame, large_sites: LargeGroupsHint = ...) -> DataFrame:
    """Add ``week_no``: 1 for the first half (rounded up) of a worker's picks on a weekday, otherwise 2.

    Shifts with a null ``person`` are grouped as a single worker.
    """
    large_sites = find_large_sites(picks, large_sites)
    ranked = with_row_number(
        picks, _PERSON_DAY_KEY, ["shift_seq", "pick_seq"], "_place", large_sites
    )
    if large_sites is None:
        ranked = ranked.withColumn(
            "_size", count("*").over(Window.partitionBy(*_PERSON_DAY_KEY))
        )
    else:
        ranked = ranked.withColumn("_pool", struct(*_PERSON_DAY_KEY))
        ranked = lookup_join(
            ranked, ranked.groupBy("_pool").agg(count("*").alias("_size")), ["_pool"]
        )
    week_no = when(col("_place") <= first_week_size(col("_size")), 1).otherwise(2)
    return ranked.select(*picks.columns, week_no.alias("week_no"))


def label_weeks(picks: DataFrame) -> DataFrame:
    """Append ``week_no`` to ``day``, e.g. ``Monday 2``."""
    return picks.withColumn("day", week_label(col("day"), col("week_no")))


def union_weeks(week1: DataFrame, week2: DataFrame) -> DataFrame:
    """Union two separately generated or edited weeks of picks into one labelled rota."""
    week1_df = week1.withColumn("week_no", lit(1))
    week2_df = week2.withColumn("week_no", lit(2))
    return label_weeks(week1_df.unionByName(week2_df))


def sort_rota(rota: DataFrame, large_sites: LargeGroups | None) -> DataFrame:
    """Add ``line_no``, the row number within a site's rota. Days sort alphabetically, so Friday comes first."""
    order_by = asc_nulls_last("person", "day", "priority", "building", "room")
    return with_row_number(rota, ["site_id"], order_by, "line_no", large_sites)
