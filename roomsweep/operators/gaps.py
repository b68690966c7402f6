"""Range joins between shifts and the gaps between a room's classes.

A shift ends in exactly one gap per room: after the previous busy interval starts (``began``) and no later than the
next one starts (``until``). The room is free if all earlier intervals have ended (``reached``) when the shift starts.

Shifts are grouped into *buckets* by end time, and each gap is joined only to the buckets it overlaps. Counting
never joins individual rooms to shifts: identical gaps collapse into one *shape*, identical shifts into one *period*,
and a bucket that fits entirely within a shape is counted in aggregate. The calendar bounds the cardinality of all three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    lit,
    struct,
)

from roomsweep.functions.times import DAY_SECONDS, HOUR_SECONDS
from roomsweep.operators.availability import MAX_TIMELINE_POSITION
from roomsweep.operators.skew import lookup_join, tiled_join
from roomsweep.workspace import materialize

_GAP_SHAPE_COLUMNS = ["began", "reached", "until"]
_PERIOD_COLUMNS = ["work_from", "work_to"]


def find_free_pairs(shifts: DataFrame, rooms: DataFrame) -> DataFrame:
    """Join each shift interval to the rooms at its site that are free during it. ``rooms`` must have ``busy``."""
    keys = ["site_id"]
    shifts = _with_time_bucket(shifts, DAY_SECONDS)
    gaps = _find_room_gaps(rooms, keys)
    gap_buckets = materialize(
        _join_gaps_to_buckets(gaps, shifts, keys).select(*gaps.columns, "bucket")
    )
    return tiled_join(gap_buckets, shifts, [*keys, "bucket"]).filter(
        _fits_in_gap("work_from", "work_to", "work_to")
    )


def count_free_shifts(
    shifts: DataFrame, rooms: DataFrame, keys: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Add each room's ``free_shifts`` count and ``first_free_shift``, and drop ``busy``.

    Rooms are matched to shift intervals on ``keys``. ``shifts`` is read multiple times.
    """
    aggregations = {"shifts": count("*"), "first_shift": F.min("shift_seq")}
    gaps = materialize(_find_room_gaps(rooms, keys))
    shape_key = [*keys, *_GAP_SHAPE_COLUMNS]
    bucket_matches, period_matches = _match_gap_shapes(
        gaps.select(*shape_key).distinct(),
        _with_time_bucket(shifts, HOUR_SECONDS),
        keys,
        aggregations,
    )
    agg_exprs = F.sum("shifts").alias("shifts"), F.min("first_shift").alias(
        "first_shift"
    )
    shape_totals = (
        bucket_matches.select(*shape_key, *aggregations)
        .union(period_matches.select(*shape_key, *aggregations))
        .groupBy(*shape_key)
        .agg(*agg_exprs)
    )
    return (
        lookup_join(gaps, shape_totals, shape_key, "left")
        .groupBy(*rooms.drop("busy").columns)
        .agg(
            coalesce(F.sum("shifts"), lit(0)).alias("free_shifts"),
            F.min("first_shift").alias("first_free_shift"),
        )
    )


def count_free_rooms(shifts: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add ``free_rooms``, the number of the site's rooms free during each shift interval. ``rooms`` must have ``busy``."""
    keys = ["site_id"]
    bucketed_shifts = _with_time_bucket(shifts, HOUR_SECONDS)
    shapes = _find_room_gaps(rooms, keys).groupBy(*keys, *_GAP_SHAPE_COLUMNS).count()
    result = bucketed_shifts
    for count_column, matches, match_key in zip(
        ("whole", "single"),
        _match_gap_shapes(shapes, bucketed_shifts, keys, {}),
        (["bucket"], _PERIOD_COLUMNS),
    ):
        room_counts = matches.groupBy(*keys, *match_key).agg(
            F.sum("count").alias(count_column)
        )
        result = lookup_join(result, room_counts, [*keys, *match_key], "left").fillna(
            {count_column: 0}
        )
    return result.select(
        *shifts.columns, (col("whole") + col("single")).alias("free_rooms")
    )


def _find_room_gaps(rooms: DataFrame, keys: Sequence[str]) -> DataFrame:
    end_sentinel = struct(
        lit(MAX_TIMELINE_POSITION).alias("busy_from"),
        lit(MAX_TIMELINE_POSITION).alias("busy_to"),
    )
    busy_intervals = rooms.select("*", inline(array_append("busy", end_sentinel))).drop(
        "busy"
    )
    preceding_window = (
        Window.partitionBy(*keys, "room")
        .orderBy("busy_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prev_start, max_prev_end = (
        coalesce(F.max(bound).over(preceding_window), lit(-MAX_TIMELINE_POSITION))
        for bound in ("busy_from", "busy_to")
    )
    # Shifts end after they start, so ``began`` only adds a constraint beyond ``reached`` when a booking is reversed.
    gaps = busy_intervals.withColumns(
        {
            "began": greatest(max_prev_start, max_prev_end),
            "reached": max_prev_end,
            "until": col("busy_from"),
        }
    )
    return gaps.filter(col("began") < col("until")).drop("busy_from", "busy_to")


def _match_gap_shapes(
    shapes: DataFrame,
    shifts: DataFrame,
    keys: Sequence[str],
    aggregations: dict[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Join shapes to the buckets that fit entirely and to the other periods that fit, both with ``aggregations``."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    shape_buckets = _join_gaps_to_buckets(materialize(shapes), shifts, keys, *agg_exprs)
    bucket_fits = _fits_in_gap("first_from", "first_to", "last_to")
    periods = shifts.groupBy(*keys, "bucket", *_PERIOD_COLUMNS).agg(
        lit(0).alias("period"), *agg_exprs
    )
    partial_overlaps = materialize(
        shape_buckets.filter(~bucket_fits).select(*shapes.columns, "bucket")
    )
    period_matches = tiled_join(partial_overlaps, periods, [*keys, "bucket"]).filter(
        _fits_in_gap("work_from", "work_to", "work_to")
    )
    return shape_buckets.filter(bucket_fits), period_matches


def _join_gaps_to_buckets(
    gaps: DataFrame, shifts: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Join each gap to the buckets that may contain a matching shift, with each bucket's min and max bounds."""
    min_max_exprs = (
        agg_fn(f"work_{bound}").alias(f"{prefix}_{bound}")
        for prefix, agg_fn in (("first", F.min), ("last", F.max))
        for bound in ("from", "to")
    )
    buckets = shifts.groupBy(*keys, "bucket").agg(*min_max_exprs, *agg_exprs)
    bucket_arrays = buckets.groupBy(*keys).agg(
        collect_list(struct(*buckets.drop(*keys).columns)).alias("buckets")
    )
    joined = lookup_join(gaps, bucket_arrays, keys).select(
        *gaps.columns, inline("buckets")
    )
    return joined.filter(_fits_in_gap("last_from", "last_to", "first_to"))


def _with_time_bucket(shifts: DataFrame, bucket_seconds: int) -> DataFrame:
    return shifts.withColumn("bucket", floor(col("work_to") / bucket_seconds))


def _fits_in_gap(
    start_column: str, end_after_column: str, end_by_column: str
) -> Column:
    began, reached, until = map(col, _GAP_SHAPE_COLUMNS)
    return (
        (reached <= col(start_column))
        & (began < col(end_after_column))
        & (col(end_by_column) <= until)
    )
