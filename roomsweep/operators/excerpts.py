"""Multi-pass allocation for sites that are too large for one task.

A site's next few turns can only draw from its top-ranked zones and the heads of their queues. Each pass
selects that subset, at most a few times the group limit in size, and allocates from it for as long as the
result provably matches allocating from the full site. The full site is only ever scanned and aggregated.

The subset always includes the zone of the turn at the cursor and the first rooms that are free for that turn,
so every pass makes progress. Unassigned rooms are carried forward, so no pass rereads older passes' assignments.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from roomsweep.kernels.turns import CURSOR_TYPE, QUEUE_ORDER, DispatchCursor
from roomsweep.operators.availability import always_busy, is_free
from roomsweep.operators.skew import (
    asc_nulls_last,
    broadcast_if_small,
    find_large_groups,
    get_group_limit,
    lookup_join,
    with_row_number,
    with_running_total,
)
from roomsweep.workspace import materialize, new_scratch_path

AllocateFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def allocate_in_passes(
    turns: DataFrame,
    queues: DataFrame,
    unit: list[str],
    order_by: Sequence[str],
    fallback: bool,
    allocate_fn: AllocateFn,
) -> DataFrame:
    """Compute ``allocate_fn(turns, queues, order_by)`` without loading an entire ``unit`` group into one task."""
    spark = turns.sparkSession
    turns = materialize(
        with_row_number(
            turns, unit, order_by, "turn_rank", find_large_groups(turns, unit)
        )
    )
    queues = _with_weights(queues, unit)

    initial_cursor = struct(*map(lit, asdict(DispatchCursor()).values())).cast(
        from_arrow_type(CURSOR_TYPE)
    )
    turn_counts = materialize(turns.groupBy(*unit).agg(count("*").alias("turn_count")))
    cursors = turn_counts.withColumn("cursor", initial_cursor)
    reader = spark.read.schema(
        allocate_fn(turns.limit(0), queues.limit(0), order_by).schema
    )
    output_paths, latest_output = [], reader.parquet()

    while num_pending := cursors.count():
        cursors = broadcast_if_small(cursors, num_pending)
        queues = materialize(
            queues.join(cursors, unit, "semi").join(
                latest_output, [*unit, "room"], "anti"
            )
        )
        next_turns = _get_next_turns(turns, cursors, unit)
        slots = broadcast_if_small(_get_slots_at_cursor(next_turns, unit), num_pending)
        unassigned_rooms = queues.join(slots, unit).withColumn("is_free", is_free())
        zones = materialize(_select_top_zones(unassigned_rooms, unit, fallback))
        lead_zones = zones.where("is_lead").select(
            *unit, col("zone").alias("lead_zone")
        )
        next_turns = next_turns.join(lead_zones, unit, "left").withColumn(
            "cursor", col("cursor").withField("zone", col("lead_zone"))
        )

        output_paths.append(new_scratch_path(spark, "played"))
        allocate_fn(
            next_turns,
            _take_queue_heads(unassigned_rooms, zones, unit),
            ["turns_ahead"],
        ).write.parquet(output_paths[-1])
        latest_output = reader.parquet(output_paths[-1])
        cursors = latest_output.select(*unit, "cursor").dropna().join(turn_counts, unit)
    return reader.parquet(*output_paths).where(col("cursor").isNull())


def _get_zone_limit(df: DataFrame) -> int:
    return max(2, math.isqrt(get_group_limit(df.sparkSession)))


def _with_weights(queues: DataFrame, unit: list[str]) -> DataFrame:
    """Add ``weight``: the number of rows a room adds to a subset, counting its busy intervals and all its zones."""
    zone_counts = queues.groupBy(*unit, "room").agg(count("*").alias("listed_zones"))
    weight = size("busy") + least("listed_zones", lit(_get_zone_limit(queues)))
    return lookup_join(queues, zone_counts, [*unit, "room"]).withColumn(
        "weight", weight
    )


def _get_next_turns(turns: DataFrame, cursors: DataFrame, unit: list[str]) -> DataFrame:
    turns_ahead = pmod(col("turn_rank") - 1 - col("cursor.step"), col("turn_count"))
    return (
        turns.join(cursors, unit)
        .withColumn("turns_ahead", turns_ahead)
        .where(col("turns_ahead") < get_group_limit(turns.sparkSession))
    )


def _get_slots_at_cursor(next_turns: DataFrame, unit: list[str]) -> DataFrame:
    offset = col("cursor.slot") * (col("slot_to") - col("work_from"))
    return next_turns.where(col("turns_ahead") == 0).select(
        *unit,
        col("cursor.zone").alias("begun_zone"),
        (col("work_from") + offset).alias("work_from"),
        (col("slot_to") + offset).alias("work_to"),
    )


def _select_top_zones(
    unassigned_rooms: DataFrame, unit: list[str], fallback: bool
) -> DataFrame:
    """Select the zones for this pass, with their full totals and their row quota (``share``).

    ``is_lead`` flags the zone of the turn at the cursor. Any excluded zones rank
    below the one flagged ``is_last_zone``.
    """
    zones = unassigned_rooms.groupBy(*unit, "zone", "begun_zone").agg(
        F.sum("urgent_listings").alias("zone_score"),
        count("*").alias("zone_rooms"),
        F.sum("weight").alias("zone_weight"),
        bool_or("is_free").alias("has_free"),
    )
    is_lead_candidate = coalesce(
        col("zone") == col("begun_zone"), col("has_free") if fallback else lit(True)
    )
    best_zone = F.min(struct(-col("zone_score"), "zone"))["zone"]
    lead_zones = (
        zones.where(is_lead_candidate)
        .groupBy(*unit)
        .agg(best_zone.alias("zone"), lit(True).alias("is_lead"))
    )

    rank = row_number().over(
        Window.partitionBy(*unit).orderBy(desc("is_lead"), desc("zone_score"), "zone")
    )
    return (
        zones.join(lead_zones, [*unit, "zone"], "left")
        .withColumn("rank", rank)
        .where(col("rank") <= _get_zone_limit(zones))
        .transform(_with_row_quotas, unit)
        .select(
            *unit,
            "zone",
            "zone_score",
            "zone_rooms",
            "is_lead",
            (col("rank") == _get_zone_limit(zones)).alias("is_last_zone"),
            "share",
        )
    )


def _with_row_quotas(zones: DataFrame, unit: list[str]) -> DataFrame:
    """Add ``share``, each zone's row quota based on expected usage. This affects only performance.

    While urgent rooms are free, turns reduce the highest zone scores to a common level. Once the scores
    stop decreasing, turns either drain the top zones in order or alternate between many zones.
    """
    row_budget = get_group_limit(zones.sparkSession)
    score = col("zone_score")
    weight = col("zone_weight")
    unit_window = Window.partitionBy(*unit)
    score_window = unit_window.orderBy(score.desc(), "zone")
    weight_window = unit_window.orderBy(weight, "zone")

    score_budget = (
        F.sum(score).over(unit_window) * row_budget / F.sum(weight).over(unit_window)
    )
    zones = zones.withColumns(
        {
            "level": (F.sum(score).over(score_window) - score_budget)
            / count("*").over(score_window),
            # Each zone's even share of the budget that remains after including all smaller zones in full.
            "even": (row_budget - F.sum(weight).over(weight_window) + weight)
            / (count("*").over(unit_window) - count("*").over(weight_window) + 1),
        }
    )
    levelling_quota = weight * try_divide(
        score - F.max("level").over(unit_window), score
    )
    draining_quota = (
        row_budget - F.sum(weight).over(unit_window.orderBy("rank")) + weight
    )
    quota = greatest(levelling_quota, draining_quota, F.max("even").over(unit_window))
    return zones.withColumn("share", least(quota, lit(row_budget / 2)))


def _take_queue_heads(
    unassigned_rooms: DataFrame, zones: DataFrame, unit: list[str]
) -> DataFrame:
    """Take each zone's first rooms up to its quota, separately for rooms that are free and busy at the cursor.

    ``is_cut`` flags the room after which its queue may be truncated. A selected room keeps its rows
    in every selected zone, because assigning it lowers all of their scores.
    """
    rooms = materialize(
        unassigned_rooms.join(broadcast_if_small(zones, zones.count()), [*unit, "zone"])
    )
    queue_key = [*unit, "zone", "is_free"]
    order_by = asc_nulls_last(*QUEUE_ORDER)
    large_groups = find_large_groups(rooms, queue_key)
    rooms = with_running_total(
        rooms, queue_key, order_by, col("weight"), "reach", large_groups
    )
    within_quota = col("reach") - col("weight") <= col("share")
    # Rows beyond the quota are only needed for scoring, so they don't need a copy of the room's busy intervals.
    flagged = rooms.withColumns(
        {
            "is_cut": within_quota & (col("reach") > col("share")),
            "busy": when(within_quota, col("busy")).otherwise(always_busy()),
        }
    )
    return flagged.join(
        rooms.where(within_quota).select(*unit, "room"), [*unit, "room"], "semi"
    )
