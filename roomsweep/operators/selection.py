"""The steps of one shift's turn, as joins, aggregates and windows.

``allocate_next_shift`` chains them for one shift per site. ``allocation.allocate_rooms`` gives the
same picks as repeating that for every shift, without a Spark job per shift.

A *candidate* is a row that holds a shift and a listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from roomsweep.config import DEFAULT_CONFIG, URGENT_PRIORITY, PlanConfig
from roomsweep.functions.budget import shift_capacity, shift_minutes
from roomsweep.operators.availability import free_rooms
from roomsweep.operators.listings import ROOM_KEY, is_urgent
from roomsweep.operators.skew import (
    asc_nulls_last,
    find_large_groups,
    find_large_sites,
    lookup_join,
    with_row_number,
)
from roomsweep.workspace import materialize

# The orders in which a zone's listings are tried by the one-week plan and by the two-week rota.
BY_PRIORITY = ("priority", "room_seq")
BY_LOCATION = ("priority", "building", "room", "room_seq")

ZONE_KEY = ["site_id", "zone"]
SHIFT_KEY = ["site_id", "shift_seq"]


def exclude_taken_rooms(rooms: DataFrame, taken: DataFrame) -> DataFrame:
    """The listings whose room name is not in ``taken``. A taken name leaves every zone."""
    return lookup_join(
        rooms, taken.select(*ROOM_KEY).distinct(), ROOM_KEY, "anti"
    ).select(*rooms.columns)


def exclude_taken_in_same_week(candidates: DataFrame, taken: DataFrame) -> DataFrame:
    """The candidates whose room is not in ``taken`` with the same ``iso_week``."""
    key = [*ROOM_KEY, "iso_week"]
    return candidates.join(taken.select(*key).distinct(), key, "anti").select(
        *candidates.columns
    )


def extend_taken(taken: DataFrame, picks: DataFrame) -> DataFrame:
    """The room names that are taken once ``picks`` are made."""
    return taken.select(*ROOM_KEY).unionByName(picks.select(*ROOM_KEY)).distinct()


def compute_zone_scores(
    rooms: DataFrame, threshold: int = URGENT_PRIORITY
) -> DataFrame:
    """Each zone's number of ``listings`` and its ``score``, the number of urgent ones."""
    return rooms.groupBy(*ZONE_KEY).agg(
        count("*").alias("listings"), count_if(is_urgent(threshold)).alias("score")
    )


def rank_zones(scores: DataFrame) -> DataFrame:
    """Add ``zone_rank``: 1 for a site's highest score, with ties in the order of the names."""
    scores = materialize(scores)
    order = [col("score").desc(), "zone"]
    ranked = with_row_number(
        scores, ["site_id"], order, "zone_rank", find_large_sites(scores)
    )
    return ranked.withColumn("zone_rank", col("zone_rank").cast("int"))


def best_zone(scores: DataFrame) -> DataFrame:
    """The ``zone`` of each site that ``rank_zones`` would put first."""
    best = F.min(struct(-col("score"), "zone"))["zone"]
    return scores.groupBy("site_id").agg(best.alias("zone"))


def get_zone_candidates(rooms: DataFrame, chosen: DataFrame) -> DataFrame:
    """The listings of each site's ``chosen`` zone, with the other columns of ``chosen``."""
    return lookup_join(rooms, chosen, ZONE_KEY)


def rank_by_priority(
    candidates: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Rank each group's listings in the order of the one-week plan, as column ``name``."""
    return _with_rank(candidates, keys, BY_PRIORITY, name)


def rank_by_location(
    candidates: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Rank each group's listings in the order of the two-week rota, as column ``name``."""
    return _with_rank(candidates, keys, BY_LOCATION, name)


def keep_first_listing(candidates: DataFrame) -> DataFrame:
    """Keep each shift's first listing of a room name, which is the same one in both orders."""
    first = min_by(struct(*candidates.columns), struct(*BY_PRIORITY))
    return (
        candidates.groupBy(*SHIFT_KEY, "room")
        .agg(first.alias("first"))
        .select("first.*")
    )


def limit_to_time_budget(
    candidates: DataFrame,
    check_minutes: Column | int,
    buffer: Column | int = 0,
    order: Sequence[str] = BY_PRIORITY,
) -> DataFrame:
    """Each shift's first candidates, as many as fit into it, numbered by ``pick_seq``."""
    ranked = _with_rank(materialize(candidates), SHIFT_KEY, order, "pick_seq")
    return ranked.filter(
        col("pick_seq") <= shift_capacity(shift_minutes(buffer), check_minutes)
    )


def allocate_next_shift(
    shift: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    taken: DataFrame,
    config: PlanConfig = DEFAULT_CONFIG,
    order: Sequence[str] = BY_PRIORITY,
) -> DataFrame:
    """The picks of one shift per site: free rooms of the best zone that are not ``taken``."""
    remaining = materialize(exclude_taken_rooms(rooms, taken))
    chosen = shift.join(
        best_zone(compute_zone_scores(remaining, config.urgent_priority)), "site_id"
    )
    candidates = keep_first_listing(get_zone_candidates(remaining, chosen))
    free = free_rooms(candidates, bookings, config.conflict_mode, shifts=shift)
    return limit_to_time_budget(
        free, config.check_minutes, config.buffer_minutes, order
    )


def _with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    ranked = with_row_number(
        rows, keys, asc_nulls_last(*order), name, find_large_groups(rows, keys)
    )
    return ranked.withColumn(name, col(name).cast("int"))
