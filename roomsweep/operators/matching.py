"""Exact maximum bipartite matching between a site's shifts and rooms.

Sites that fit in one task are matched locally. Larger sites are hash-partitioned and matched per partition,
which gives a near-maximum matching that is then completed with augmenting paths found using joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    min_by,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from roomsweep.kernels.matching import seat_rooms
from roomsweep.operators.gaps import find_free_pairs
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.operators.selection import SHIFT_KEY
from roomsweep.operators.skew import (
    cogroup_by_keys,
    find_large_groups,
    get_group_limit,
    lookup_join,
    with_row_number,
)
from roomsweep.workspace import materialize

# A task stores one bit per shift-room pair. This many pairs count as one row when sizing partitions.
_PAIRS_PER_ROW = 100


def maximum_matching(
    shifts: DataFrame, rooms: DataFrame, group_limit: int | None = None
) -> DataFrame:
    """Return each room with its ``seat``: the ``shift_seq`` it is matched to, or null if unmatched.

    ``shifts`` holds intervals with a ``capacity``, and ``rooms`` has one row per room name with its ``busy``
    intervals. Both are read multiple times. A task receives up to ``group_limit`` rows (by default the session's
    group limit), which may affect which of several maximum matchings is returned.
    """
    shifts = shifts.select(*SHIFT_KEY, "capacity", "work_from", "work_to")
    rooms = rooms.select(*ROOM_KEY, "busy")
    partition_counts = _count_required_partitions(
        shifts, rooms, group_limit or get_group_limit(shifts.sparkSession)
    )
    if partition_counts.isEmpty():
        return _match_cogroups(shifts, rooms, ["site_id"])

    def with_partition_id(df: DataFrame, hash_column: str) -> DataFrame:
        partition_id = pmod(xxhash64(hash_column), coalesce("parts", lit(1)))
        return df.join(partition_counts, "site_id", "left").withColumn(
            "part", partition_id
        )

    partition_counts = materialize(partition_counts)
    initial_matching = _match_cogroups(
        with_partition_id(shifts, "shift_seq"),
        with_partition_id(rooms, "room"),
        ["site_id", "part"],
    )
    initial_matching = materialize(initial_matching)
    shifts = materialize(shifts.join(partition_counts, "site_id", "semi"))
    augmented = materialize(
        initial_matching.join(partition_counts, "site_id", "semi").join(rooms, ROOM_KEY)
    )
    while (reassignments := _find_augmenting_paths(shifts, augmented)) is not None:
        updated = augmented.join(reassignments, ROOM_KEY, "left").withColumn(
            "seat", coalesce("taker", "seat")
        )
        augmented = materialize(updated.drop("taker"))
    return initial_matching.join(partition_counts, "site_id", "anti").unionByName(
        augmented.drop("busy")
    )


def _count_required_partitions(
    shifts: DataFrame, rooms: DataFrame, group_limit: int
) -> DataFrame:
    """Return the sites that are too large for one task, with the number of partitions (``parts``) each needs."""
    shift_counts = shifts.groupBy("site_id").agg(
        count("*").cast("double").alias("shifts")
    )
    room_counts = rooms.groupBy("site_id").agg(
        count("*").alias("rooms"), F.sum(size("busy")).alias("spans")
    )
    partitions_by_rows = (col("shifts") + col("rooms") + col("spans")) / group_limit
    partitions_by_pairs = sqrt(
        col("shifts") * col("rooms") / (_PAIRS_PER_ROW * group_limit)
    )
    num_partitions = ceil(greatest(partitions_by_rows, partitions_by_pairs)).alias(
        "parts"
    )
    return (
        shift_counts.join(room_counts, "site_id")
        .select("site_id", num_partitions)
        .filter(col("parts") > 1)
    )


def _match_cogroups(shifts: DataFrame, rooms: DataFrame, keys: list[str]) -> DataFrame:
    schema = "site_id bigint, room string, seat bigint"
    return cogroup_by_keys(shifts, rooms, keys).applyInArrow(seat_rooms, schema)


def _find_augmenting_paths(shifts: DataFrame, rooms: DataFrame) -> DataFrame | None:
    """Return rooms with a new shift (``taker``) that together enlarge the matching, or None if it is maximum.

    In an augmenting path, a shift with spare capacity takes a room, that room's previous shift takes another,
    and so on until an unmatched room is reached. A backward pass over the BFS layers counts how many rooms each
    shift can replace, and a forward pass selects which are reassigned. Many paths are processed at once.
    """
    assigned_counts = rooms.groupBy("site_id", col("seat").alias("shift_seq")).count()
    spare_capacity = col("capacity") - coalesce("count", lit(0))
    vacancies = shifts.join(assigned_counts, SHIFT_KEY, "left").select(
        *SHIFT_KEY, spare_capacity.alias("count")
    )
    vacancies = materialize(vacancies.filter(col("count") > 0))

    candidate_layers: list[DataFrame] = []
    for layer in reversed(_layers(shifts, rooms, vacancies)):
        candidates = layer.filter(isnull("seat"))
        if candidate_layers:
            candidates = candidates.unionByName(
                _limit_rooms_per_shift(
                    layer, "seat", _count_rooms_by_shift(candidate_layers[-1], "taker")
                )
            )
        candidate_layers.append(materialize(candidates))
    if not candidate_layers or candidate_layers[-1].isEmpty():
        return None

    reassignments = candidate_layers[0].limit(0)
    for layer in reversed(candidate_layers):
        accepted = materialize(_limit_rooms_per_shift(layer, "taker", vacancies))
        reassignments = reassignments.unionByName(accepted)
        vacancies = _count_rooms_by_shift(accepted, "seat")
    return reassignments.select(*ROOM_KEY, "taker")


def _layers(
    shifts: DataFrame, rooms: DataFrame, vacancies: DataFrame
) -> list[DataFrame]:
    """Build BFS layers from the shifts with spare capacity. Each room is visited once and gets one ``taker``.

    A site's search stops at the first layer that contains an unmatched room.
    """
    is_unmatched = isnull("seat")
    layers = []
    frontier = vacancies.join(rooms.filter(is_unmatched), "site_id", "semi")
    while True:
        frontier_shifts = shifts.join(frontier, SHIFT_KEY, "semi")
        shifts = shifts.join(frontier, SHIFT_KEY, "anti")
        layer = materialize(
            find_free_pairs(materialize(frontier_shifts), rooms)
            .groupBy(*ROOM_KEY, "seat")
            .agg(_shift_tiebreaker().alias("taker"))
        )
        if layer.isEmpty():
            return layers
        layers.append(layer)
        shifts = materialize(shifts)
        rooms = materialize(rooms.join(layer, ROOM_KEY, "anti"))
        rooms_to_expand = layer.join(
            layer.filter(is_unmatched).select("site_id").distinct(), "site_id", "anti"
        )
        frontier = _count_rooms_by_shift(rooms_to_expand, "seat")


def _shift_tiebreaker() -> Column:
    """Choose a shift by hash to spread rooms evenly, so that many augmenting paths can be processed at once."""
    return min_by("shift_seq", xxhash64("shift_seq", "room"))


def _count_rooms_by_shift(rooms: DataFrame, shift_column: str) -> DataFrame:
    return rooms.groupBy("site_id", col(shift_column).alias("shift_seq")).count()


def _limit_rooms_per_shift(
    rooms: DataFrame, shift_column: str, quotas: DataFrame
) -> DataFrame:
    """For each shift in ``shift_column``, keep as many of its rooms as its quota allows."""
    keys = ["site_id", shift_column]
    ranked = with_row_number(
        rooms, keys, ["room"], "rank", find_large_groups(rooms, keys)
    )
    with_quotas = lookup_join(
        ranked, quotas.withColumnRenamed("shift_seq", shift_column), keys
    )
    return with_quotas.filter(col("rank") <= col("count")).select(*rooms.columns)
