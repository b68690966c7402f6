"""Reassignment of an absent worker's rooms, leaving all other workers' picks unchanged.

Each room to reassign is a cover *request* (or offer), and a shift with spare capacity is a *helper*. Matching is
first-fit, so earlier helpers never depend on later ones. Requests are therefore partitioned into *chunks* and helpers
into *blocks*, and each chunk's unmatched requests are tried against one block per iteration. A typical site has one
chunk and one block, and needs a single iteration. If a worker's rooms span several chunks, each chunk starts one
iteration after the previous one, so it sees the capacity that earlier chunks have already used in each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnull,
    lit,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.kernels.cover import OFFER_ORDER, hand_over
from roomsweep.operators.allocation import filter_picks, prepare_allocation
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.operators.selection import SHIFT_KEY
from roomsweep.operators.skew import (
    cogroup_by_keys,
    find_large_groups,
    get_group_limit,
    find_large_sites,
    lookup_join,
    with_row_number,
    with_running_total,
)
from roomsweep.workspace import materialize

_PICK_COLUMNS = [*ROOM_KEY, "zone", "priority", "shift_seq", "person"]
_ABSENCE_KEY = ["site_id", "person"]
_TILE_KEY = ["site_id", "chunk", "block"]

# A task indexes all its helpers in memory by zone, person and class, so it gets far fewer helpers than requests.
_ROWS_PER_HELPER = 64


def absence_cover(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each named worker's one-week plan picks, with the shift that would cover each in their absence."""
    dataset = Dataset(spark, data_dir)
    problem = prepare_allocation(
        dataset.shifts, dataset.rooms, dataset.bookings, config
    )
    busy_intervals = problem.queues.select(*ROOM_KEY, "zone", "busy")
    picks = (
        filter_picks(problem.play())
        .select(*_PICK_COLUMNS, "pick_seq")
        .join(busy_intervals, [*ROOM_KEY, "zone"])
    )
    return cover_absences(
        materialize(picks), problem.turns.withColumnRenamed("slot_capacity", "capacity")
    )


def cover_absences(picks: DataFrame, turns: DataFrame) -> DataFrame:
    """Return the ``picks`` that have a person, with ``cover_shift_seq`` and ``cover_person`` (null if uncovered).

    ``picks`` must include each room's ``busy`` intervals, and ``turns`` holds shift intervals with a ``capacity``.
    Each absence is evaluated independently. Its rooms are assigned in priority order, each to the first shift in
    sheet order that has a different person, spare capacity, no room in another zone, and no class conflict.
    """
    requests = _build_cover_requests(picks.dropna(subset="person"))
    helpers = _find_spare_shifts(picks, turns)
    last_blocks = helpers.groupBy("site_id").agg(F.max("block").alias("last_block"))
    pending = materialize(lookup_join(requests, last_blocks, ["site_id"]))
    covered = pending.limit(0).withColumn("cover_shift_seq", lit(None).cast("bigint"))
    is_unmatched = isnull("cover_shift_seq")
    while not pending.isEmpty():
        results = materialize(
            _match_cover_requests(pending.filter("block >= 0"), helpers, covered)
        )
        covered = materialize(
            covered.union(results.filter(~is_unmatched)).hint("rebalance")
        )
        remaining = (
            results.filter(is_unmatched)
            .drop("cover_shift_seq")
            .union(pending.filter("block < 0"))
        )
        pending = materialize(
            remaining.withColumn("block", col("block") + 1).filter(
                "block <= last_block"
            )
        )

    cover_shifts = helpers.select(*SHIFT_KEY, "person").toDF(
        "site_id", "cover_shift_seq", "cover_person"
    )
    matches = covered.select(*ROOM_KEY, "cover_shift_seq").join(
        cover_shifts, ["site_id", "cover_shift_seq"]
    )
    return (
        picks.dropna(subset="person")
        .join(matches, ROOM_KEY, "left")
        .select(*_PICK_COLUMNS, *cover_shifts.columns[1:])
    )


def _build_cover_requests(picks: DataFrame) -> DataFrame:
    """Add each pick's ``chunk`` and starting ``block``. A negative block defers it by that many iterations."""
    row_weight = 1 + size("busy")
    large_sites = find_large_groups(picks, ["site_id"], F.sum(row_weight))
    chunked = with_running_total(
        picks, ["site_id"], OFFER_ORDER, row_weight, "chunk", large_sites
    )
    chunked = chunked.withColumn(
        "chunk",
        floor((col("chunk") - row_weight) / get_group_limit(picks.sparkSession)),
    )
    requests = lookup_join(
        chunked,
        chunked.groupBy(*_ABSENCE_KEY).agg(F.min("chunk").alias("block")),
        _ABSENCE_KEY,
    )
    return requests.withColumn("block", col("block") - col("chunk"))


def _find_spare_shifts(picks: DataFrame, turns: DataFrame) -> DataFrame:
    """Return the shifts that have a person and ``spare`` capacity, with ``block`` and ``zone`` (null if no picks)."""
    helpers = materialize(
        turns.join(picks.groupBy(*SHIFT_KEY, "zone").count(), SHIFT_KEY, "left")
        .withColumn("spare", col("capacity") - zeroifnull("count"))
        .filter(col("person").isNotNull() & (col("spare") > 0))
        .select(*SHIFT_KEY, "person", "zone", "spare", "work_from", "work_to")
    )
    block_size = max(1, get_group_limit(turns.sparkSession) // _ROWS_PER_HELPER)
    ranked = with_row_number(
        helpers, ["site_id"], ["shift_seq"], "block", find_large_sites(helpers)
    )
    return materialize(
        ranked.withColumn("block", floor((col("block") - 1) / block_size))
    )


def _match_cover_requests(
    requests: DataFrame, helpers: DataFrame, covered: DataFrame
) -> DataFrame:
    """Match each chunk of ``requests`` to its current block, accounting for rooms already ``covered`` per absence."""
    absences = requests.select(*_TILE_KEY, "person").distinct()
    used_capacity = (
        covered.groupBy(
            *_ABSENCE_KEY, "block", col("cover_shift_seq").alias("shift_seq"), "zone"
        )
        .count()
        .join(absences, [*_ABSENCE_KEY, "block"])
        .groupBy(*_TILE_KEY, "shift_seq")
        .agg(collect_list(struct("person", "zone", "count")).alias("taken"))
    )
    tile_helpers = (
        absences.select(*_TILE_KEY).distinct().join(helpers, ["site_id", "block"])
    )
    tiles = cogroup_by_keys(
        requests,
        tile_helpers.join(used_capacity, [*_TILE_KEY, "shift_seq"], "left"),
        _TILE_KEY,
    )
    return tiles.applyInArrow(
        hand_over,
        StructType([*requests.schema, StructField("cover_shift_seq", LongType())]),
    )
