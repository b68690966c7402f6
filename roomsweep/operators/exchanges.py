"""Local search that moves and swaps shifts between a site's zones until no exchange improves room coverage.

Optimal zone assignment is NP-hard, so the result is a site-wide local optimum. Each exchange is scored using
the matchings of its two zones, which account for rooms occupied by classes.

A site's zones are packed into *blocks* of bounded size; most sites fit in one. Each block is first optimised on
its own. It then reports its gain or loss from replacing a shift of one type with a shift of another. These
*offers* are ranked and joined by rank to the offers for the reverse exchange: if the top pair has no gain, no
pair does. Blocks that are each other's best match are optimised together in one task, and this repeats until no
offers yield a gain. Zones are never cross joined, and the number of shift types is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from roomsweep.kernels.exchanges import (
    SHIFT_TYPE_COLUMNS,
    PLACEMENT_COLUMNS,
    best_offers,
    best_zones,
)
from roomsweep.operators.selection import SHIFT_KEY, ZONE_KEY
from roomsweep.operators.skew import (
    LargeGroups,
    cogroup_by_keys,
    find_large_sites,
    with_row_number,
    with_running_total,
    tiled_join,
)
from roomsweep.workspace import materialize

BLOCK_ROWS = 50_000

# A task evaluates every shift type for every zone, so shifts and zones count as more rows than a room or busy interval.
_SHIFT_ROWS, _ZONE_ROWS = 20, 200
_BLOCK_KEY = ["site_id", "block"]
_BID_KEY = ["site_id", "lower", "higher", "rank"]
_KIND_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in SHIFT_TYPE_COLUMNS)}>"
_OFFER_SCHEMA = f"site_id bigint, block bigint, leaving {_KIND_TYPE}, coming {_KIND_TYPE}, change bigint"


def optimize_shift_zones(
    shifts: DataFrame, rooms: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each shift's key and a ``zone`` such that no move or swap improves urgent or total room coverage.

    ``shifts`` holds intervals with a ``capacity`` and an initial ``zone``. ``rooms`` has one row per room name, with
    ``zone``, ``busy`` and ``is_urgent``. Both are read multiple times. A task receives at most about four times
    ``block_rows`` rows. An oversized zone is hash-partitioned evenly into parts that are scored as separate zones.
    """
    zone_sizes = materialize(_compute_zone_sizes(shifts, rooms, block_rows))
    large_sites = find_large_sites(zone_sizes)
    placements = materialize(_places(zone_sizes, block_rows, large_sites))
    rooms = _assign_blocks(rooms, "room", zone_sizes, placements).select(
        *_BLOCK_KEY, *PLACEMENT_COLUMNS, "busy", "is_urgent"
    )
    shift_type_columns = (col(name).cast("bigint") for name in SHIFT_TYPE_COLUMNS)
    shifts = _assign_blocks(shifts, "shift_seq", zone_sizes, placements).select(
        *_BLOCK_KEY, *PLACEMENT_COLUMNS, "shift_seq", *shift_type_columns
    )
    shifts = materialize(_optimize_cogroups(shifts, rooms, _BLOCK_KEY))

    blocks = placements.select(*_BLOCK_KEY).distinct()
    blocks = materialize(
        blocks.join(blocks.filter(col("block") > 0), "site_id", "semi")
    )
    while not blocks.isEmpty():
        block_pairs = materialize(
            _pair_blocks(_compute_offers(shifts, rooms, blocks), large_sites)
        )
        optimized = _optimize_cogroups(
            shifts.join(block_pairs, _BLOCK_KEY),
            rooms.join(block_pairs, _BLOCK_KEY),
            ["site_id", "meeting"],
        )
        shifts = materialize(
            shifts.join(block_pairs, _BLOCK_KEY, "anti")
            .unionByName(optimized.drop("meeting"))
            .hint("rebalance")
        )
        blocks = materialize(blocks.join(block_pairs, "site_id", "semi"))
    return shifts.select(*SHIFT_KEY, "zone")


def _compute_zone_sizes(
    shifts: DataFrame, rooms: DataFrame, block_rows: int
) -> DataFrame:
    """Return each zone's number of ``parts`` and the weighted row count (``rows``) per part."""
    room_weights = rooms.select(*ZONE_KEY, (1 + size("busy")).alias("rows"))
    num_parts = ceil(F.sum("rows") / block_rows)
    return (
        room_weights.union(shifts.select(*ZONE_KEY, lit(_SHIFT_ROWS)))
        .groupBy(*ZONE_KEY)
        .agg(
            num_parts.alias("parts"),
            (ceil(F.sum("rows") / num_parts) + _ZONE_ROWS).alias("rows"),
        )
    )


def _places(
    zone_sizes: DataFrame, block_rows: int, large_sites: LargeGroups | None
) -> DataFrame:
    """Assign each part of each zone to a ``block``."""
    zone_parts = zone_sizes.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    offsets = with_running_total(
        zone_parts, ["site_id"], PLACEMENT_COLUMNS, col("rows"), "end", large_sites
    )
    return offsets.select(
        "site_id",
        *PLACEMENT_COLUMNS,
        floor((col("end") - col("rows")) / block_rows).alias("block"),
    )


def _assign_blocks(
    df: DataFrame, hash_column: str, zone_sizes: DataFrame, placements: DataFrame
) -> DataFrame:
    partitioned = df.join(zone_sizes, ZONE_KEY).withColumn(
        "part", pmod(xxhash64(hash_column), "parts")
    )
    return partitioned.join(placements, ["site_id", *PLACEMENT_COLUMNS])


def _optimize_cogroups(
    shifts: DataFrame, rooms: DataFrame, keys: list[str]
) -> DataFrame:
    return cogroup_by_keys(shifts, rooms, keys).applyInArrow(
        best_zones, shifts.schema.toNullable()
    )


def _compute_offers(
    shifts: DataFrame, rooms: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Compute each block's offers for every shift type at its site."""
    shifts = shifts.join(blocks, _BLOCK_KEY, "semi")
    candidate_types = tiled_join(
        blocks, shifts.select("site_id", *SHIFT_TYPE_COLUMNS).distinct(), ["site_id"]
    )
    cogrouped = cogroup_by_keys(
        shifts.unionByName(candidate_types, allowMissingColumns=True),
        rooms.join(blocks, _BLOCK_KEY),
        _BLOCK_KEY,
    )
    return materialize(cogrouped.applyInArrow(best_offers, _OFFER_SCHEMA))


def _pair_blocks(offers: DataFrame, large_sites: LargeGroups | None) -> DataFrame:
    """Pair blocks whose best improving exchange is with each other, giving each pair an ID (``meeting``).

    A block's two offers may come from the same zone, which cannot swap with itself, so adjacent ranks are joined too.
    """
    outgoing = col("leaving")
    incoming = col("coming")
    rank = col("rank")
    ranked = with_row_number(
        offers,
        ["site_id", "leaving", "coming"],
        [desc("change"), "block"],
        "rank",
        large_sites,
    )

    def build_join_side(
        name: str, lower: Column, higher: Column, join_rank: Column
    ) -> DataFrame:
        join_keys = (
            lower.alias("lower"),
            higher.alias("higher"),
            join_rank.alias("rank"),
        )
        return ranked.filter(lower < higher).select(
            "site_id", *join_keys, struct("block", "change").alias(name)
        )

    gain = col("one.change") + col("other.change")
    candidate_pairs = (
        build_join_side("one", outgoing, incoming, rank)
        .join(
            build_join_side(
                "other", incoming, outgoing, explode(sequence(rank - 1, rank + 1))
            ),
            _BID_KEY,
        )
        .filter((gain > 0) & (col("one.block") != col("other.block")))
        .select(
            "site_id",
            gain.alias("gain"),
            sort_array(array("one.block", "other.block")).alias("pair"),
        )
        .withColumn("block", explode("pair"))
    )
    best_pairs = candidate_pairs.groupBy(*_BLOCK_KEY).agg(
        F.max(struct("gain", xxhash64("pair"), "pair"))["pair"].alias("pair")
    )
    mutual_pairs = (
        best_pairs.groupBy("site_id", "pair").count().filter(col("count") == 2)
    )
    return mutual_pairs.select(
        "site_id", explode("pair").alias("block"), col("pair")[0].alias("meeting")
    )
