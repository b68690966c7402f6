"""Rebalance zones so that they are compact and have similar urgent workloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    greatest,
    inline,
    lit,
    median,
    row_number,
    struct,
    when,
)

from roomsweep.dataset import Dataset
from roomsweep.functions.geo import distance_m
from roomsweep.geography.zones import BUILDING_KEY, assign_building_zones
from roomsweep.kernels.geometry import rebalance
from roomsweep.operators.listings import is_urgent
from roomsweep.operators.selection import ZONE_KEY
from roomsweep.operators.skew import lookup_join, repartition_by_keys
from roomsweep.operators.spatial import find_nearest_buildings, find_pairs_within_radius
from roomsweep.workspace import materialize, new_scratch_path

_TARGET_KEY = ["site_id", "target"]
_CANDIDATE_COLUMNS = [*BUILDING_KEY, "target", "cost", "scale"]


def rebalance_zones(
    rooms: DataFrame,
    positions: DataFrame,
    move_cost: float = 1.0,
    balance_weight: float = 12.0,
    neighbours: int = 9,
    step_buildings: int = 1000,
) -> DataFrame:
    """Rebalance zones by local search, returning ``old_zone``, ``new_zone`` and ``moved`` for each listed building.

    A building moves as a unit and may join any zone at its site that has coordinates. Its cost is its distance to
    the zone centre, normalized by the site's median such distance, plus ``move_cost`` if it is outside its old zone.
    A zone's cost is the square of its ``urgent_rooms``, scaled by ``balance_weight``, so a higher weight gives more
    even zones at the expense of more moves and longer walks. No zone is emptied, and buildings without coordinates
    never move.

    In each iteration, one task makes the best moves among a site's ``step_buildings`` highest-gain buildings. The
    first iteration considers the ``neighbours`` zones nearest to each building's old zone. Each later iteration adds
    the building's best zones from a fresh site-wide search. The loop ends when no move to any zone lowers the cost,
    regardless of site size.
    """
    workload = (
        rooms.filter(is_urgent())
        .groupBy(*BUILDING_KEY)
        .agg(count_distinct("room").alias("urgent_rooms"))
    )
    buildings = materialize(
        assign_building_zones(rooms)
        .join(workload, BUILDING_KEY, "left")
        .join(positions.select(*BUILDING_KEY, "lat", "lon"), BUILDING_KEY, "left")
        .fillna({"urgent_rooms": 0})
        .withColumn("old_zone", col("zone"))
    )
    centres = materialize(_compute_zone_centres(buildings, balance_weight))
    nearby = materialize(
        _get_nearby_candidates(buildings, centres, move_cost, neighbours)
    )
    unconverged = buildings = _after(
        buildings, _select_best_moves(buildings, nearby, step_buildings)
    )
    while not (
        improving := materialize(
            _get_improving_candidates(unconverged, centres, move_cost, neighbours + 1)
        )
    ).isEmpty():
        unconverged = materialize(_filter_to_matching_sites(improving, buildings))
        current = (
            _join_current_zone_centre(unconverged, centres)
            .withColumn("cost", _assignment_cost(move_cost))
            .select(*_CANDIDATE_COLUMNS)
        )
        candidates = (
            _filter_to_matching_sites(improving, nearby)
            .union(current)
            .union(improving)
            .dropDuplicates([*BUILDING_KEY, "target"])
        )
        moves = _materialize_moves(
            _select_best_moves(unconverged, candidates, step_buildings)
        )
        buildings = _after(buildings, moves)
        unconverged = _filter_to_matching_sites(moves, buildings)
    has_moved = (col("zone") != col("old_zone")).alias("moved")
    return buildings.select(
        *BUILDING_KEY,
        "urgent_rooms",
        "old_zone",
        col("zone").alias("new_zone"),
        has_moved,
    )


def balanced_rezoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest zones for all listed buildings, using the default weights of ``rebalance_zones``."""
    dataset = Dataset(spark, data_dir)
    return rebalance_zones(dataset.rooms, dataset.positions)


def _compute_zone_centres(buildings: DataFrame, balance_weight: float) -> DataFrame:
    """Compute the ``centre`` of each ``target`` zone that has coordinates, along with site-level scaling factors.

    ``usual`` is the site's median building-to-centre distance in metres, and ``scale`` weights the squared loads.
    Medians are robust to outliers, such as a building entered on the wrong continent. Values are rounded first,
    so a group's cardinality depends on its geographic extent rather than its row count.
    """
    median_coords = (median(F.round(axis, 5)).alias(axis) for axis in ("lat", "lon"))
    zones = materialize(
        buildings.groupBy(*ZONE_KEY).agg(
            *median_coords,
            F.sum("urgent_rooms").alias("load"),
            F.count("*").alias("members"),
        )
    )
    centres = zones.dropna(subset=["zone", "lat"]).select(
        "site_id", col("zone").alias("target"), struct("lat", "lon").alias("centre")
    )
    median_distance = median(F.round(_distance_to_centre_m())).alias("usual")
    site_medians = (
        _join_current_zone_centre(buildings, centres)
        .filter(_distance_to_centre_m() > 1)
        .groupBy("site_id")
        .agg(median_distance)
    )
    scale = balance_weight * avg("members") / F.pow(greatest(avg("load"), lit(1.0)), 2)
    site_stats = (
        zones.groupBy("site_id")
        .agg(scale.alias("scale"))
        .join(site_medians, "site_id", "left")
        .fillna({"usual": 1.0})
    )
    return lookup_join(centres, site_stats, ["site_id"])


def _get_nearby_candidates(
    buildings: DataFrame, centres: DataFrame, move_cost: float, neighbours: int
) -> DataFrame:
    """Return the ``cost`` of assigning each building with coordinates to its old zone and that zone's neighbours."""
    centre_points = centres.select(
        "site_id", col("target").alias("building"), "centre.*"
    )
    self_pairs = centre_points.select(*BUILDING_KEY, col("building").alias("neighbour"))
    zone_pairs = (
        find_nearest_buildings(centre_points, neighbours)
        .select(*self_pairs.columns)
        .union(self_pairs)
        .toDF(*ZONE_KEY, "target")
    )
    candidates = buildings.dropna(subset="lat").join(
        zone_pairs.join(centres, _TARGET_KEY), ZONE_KEY
    )
    return candidates.withColumn("cost", _assignment_cost(move_cost)).select(
        *_CANDIDATE_COLUMNS
    )


def _get_improving_candidates(
    buildings: DataFrame, centres: DataFrame, move_cost: float, count: int
) -> DataFrame:
    """Return each building's top ``count`` cost-reducing target zones from across its site.

    A move lowers the cost only if the distance cost to the new centre is less than the building's current total cost
    (``burden``) minus its cost at the exact centre of the site's least-loaded zone. This bounds the search radius
    (``reach``), so more distant zones can be pruned.
    """
    zones = materialize(centres.join(_compute_zone_loads(buildings), _TARGET_KEY))
    min_loads = zones.groupBy("site_id").agg(F.min("load").alias("lightest"))
    min_move_cost = when(col("zone") == col("old_zone"), move_cost).otherwise(
        min(move_cost, 0.0)
    )
    search_radius = col("usual") * (
        col("burden") - min_move_cost - _load_penalty(col("lightest"))
    )
    query_points = (
        _join_current_zone_centre(
            buildings,
            lookup_join(zones.filter(col("members") > 1), min_loads, ["site_id"]),
        )
        .withColumn(
            "burden",
            _assignment_cost(move_cost)
            + _load_penalty(col("load") - col("urgent_rooms")),
        )
        .select(*buildings.columns, "burden", search_radius.alias("reach"))
    )
    building_cols = (
        f"here.{name}"
        for name in (
            "building",
            "zone",
            "old_zone",
            "urgent_rooms",
            "lat",
            "lon",
            "burden",
        )
    )
    zone_cols = (
        f"there.{name}" for name in ("target", "centre", "usual", "scale", "load")
    )
    rank = row_number().over(
        Window.partitionBy(*BUILDING_KEY).orderBy(desc("gain"), "target")
    )
    return (
        find_pairs_within_radius(query_points, zones.select("*", "centre.*"))
        .select("site_id", *building_cols, *zone_cols)
        .withColumn("cost", _assignment_cost(move_cost))
        .withColumn("gain", col("burden") - col("cost") - _load_penalty(col("load")))
        .filter((col("target") != col("zone")) & (col("gain") > 0))
        .withColumn("rank", rank)
        .filter(col("rank") <= count)
        .select(*_CANDIDATE_COLUMNS)
    )


def _select_best_moves(
    buildings: DataFrame, candidates: DataFrame, step_buildings: int
) -> DataFrame:
    """Run one iteration and return the new zone (``target``) of each building that moves."""
    workload = col("urgent_rooms")
    is_current_zone = col("target") == col("zone")
    total_cost = col("cost") + _load_penalty(
        col("load") - when(is_current_zone, workload).otherwise(0)
    )
    gain = F.max(when(is_current_zone & (col("members") > 1), total_cost)) - F.min(
        when(~is_current_zone, total_cost)
    )
    candidate = struct(
        "target",
        is_current_zone.alias("stays"),
        "cost",
        "scale",
        "urgent_rooms",
        "load",
        "members",
    )
    gain_rank = row_number().over(
        Window.partitionBy("site_id").orderBy(desc("gain"), "building")
    )
    top_candidates = (
        lookup_join(candidates, _compute_zone_loads(buildings), _TARGET_KEY)
        .join(buildings, BUILDING_KEY)
        .groupBy(*BUILDING_KEY)
        .agg(gain.alias("gain"), collect_list(candidate).alias("options"))
        .withColumn("promise", gain_rank)
        .filter(col("promise") <= step_buildings)
        .select(*BUILDING_KEY, inline("options"))
    )
    schema = "site_id bigint, building string, target string"
    return (
        repartition_by_keys(top_candidates, ["site_id"])
        .groupBy("site_id")
        .applyInArrow(rebalance, schema)
    )


def _materialize_moves(moves: DataFrame) -> DataFrame:
    """Write ``moves`` to Parquet and read them back.

    A checkpoint would retain Spark's size estimate, which grows multiplicatively with each iteration.
    """
    path = new_scratch_path(moves.sparkSession, "moves")
    moves.hint("rebalance").write.parquet(path)
    return moves.sparkSession.read.schema(moves.schema).parquet(path)


def _after(buildings: DataFrame, moves: DataFrame) -> DataFrame:
    updated = buildings.join(moves, BUILDING_KEY, "left").withColumn(
        "zone", coalesce("target", "zone")
    )
    return materialize(updated.drop("target"))


def _filter_to_matching_sites(reference_df: DataFrame, rows: DataFrame) -> DataFrame:
    return lookup_join(
        rows, reference_df.select("site_id").distinct(), ["site_id"], "semi"
    )


def _join_current_zone_centre(buildings: DataFrame, centres: DataFrame) -> DataFrame:
    return lookup_join(
        buildings.dropna(subset="lat").withColumn("target", col("zone")),
        centres,
        _TARGET_KEY,
    )


def _compute_zone_loads(buildings: DataFrame) -> DataFrame:
    return buildings.groupBy("site_id", col("zone").alias("target")).agg(
        F.sum("urgent_rooms").alias("load"), F.count("*").alias("members")
    )


def _distance_to_centre_m() -> Column:
    return distance_m(struct("lat", "lon"), col("centre"))


def _assignment_cost(move_cost: float) -> Column:
    return _distance_to_centre_m() / col("usual") + when(
        col("target") == col("old_zone"), 0.0
    ).otherwise(move_cost)


def _load_penalty(load: Column) -> Column:
    """Return the extra cost of adding a building's urgent rooms to a zone that already has ``load`` urgent rooms."""
    return 2 * col("scale") * col("urgent_rooms") * load
