"""Cluster buildings into compact zones by position, using one k-means model per site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    cos,
    floor,
    get,
    least,
    lit,
    posexplode,
    radians,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from roomsweep.dataset import Dataset
from roomsweep.kernels.geometry import fit_centres
from roomsweep.operators.skew import (
    LargeGroups,
    broadcast_if_small,
    find_large_sites,
    lookup_join,
    with_row_number,
    repartition_by_keys,
)
from roomsweep.operators.spatial import LOCATION_KEY
from roomsweep.workspace import materialize

# Centres have converged once they move less than this many degrees (about 2 mm) in an iteration.
_CONVERGENCE_TOLERANCE = 2e-8
# The initial fit aggregates each site to a GRID_SIDE x GRID_SIDE grid with equally many locations per cell.
GRID_SIDE = 128
# Number of locations per site that a refinement iteration keeps unaggregated.
DETAILED_PLACES = 200_000


def group_buildings(
    positions: DataFrame, zone_size: int = 5, max_zones: int = 10
) -> DataFrame:
    """Cluster each site's buildings into zones, assigning every building to its nearest zone centre.

    A site gets one zone per ``zone_size`` buildings, capped at ``max_zones`` and at its number of
    distinct positions. Coordinates are projected to a plane by scaling longitudes by the cosine of the
    site's mean latitude. ``zone_no`` numbers the zones in order of their first building.

    Each site is fitted on an aggregate of its locations, then refined until the centres converge on the full
    data. None of the sizes involved come from the session config, so the result depends only on the positions.
    """
    locations = materialize(_project_to_plane(positions, zone_size, max_zones))
    large_sites = find_large_sites(locations)
    centres = _refine_centres(
        _fit_centres_per_site(_aggregate_to_grid(locations, large_sites)),
        locations,
        large_sites,
    )

    assignments = lookup_join(locations, centres, ["site_id"]).select(
        *LOCATION_KEY, _centres_by_distance()[0]["at"].alias("at")
    )
    buildings = materialize(lookup_join(positions, assignments, LOCATION_KEY))
    zone_struct = struct(
        F.min("building"),
        "at",
        _weighted_mean("lat").alias("centre_lat"),
        _weighted_mean("lon").alias("centre_lon"),
    )
    zones = (
        buildings.groupBy("site_id", "at")
        .agg(zone_struct.alias("zone"))
        .groupBy("site_id")
        .agg(sort_array(collect_list("zone")).alias("zones"))
        .select("site_id", size("zones").alias("zone_count"), posexplode("zones"))
        .select("site_id", "zone_count", (col("pos") + 1).alias("zone_no"), "col.*")
    )
    return buildings.join(zones, ["site_id", "at"]).select(
        "site_id", "building", "zone_count", "zone_no", "centre_lat", "centre_lon"
    )


def learn_building_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suggested zone for every building that has a position."""
    return group_buildings(materialize(Dataset(spark, data_dir).positions))


def _project_to_plane(
    positions: DataFrame, zone_size: int, max_zones: int
) -> DataFrame:
    """Return distinct locations with their ``buildings`` count, planar ``x``, ``y`` and the site's ``zone_count``."""
    locations = positions.groupBy(*LOCATION_KEY).agg(F.count("*").alias("buildings"))
    zone_count = least(
        ceil(F.sum("buildings") / zone_size), lit(max_zones), F.count("*")
    )
    site_stats = locations.groupBy("site_id").agg(
        zone_count.alias("zone_count"),
        F.count("*").alias("places"),
        _weighted_mean("lat", col("buildings")).alias("mean_lat"),
    )
    x = col("lon") * cos(radians("mean_lat"))
    return lookup_join(locations, site_stats, ["site_id"]).withColumns(
        {"x": x, "y": col("lat")}
    )


def _fit_centres_per_site(locations: DataFrame) -> DataFrame:
    return (
        repartition_by_keys(locations, ["site_id"])
        .groupBy("site_id")
        .applyInArrow(fit_centres, "site_id bigint, x double, y double")
        .groupBy("site_id")
        .agg(sort_array(collect_list(struct("x", "y"))).alias("centres"))
    )


def _aggregate_to_grid(
    locations: DataFrame, large_sites: LargeGroups | None
) -> DataFrame:
    """Bucket each site into strips by x, then cells by y. With enough cells, each holds a single location."""
    strip_size = ceil(col("places") / GRID_SIDE)
    ranked = with_row_number(
        locations, ["site_id"], ["lon", "lat"], "across", large_sites
    )
    ranked = ranked.withColumn("strip", floor((col("across") - 1) / strip_size))
    ranked = with_row_number(
        ranked, ["site_id", "strip"], ["lat", "lon"], "along", large_sites
    )
    cell = floor((col("along") - 1) / ceil(strip_size / GRID_SIDE)).alias("cell")
    return ranked.groupBy("site_id", "zone_count", "strip", cell).agg(
        *_centroid_aggregates()
    )


def _refine_centres(
    centres: DataFrame, locations: DataFrame, large_sites: LargeGroups | None
) -> DataFrame:
    """Refine the centres on all locations until they converge, skipping sites already fitted without aggregation."""
    initial_status = locations.groupBy("site_id").agg(
        (F.count("*") <= GRID_SIDE**2).alias("settled")
    )
    state = materialize(centres.join(initial_status, "site_id"))
    while count := (unconverged := state.filter(~col("settled"))).count():
        coreset = _build_boundary_coreset(
            locations.join(broadcast_if_small(unconverged, count), "site_id"),
            large_sites,
        )
        refined = unconverged.join(
            _fit_centres_per_site(coreset).withColumnRenamed("centres", "refined"),
            "site_id",
        )
        has_converged = (
            array_max(zip_with("centres", "refined", _squared_distance))
            <= _CONVERGENCE_TOLERANCE**2
        )
        refined = refined.select(
            "site_id",
            when(has_converged, col("centres")).otherwise(col("refined")),
            has_converged,
        )
        state = materialize(state.filter("settled").union(refined))
    return state.drop("settled")


def _build_boundary_coreset(
    locations: DataFrame, large_sites: LargeGroups
) -> DataFrame:
    """Keep the locations closest to changing zones, and aggregate the rest into one weighted point per zone.

    The coreset preserves each zone's mean, so a single task can run many k-means iterations on it.
    """
    candidates = col("options")
    margin = get(candidates, 1)["gap"] - candidates[0]["gap"]
    assigned = locations.withColumn("options", _centres_by_distance())
    assigned = assigned.withColumns({"at": candidates[0]["at"], "margin": margin}).drop(
        "options"
    )
    return (
        with_row_number(
            assigned, ["site_id"], ["margin", "lat", "lon"], "rank", large_sites
        )
        .groupBy(
            "site_id",
            "zone_count",
            "at",
            least("rank", lit(DETAILED_PLACES + 1)).alias("part"),
        )
        .agg(
            *_centroid_aggregates(),
            F.max(when(col("rank") == 1, col("centres"))).alias("centres"),
        )
    )


def _centroid_aggregates() -> list[Column]:
    """Return aggregates for a group's weighted centroid. A single location keeps its exact coordinates."""
    is_single = F.count("*") == 1
    centroid = (
        when(is_single, F.min(axis))
        .otherwise(_weighted_mean(axis, col("buildings")))
        .alias(axis)
        for axis in "xy"
    )
    return [*centroid, F.sum("buildings").alias("buildings")]


def _centres_by_distance() -> Column:
    def to_candidate(centre: Column, index: Column) -> Column:
        return struct(
            _squared_distance(struct("x", "y"), centre).alias("gap"), index.alias("at")
        )

    return sort_array(transform("centres", to_candidate))


def _squared_distance(a: Column, b: Column) -> Column:
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return dx * dx + dy * dy


def _weighted_mean(col_name: str, weight: Column | int = 1) -> Column:
    """Return the weighted mean, summed as decimals so that it does not depend on partitioning."""
    total = F.sum((col(col_name) * weight).cast("decimal(38, 24)"))
    return total.cast("double") / F.sum(lit(weight))
