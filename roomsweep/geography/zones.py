"""Geographic consistency checks for manually defined zones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roomsweep.dataset import Dataset
from roomsweep.functions.geo import EARTH_RADIUS_M
from roomsweep.kernels.geometry import arc_totals
from roomsweep.operators.selection import ZONE_KEY
from roomsweep.operators.skew import get_group_limit, lookup_join, repartition_by_keys
from roomsweep.operators.spatial import find_nearest_buildings
from roomsweep.workspace import materialize

BUILDING_KEY = ["site_id", "building"]


def assign_building_zones(rooms: DataFrame) -> DataFrame:
    """Assign each building the most frequent ``zone`` among its room listings, breaking ties by zone name."""
    return (
        rooms.dropna(subset="building")
        .groupBy(*BUILDING_KEY, "zone")
        .count()
        .groupBy(*BUILDING_KEY)
        .agg(F.min(struct(-col("count"), "zone"))["zone"].alias("zone"))
    )


def zone_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and mean pairwise distance between the buildings in each zone."""
    data = Dataset(spark, data_dir)
    zone_buildings = data.rooms.select(*ZONE_KEY, "building").distinct()
    locations = materialize(
        zone_buildings.join(data.positions, BUILDING_KEY, "left")
        .groupBy(*ZONE_KEY, "lat", "lon")
        .agg(count("building").alias("weight"))
    )
    zone_counts = locations.groupBy(*ZONE_KEY).agg(
        F.sum("weight").alias("buildings"),
        F.sum(when(isnotnull("lat"), col("weight")).otherwise(0)).alias(
            "mapped_buildings"
        ),
    )
    num_mapped = col("mapped_buildings")
    return zone_counts.join(
        _aggregate_pairwise_distances(locations.dropna()), ZONE_KEY, "left"
    ).select(
        *zone_counts.columns,
        when(num_mapped > 1, col("widest_m")).alias("widest_m"),
        when(num_mapped > 1, col("total_m") / num_mapped / (num_mapped - 1)).alias(
            "mean_m"
        ),
    )


def _aggregate_pairwise_distances(locations: DataFrame) -> DataFrame:
    """Compute the maximum and total distance over all ordered pairs of buildings in each zone.

    An exact mean requires every pairwise distance. To avoid materializing a row per pair, locations are
    hashed into blocks of bounded size, and each pair of blocks is reduced to a sum and a maximum in one task.
    """
    block_size = math.isqrt(get_group_limit(locations.sparkSession))
    block_counts = locations.groupBy(*ZONE_KEY).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = (
        lookup_join(locations, block_counts, ZONE_KEY)
        .groupBy(*ZONE_KEY, pmod(xxhash64("lat", "lon"), col("blocks")).alias("block"))
        .agg(sort_array(collect_list(struct("lat", "lon", "weight"))).alias("places"))
    )
    block_pairs = blocks.withColumn("partner", explode(sequence(lit(0), "block"))).join(
        blocks.toDF(*ZONE_KEY, "partner", "partner_places"), [*ZONE_KEY, "partner"]
    )
    arc_stats = arrow_udf(arc_totals, "total double, widest double")(
        "places", "partner_places"
    )
    symmetry_factor = when(col("block") == col("partner"), 1).otherwise(2)
    return (
        repartition_by_keys(block_pairs, [*ZONE_KEY, "block", "partner"])
        .withColumn("arcs", arc_stats)
        .groupBy(*ZONE_KEY)
        .agg(
            (EARTH_RADIUS_M * F.max("arcs.widest")).alias("widest_m"),
            (EARTH_RADIUS_M * F.sum(symmetry_factor * col("arcs.total"))).alias(
                "total_m"
            ),
        )
    )


def misplaced_buildings(
    spark: SparkSession, data_dir: str, neighbours: int = 3
) -> DataFrame:
    """Return each mapped building with its nearest neighbour, flagged ``misplaced`` if no neighbour shares its zone."""
    data = Dataset(spark, data_dir)
    buildings = materialize(
        assign_building_zones(data.rooms).join(data.positions, BUILDING_KEY)
    )
    building_zones = buildings.select(*BUILDING_KEY, "zone")
    neighbour_stats = (
        find_nearest_buildings(buildings, neighbours)
        .join(
            building_zones.toDF("site_id", "neighbour", "zone"),
            ["site_id", "neighbour"],
        )
        .groupBy(*BUILDING_KEY)
        .agg(
            min_by("neighbour", "rank").alias("nearest_building"),
            F.min("metres").alias("nearest_m"),
            collect_list("zone").alias("zones"),
        )
    )
    neighbour_zones = coalesce("zones", array())
    same_zone_count = size(F.filter(neighbour_zones, lambda zone: zone == col("zone")))
    return building_zones.join(neighbour_stats, BUILDING_KEY, "left").select(
        *building_zones.columns,
        "nearest_building",
        "nearest_m",
        same_zone_count.alias("same_zone_neighbours"),
        ((size(neighbour_zones) == neighbours) & (same_zone_count == 0)).alias(
            "misplaced"
        ),
    )
