"""Proximity clustering of buildings by walking distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roomsweep.dataset import Dataset
from roomsweep.operators.components import connected_components
from roomsweep.operators.skew import lookup_join
from roomsweep.operators.spatial import LOCATION_KEY, find_links_within_radius
from roomsweep.workspace import materialize

SHORT_WALK_M = 100.0


def cluster_buildings(
    positions: DataFrame, radius_m: float = SHORT_WALK_M
) -> DataFrame:
    """Cluster buildings into connected components, linking those at most ``radius_m`` apart.

    Each cluster is named after its first building in sort order. ``neighbours`` counts the other buildings
    within ``radius_m``.
    """
    edges = materialize(find_links_within_radius(positions, radius_m))
    locations = edges.groupBy(*LOCATION_KEY, "node").agg(
        (F.sum("buildings") - 1).alias("neighbours")
    )
    locations = locations.join(connected_components(edges), ["site_id", "node"])
    buildings = materialize(lookup_join(positions, locations, LOCATION_KEY))
    cluster_key = ["site_id", "component"]
    clusters = buildings.groupBy(*cluster_key).agg(
        F.min("building").alias("cluster_name"), count("*").alias("cluster_size")
    )
    return lookup_join(buildings, clusters, cluster_key).select(
        "site_id", "building", "cluster_name", "cluster_size", "neighbours"
    )


def proximity_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = SHORT_WALK_M
) -> DataFrame:
    """Cluster all buildings that have coordinates by proximity."""
    return cluster_buildings(Dataset(spark, data_dir).positions, radius_m)
