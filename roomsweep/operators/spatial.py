"""Proximity searches between buildings, using equi-joins on a 3D grid index.

Buildings with identical coordinates are collapsed into one *location*, so thousands of them entered
at (0, 0) cost no more than a single building.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    sqrt,
    struct,
)

from roomsweep.functions.geo import EARTH_RADIUS_M, distance_m, to_cartesian
from roomsweep.operators.skew import lookup_join, tiled_join
from roomsweep.workspace import materialize

LOCATION_KEY = ["site_id", "lat", "lon"]

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
# A level-n cell has a side of 2^n metres. A top-level cell is large enough to hold the whole globe.
_MAX_GRID_LEVEL = 24
# Side length of a cube whose diagonal is just under 1.
_CELL_SIDE_RATIO = 0.57
# Tolerance added to every search, so rounding errors never drop a location exactly on the boundary.
_MARGIN_M = 0.001


def find_links_within_radius(positions: DataFrame, radius_m: float) -> DataFrame:
    """Link each location to its neighbours within ``radius_m``, aggregated by grid cell.

    Cells are small enough that all locations in a cell are within the radius of each other. One link
    per cell therefore gives the same connected components as all pairs would, with a bounded number of
    rows per location. ``node`` and ``other`` identify locations by their first building name, and
    ``buildings`` counts the in-range buildings in the cell of ``other``. Self-links are included.

    Cells entirely inside or outside the radius are resolved by bounding box. Pairwise distances are
    computed only for cells that cross the boundary, so dense clusters need no pairwise comparison.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    cell_size = _CELL_SIDE_RATIO * chord_m
    locations = materialize(
        positions.groupBy(*LOCATION_KEY)
        .agg(F.min("building").alias("name"), count("*").alias("buildings"))
        .withColumns(to_cartesian(struct("lat", "lon")))
        .withColumn(
            "cube",
            struct(*(floor(col(axis) / cell_size).alias(axis) for axis in _AXES)),
        )
    )
    link_aggs = F.min("name").alias("other"), F.sum("buildings").alias("buildings")
    cells = locations.groupBy("site_id", "cube").agg(*link_aggs, *_bounding_box_aggs())
    level = lit(math.ceil(math.log2(2 * chord_m)))
    queries = locations.withColumns({"level": level, "reach": lit(chord_m + cell_size)})
    targets = cells.withColumns(
        {"level": level, **{axis: col(f"min_{axis}") for axis in _AXES}}
    )

    link_keys = [*LOCATION_KEY, "node", "cube"]
    nearby_cells = materialize(
        _join_nearby_cells(queries, targets)
        .select(
            "site_id",
            *(f"here.{name}" for name in ("lat", "lon", "name", *_AXES)),
            "there",
        )
        .withColumns({name: col(f"there.{name}") for name in cells.columns[1:]})
        .withColumnRenamed("name", "node")
        .filter(_distance_to_box(farthest=False) <= chord_m + _MARGIN_M)
        .select(
            *link_keys,
            "other",
            "buildings",
            (_distance_to_box(farthest=True) < chord_m - _MARGIN_M).alias("is_inside"),
        )
    )
    cell_members = locations.select(
        "site_id", "cube", "name", "buildings", struct("lat", "lon").alias("there")
    )
    boundary_links = (
        tiled_join(
            nearby_cells.filter(~col("is_inside")).select(*link_keys),
            cell_members,
            ["site_id", "cube"],
        )
        .filter(distance_m(struct("lat", "lon"), col("there")) <= radius_m)
        .groupBy(*link_keys)
        .agg(*link_aggs)
    )
    return (
        nearby_cells.filter("is_inside")
        .drop("is_inside")
        .unionByName(boundary_links)
        .drop("cube")
    )


def find_nearest_buildings(positions: DataFrame, k: int) -> DataFrame:
    """Return each building's ``k`` nearest neighbours at its site, at any distance, breaking ties by name.

    Rows have ``building``, ``neighbour``, ``metres`` and a 1-based ``rank``. Each location searches only a
    radius guaranteed to hold enough neighbours, so the work adapts to local density and stays linear.
    """
    # Among co-located buildings, only the first k + 1 by name can be nearest neighbours.
    name_rank = row_number().over(Window.partitionBy(*LOCATION_KEY).orderBy("building"))
    eligible = materialize(
        positions.select(*LOCATION_KEY, "building", name_rank.alias("copy"))
        .filter(col("copy") <= k + 1)
        .withColumns(to_cartesian(struct("lat", "lon")))
    )
    queries = materialize(_compute_search_radius(eligible, k + 1))
    levels = queries.groupBy("site_id").agg(collect_set("level").alias("levels"))
    targets = lookup_join(eligible, levels, ["site_id"]).withColumn(
        "level", explode("levels")
    )

    def keep_nearest(df: DataFrame, keys: list[str], limit: int) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy("metres", "neighbour")
        )
        return df.withColumn("rank", rank).filter(col("rank") <= limit)

    distance = distance_m(col("here"), col("there")).alias("metres")
    candidates = _join_nearby_cells(queries, targets.drop("levels")).select(
        "site_id",
        "here.lat",
        "here.lon",
        col("there.building").alias("neighbour"),
        distance,
    )
    pairs = lookup_join(
        positions, keep_nearest(candidates, LOCATION_KEY, k + 1), LOCATION_KEY
    )
    neighbours = pairs.filter(col("building") != col("neighbour"))
    return keep_nearest(
        neighbours.select("site_id", "building", "neighbour", "metres"),
        ["site_id", "building"],
        k,
    )


def find_pairs_within_radius(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair each query point (``here``) with all targets (``there``) at its site within its ``reach`` in metres."""
    coords = to_cartesian(struct("lat", "lon"))
    radius = least("reach", lit(math.pi * EARTH_RADIUS_M))
    level = ceil(log2(greatest(2 * radius, lit(1.0)))).cast("int")
    queries = materialize(
        queries.filter(col("reach") >= 0).withColumns(
            {**coords, "reach": radius, "level": level}
        )
    )
    levels = queries.groupBy("site_id").agg(collect_set("level").alias("levels"))
    targets = lookup_join(targets.withColumns(coords), levels, ["site_id"]).withColumn(
        "level", explode("levels")
    )
    pairs = _join_nearby_cells(queries, targets.drop("levels")).select(
        "site_id", "here", "there"
    )
    return pairs.filter(
        distance_m(col("here"), col("there")) <= col("here.reach") + _MARGIN_M
    )


def _compute_search_radius(buildings: DataFrame, min_buildings: int) -> DataFrame:
    """Compute each location's search radius (``reach``) and the matching grid ``level``.

    The radius covers at least ``min_buildings`` buildings, or all of them if there are fewer. Any
    enclosing grid cell with enough buildings gives such a radius: the distance to the farthest corner
    of their bounding box.
    """
    levels = explode(sequence(lit(0), lit(_MAX_GRID_LEVEL)))
    indexed = _with_grid_cells(buildings.drop("building").withColumn("level", levels))
    cell_keys = ["site_id", "level", *_CELL_COLUMNS]
    bounding_boxes = (
        indexed.groupBy(*cell_keys)
        .agg(count("*").alias("count"), *_bounding_box_aggs())
        .filter((col("count") >= min_buildings) | (col("level") == _MAX_GRID_LEVEL))
    )
    return (
        lookup_join(indexed.filter(col("copy") == 1), bounding_boxes, cell_keys)
        .groupBy(*LOCATION_KEY, *_AXES)
        .agg(F.min(_distance_to_box(farthest=True)).alias("reach"))
        .withColumn("level", ceil(log2(greatest("reach", lit(1.0)))).cast("int"))
    )


def _join_nearby_cells(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each query point (``here``) to the targets (``there``) in the grid cells that its ``reach`` overlaps."""
    radius = col("reach") + _MARGIN_M
    join_keys = ["site_id", "level", *_CELL_COLUMNS]
    probes = queries
    for axis, cell_col in zip(_AXES, _CELL_COLUMNS):
        cell_range = sequence(
            _cell_index(col(axis) - radius), _cell_index(col(axis) + radius)
        )
        probes = probes.withColumn(cell_col, explode(cell_range))
    return tiled_join(
        probes.select(*join_keys, struct(*queries.columns).alias("here")),
        _with_grid_cells(targets).select(
            *join_keys, struct(*targets.columns).alias("there")
        ),
        join_keys,
    )


def _bounding_box_aggs() -> list[Column]:
    """Return the min and max aggregates that define the bounding box of a group of locations."""
    return [
        agg(axis).alias(f"{prefix}_{axis}")
        for prefix, agg in (("min", F.min), ("max", F.max))
        for axis in _AXES
    ]


def _distance_to_box(farthest: bool) -> Column:
    """Return the Euclidean distance from the row's location to the farthest or nearest point of its bounding box."""
    deltas = []
    for axis in _AXES:
        from_min = col(axis) - col(f"min_{axis}")
        to_max = col(f"max_{axis}") - col(axis)
        deltas.append(
            greatest(from_min, to_max) if farthest else least(from_min, to_max, lit(0))
        )
    return sqrt(reduce(add, (delta * delta for delta in deltas)))


def _with_grid_cells(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            cell_col: _cell_index(col(axis))
            for axis, cell_col in zip(_AXES, _CELL_COLUMNS)
        }
    )


def _cell_index(coord_m: Column) -> Column:
    return floor(coord_m / F.pow(2, "level"))
