"""Column expressions for geospatial distances and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def distance_m(a: Column, b: Column) -> Column:
    """Return the haversine distance in metres between two structs with ``lat`` and ``lon`` in degrees."""
    lat_term = F.pow(sin(radians(b["lat"] - a["lat"]) / 2), 2)
    lon_term = F.pow(sin(radians(b["lon"] - a["lon"]) / 2), 2)
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    metres = 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
    return when(a["lat"].isNotNull() & b["lat"].isNotNull(), metres)


def to_cartesian(point: Column) -> dict[str, Column]:
    """Convert a point to ``x``, ``y`` and ``z``, in metres from a corner of the Earth's bounding box.

    A grid over these coordinates has no discontinuity at the poles or the antimeridian, and the
    Euclidean distance between two points never exceeds their great-circle distance.
    """
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return {axis: EARTH_RADIUS_M * (1 + value) for axis, value in unit_vector.items()}
