"""Walking routes between the buildings visited in a shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    get,
    lag,
    posexplode,
    sort_array,
    struct,
    when,
)

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.functions.geo import distance_m
from roomsweep.geography.zones import BUILDING_KEY
from roomsweep.kernels.geometry import nearest_first
from roomsweep.operators.selection import SHIFT_KEY
from roomsweep.plans.standard import compute_one_week_picks


def build_walking_routes(picks: DataFrame, positions: DataFrame) -> DataFrame:
    """Order each shift's mapped buildings into a nearest-neighbour route, starting from its first pick.

    Each route is computed within a single row, whose size is bounded by the shift's room capacity.
    """
    stops = (
        picks.groupBy(*SHIFT_KEY, "building")
        .agg(count("*").alias("rooms"), F.min("pick_seq").alias("first_pick"))
        .join(positions, BUILDING_KEY)
        .groupBy(*SHIFT_KEY)
        .agg(
            sort_array(
                collect_list(struct("building", "rooms", "lat", "lon", "first_pick"))
            ).alias("stops")
        )
    )
    visit_order = arrow_udf(nearest_first, "array<int>")(
        arrays_zip("stops.lat", "stops.lon", "stops.first_pick")
    )
    route_window = Window.partitionBy(*SHIFT_KEY).orderBy("stop_no")
    leg_distance = when(
        col("stop_no") > 1, distance_m(col("previous"), col("stop"))
    ).otherwise(0.0)
    return (
        stops.select("*", posexplode(visit_order))
        .select(
            *SHIFT_KEY,
            (col("pos") + 1).alias("stop_no"),
            get("stops", "col").alias("stop"),
        )
        .withColumn("previous", lag("stop").over(route_window))
        .select(
            *SHIFT_KEY,
            "stop_no",
            "stop.building",
            "stop.rooms",
            leg_distance.alias("leg_m"),
        )
        .withColumn("walked_m", F.sum("leg_m").over(route_window))
    )


def shift_walking_routes(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the route of every shift in the one-week plan, with the distance of each leg."""
    data = Dataset(spark, data_dir)
    return build_walking_routes(compute_one_week_picks(data, config), data.positions)
