"""Tests that check zone rebalancing on synthetic sites against a brute-force search of all moves."""

import numpy as np
import pandas as pd
import pytest

from roomsweep.functions.geo import EARTH_RADIUS_M
from roomsweep.geography.rezoning import rebalance_zones
from roomsweep.workspace import materialize

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_M)


def find_improvable_buildings(site_pdf: pd.DataFrame) -> list[str]:
    """Return the buildings whose move to another zone would lower the site's cost under the default weights."""
    centres = (
        site_pdf.round({"lat": 5, "lon": 5})
        .groupby("old_zone")[["lat", "lon"]]
        .median()
        .dropna()
    )
    zone_stats = site_pdf.groupby("new_zone").urgent_rooms.agg(
        load="sum", members="size"
    )
    balance_weight = (
        12 * zone_stats.members.mean() / max(zone_stats.load.mean(), 1) ** 2
    )
    load, zone_sizes = zone_stats.loc[centres.index].to_numpy().T
    geocoded_pdf = site_pdf.dropna(subset=["lat", "old_zone"])
    old_idx, new_idx = (
        centres.index.get_indexer(geocoded_pdf[column])
        for column in ("old_zone", "new_zone")
    )
    row_idx = np.arange(len(geocoded_pdf))
    building_load = geocoded_pdf[["urgent_rooms"]].to_numpy()

    lat, lon = (np.radians(geocoded_pdf[[axis]].to_numpy()) for axis in ("lat", "lon"))
    to_lat, to_lon = np.radians(centres.to_numpy()).T
    haversine = (
        np.sin((to_lat - lat) / 2) ** 2
        + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    )
    distances_m = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))
    median_distance_m = np.median(
        [round(distance) for distance in distances_m[row_idx, old_idx] if distance > 1]
        or [1]
    )
    cost = distances_m / median_distance_m + (
        np.arange(len(centres)) != old_idx[:, None]
    )
    squared_load_delta = (
        (load + building_load) ** 2
        - load**2
        + (load[new_idx, None] - building_load) ** 2
        - load[new_idx, None] ** 2
    )
    cost_delta = (
        cost - cost[row_idx, new_idx][:, None] + balance_weight * squared_load_delta
    )
    cost_delta[row_idx, new_idx] = 0
    return list(
        geocoded_pdf.building[
            (cost_delta < -1e-4).any(axis=1) & (zone_sizes[new_idx] > 1)
        ]
    )


def make_linear_site(site_id: int, urgent_room_counts: list[int]) -> list[tuple]:
    """Build a line of three-building zones, 200 m apart, given each zone's urgent room count per building."""
    return [
        (site_id, f"B{zone}-{i}", f"Z{zone}", room_count, 200 * zone + 60 * (i - 1))
        for zone, room_count in enumerate(urgent_room_counts, 1)
        for i in range(3)
    ]


@pytest.fixture(scope="module")
def redrawn(spark) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    misassigned = [*make_linear_site(1, [1] * 30), (1, "STRAY", "Z1", 1, 6000)]
    # Single-building zones cannot give up their building, so idle zone 13 can only receive load directly from zone 1.
    overloaded = [
        (2, f"B{zone}", f"Z{zone}", 0 if zone == 13 else 40, 200 * zone)
        for zone in range(2, 31)
    ]
    overloaded += [(2, f"B1-{i}", "Z1", 20, 200 + 300 * (i - 2)) for i in range(5)]
    mixed = make_linear_site(3, rng.integers(0, 6, 40).tolist())
    mixed += [
        (3, f"STRAY{i}", f"Z{i + 1}", i % 4, int(rng.integers(8000))) for i in range(40)
    ]
    rows = [
        (*row, 0.0, float(offset_m * DEGREES_PER_METRE))
        for *row, offset_m in misassigned + overloaded + mixed
    ]
    schema = (
        "site_id bigint, building string, zone string, work int, lat double, lon double"
    )
    positions_df = materialize(spark.createDataFrame(rows, schema).coalesce(2))
    rooms_df = positions_df.selectExpr("*", "explode(sequence(0, work)) AS room")
    rooms_df = rooms_df.selectExpr("*", "IF(room > 0, 1, 5) AS priority")
    return (
        rebalance_zones(rooms_df, positions_df)
        .toPandas()
        .merge(positions_df.toPandas())
    )


def test_misassigned_building_moves_to_nearest_zone(redrawn):
    assert redrawn.query("site_id == 1 and moved")[
        ["building", "new_zone"]
    ].values.tolist() == [["STRAY", "Z30"]]


def test_idle_zone_receives_load_from_distant_zone(redrawn):
    assert "Z13" in set(redrawn.query("site_id == 2 and old_zone == 'Z1'").new_zone)


@pytest.mark.parametrize("site_id", [1, 2, 3])
def test_rebalanced_zones_are_locally_optimal(redrawn, site_id):
    site_pdf = redrawn[redrawn.site_id == site_id]
    assert set(site_pdf.new_zone) == set(site_pdf.old_zone)
    assert find_improvable_buildings(site_pdf) == []
