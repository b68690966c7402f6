"""Test approximate aggregates against exact results, and model predictions against held-out rows."""

from collections import Counter

from datetime import datetime

import numpy as np
import pytest

from roomsweep.geography.rezoning import balanced_rezoning, rebalance_zones
from roomsweep.learning.building_groups import group_buildings, learn_building_zones
from roomsweep.learning.check_models import learn_check_minutes, learn_issue_risk
from roomsweep.learning.priorities import learn_room_priority
from roomsweep.reports.estimates import approx_booked_rooms, approx_check_time_quantiles
from roomsweep.workspace import materialize
from tests.odd_rows import generate_edge_case_tables
from tests.support import STATEMENTS, connect_duckdb, collect_sorted, write_tables


@pytest.fixture(scope="module")
def medium(sample_dir):
    return str(sample_dir / "sf0.01")


def test_approx_booked_rooms_within_five_percent(spark, medium):
    exact = connect_duckdb(medium).sql(f"""
        SELECT site_id, date_trunc('week', start_date)::DATE AS week, count(*), count(DISTINCT (site_id, room))
        FROM ({STATEMENTS.sql("clean_bookings")})
        WHERE start_date IS NOT NULL AND room <> ''
        GROUP BY GROUPING SETS ((site_id), (week), ())
        """)
    expected = {
        (site_id, week): (row_count, room_count)
        for site_id, week, row_count, room_count in exact.fetchall()
    }
    for grain, site_id, week, row_count, estimate in approx_booked_rooms(
        spark, medium
    ).collect():
        exact_row_count, exact_room_count = expected.pop((site_id, week))
        assert grain == ("week" if week else "all" if site_id is None else "site")
        assert row_count == exact_row_count and abs(estimate - exact_room_count) <= max(
            2, 0.05 * exact_room_count
        )
    assert not expected


def test_approx_quantiles_within_rank_error_tolerance(data, duck):
    exact = duck.sql(f"""
        SELECT room_type, list(minutes_spent)
        FROM ({STATEMENTS.sql("logged_checks")})
        JOIN ({STATEMENTS.sql("main_listings")}) USING (site_id, room)
        WHERE isfinite(minutes_spent) AND minutes_spent > 0
        GROUP BY ALL
        """)
    expected = dict(exact.fetchall())
    for row in approx_check_time_quantiles(data.spark, data.data_dir).collect():
        minutes = np.sort(expected.pop(row.room_type))
        assert row[1:4] == (len(minutes), (minutes > 5).sum(), (minutes > 10).sum())
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = np.flatnonzero(minutes == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(minutes)).min()
                <= 0.005 * len(minutes) + 1
            )
    assert not expected


def test_priority_model_outperforms_mean_baseline(spark, medium):
    predictions = learn_room_priority(spark, medium).toPandas()
    assert predictions.predicted_priority.between(1, 5).all()
    rmse = (
        (predictions.known_priority - predictions.predicted_priority) ** 2
    ).mean() ** 0.5
    assert rmse < 0.65 * predictions.known_priority.std()


def test_check_minutes_model_outperforms_constant_baseline(spark, medium):
    predictions = learn_check_minutes(spark, medium).toPandas()
    mae = (predictions.actual_minutes - predictions.predicted_minutes).abs().mean()
    assert mae < 0.65 * (predictions.actual_minutes - 10).abs().mean()


def test_issue_risk_model_meets_auc_and_calibration_thresholds(spark, medium):
    predictions = learn_issue_risk(spark, medium).toPandas().dropna()
    has_issue = predictions.issue_found.astype(bool)
    auc = (predictions.risk.rank()[has_issue].mean() - (has_issue.sum() + 1) / 2) / (
        ~has_issue
    ).sum()
    assert auc > 0.62 and abs(predictions.risk.mean() - has_issue.mean()) < 0.02


def test_room_priority_prediction_has_no_target_leakage(spark, tmp_path):
    tables = generate_edge_case_tables()
    room_types = ["Lab", "Lab", None]
    target_listings = [
        {"site_id": 0, "room_seq": i, "room_name": "Q 1", "room_type": room_type}
        for i, room_type in enumerate(room_types)
    ]

    def predict_with_priority(priority):
        listings = tables["room_listings"] + [
            row | {"priority_text": priority} for row in target_listings
        ]
        data_dir = write_tables(
            tmp_path / priority, **tables | {"room_listings": listings}
        )
        return collect_sorted(
            learn_room_priority(spark, data_dir), "room_seq", "predicted_priority"
        )

    with_label = predict_with_priority("5")
    without_label = predict_with_priority("tbd")
    assert with_label[: len(target_listings)] == without_label[: len(target_listings)]
    assert with_label != without_label and all(
        1 <= value <= 5 for _, value in with_label
    )


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [(learn_check_minutes, "predicted_minutes", 120), (learn_issue_risk, "risk", 1)],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, job, column, highest
):
    tables = generate_edge_case_tables()
    cutoff = datetime(2026, 1, 19)
    baseline = collect_sorted(
        job(spark, write_tables(tmp_path / "before", **tables)), "check_id", column
    )
    holdout_rows = [
        row
        for row in tables["room_checks"]
        if row["checked_at"] and row["checked_at"] >= cutoff
    ]
    for row in holdout_rows:
        row.update(minutes_spent=99.0, issue_found=True, checked_at=cutoff)
    tables["room_checks"].reverse()
    assert (
        collect_sorted(
            job(spark, write_tables(tmp_path / "after", **tables)), "check_id", column
        )
        == baseline
    )
    assert [check_id for check_id, _ in baseline] == sorted(
        {row["check_id"] for row in holdout_rows if (row["room_name"] or "").strip()}
    )
    assert all(0 < value <= highest for _, value in baseline)


@pytest.mark.parametrize(("limit", "side"), [(1_000_000, 128), (10, 4)])
def test_buildings_are_assigned_to_nearest_zone_centroid(
    data, limit_groups, monkeypatch, limit, side
):
    limit_groups(limit)
    monkeypatch.setattr("roomsweep.learning.building_groups.GRID_SIDE", side)
    monkeypatch.setattr("roomsweep.learning.building_groups.DETAILED_PLACES", limit)
    positions = data.positions.toPandas()
    buildings = (
        learn_building_zones(data.spark, data.data_dir).toPandas().merge(positions)
    )
    assert len(buildings) == len(positions)
    for _, site in buildings.sort_values("building").groupby("site_id"):
        num_zones = min(-(-len(site) // 5), len(site[["lat", "lon"]].drop_duplicates()))
        assert list(site.zone_no.unique()) == list(range(1, num_zones + 1)) and set(
            site.zone_count
        ) == {num_zones}
        centroids = site[["centre_lat", "centre_lon"]].to_numpy()
        assert np.allclose(
            site.groupby("zone_no")[["lat", "lon"]].transform("mean"), centroids
        )
        offsets = site[["lat", "lon"]].to_numpy()[:, None] - centroids
        distances = np.linalg.norm(
            offsets * [1, np.cos(np.radians(site.lat.mean()))], axis=2
        )
        assert (distances.diagonal() <= distances.min(axis=1) + 1e-7).all()


@pytest.fixture(scope="module")
def town(spark):
    """Return 1,200 buildings with one urgent room each, split across four zones of very different sizes."""
    coords = np.random.default_rng(0).random((1200, 2)).tolist()
    rows = [
        (1, f"B{i}", f"{y > 0.3} {x > 0.4}", y / 100, x / 100)
        for i, (y, x) in enumerate(coords)
    ]
    buildings_df = spark.createDataFrame(
        rows, "site_id bigint, building string, zone string, lat double, lon double"
    )
    return materialize(
        buildings_df.selectExpr("*", "building AS room", "1 AS priority").coalesce(2)
    )


def test_learned_zones_are_independent_of_group_limit(town, limit_groups):
    positions_df = town.select("site_id", "building", "lat", "lon")
    zones = collect_sorted(group_buildings(positions_df))
    limit_groups(500)
    assert collect_sorted(group_buildings(positions_df)) == zones


def test_rebalanced_zones_are_independent_of_group_limit(town, limit_groups):
    zones = collect_sorted(rebalance_zones(town, town))
    assert max(Counter(row[4] for row in zones).values()) < 340
    limit_groups(50)
    assert collect_sorted(rebalance_zones(town, town)) == zones


def test_rezoning_balances_workload_by_moving_boundary_buildings(spark, tmp_path):
    # Three streets of 20 buildings with one urgent room each. Two of the streets share a zone.
    grid = {
        street + house: (y, x)
        for y, street in enumerate("ABC")
        for x, house in enumerate("ABCDEFGHIJKLMNOPQRST")
    }
    rooms = [
        {"site_id": 1, "room_seq": i, "room_name": f"{name} 1", "priority_text": "1"}
        | {"zone_name": "north" if name[0] == "C" else "south"}
        for i, name in enumerate([*grid, "UNMAPPED"])
    ]
    positions = [
        {
            "site_id": 1,
            "coord_seq": i,
            "building": name,
            "lat_text": f"{y}e-3",
            "lon_text": f"{x}e-4",
        }
        for i, (name, (y, x)) in enumerate(grid.items())
    ]
    result = balanced_rezoning(
        spark, write_tables(tmp_path, room_listings=rooms, building_coords=positions)
    ).collect()
    moves = [
        (row.building[0], row.old_zone, row.new_zone) for row in result if row.moved
    ]
    assert len(result) == len(rooms)
    assert set(moves) == {("B", "south", "north")} and 4 <= len(moves) <= 10
