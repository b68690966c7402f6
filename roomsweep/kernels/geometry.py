"""Distance, routing and clustering algorithms for a bounded set of buildings."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from roomsweep.kernels.arrays import flatten_structs, values

# Number of k-means initializations to try.
_NUM_RESTARTS = 4
# Relative cost reduction that must be exceeded for a building to move to another zone.
_MIN_IMPROVEMENT = 1e-9


def central_angle(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """Return the great-circle angle in radians between coordinates given in degrees."""
    lat_term = np.sin(np.radians(lat_b - lat_a) / 2) ** 2
    lon_term = np.sin(np.radians(lon_b - lon_a) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * lon_term
    )
    return 2 * np.arcsin(np.sqrt(np.minimum(haversine, 1.0)))


def arc_totals(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the weighted sum (``total``) and maximum (``widest``) of the angles between each row's two blocks."""
    totals, max_angles = [], []
    for (lat_a, lon_a, weight_a), (lat_b, lon_b, weight_b) in zip(
        _split_struct_arrays(left), _split_struct_arrays(right)
    ):
        angles = central_angle(lat_a[:, None], lon_a[:, None], lat_b, lon_b)
        totals.append(weight_a @ angles @ weight_b)
        max_angles.append(angles.max())
    columns = [pa.array(column, pa.float64()) for column in (totals, max_angles)]
    return pa.StructArray.from_arrays(columns, ["total", "widest"])


def nearest_first(stops: pa.Array) -> pa.Array:
    """Return each row's stop indices in greedy nearest-neighbour order.

    The route starts at the stop with the smallest third field. Ties are broken by the lowest index.
    """
    routes = []
    for lat, lon, start_rank in _split_struct_arrays(stops):
        route = [int(start_rank.argmin())]
        visited = np.zeros(len(lat), dtype=bool)
        for _ in range(len(lat) - 1):
            current = route[-1]
            visited[current] = True
            route.append(
                int(
                    np.where(
                        visited,
                        np.inf,
                        central_angle(lat[current], lon[current], lat, lon),
                    ).argmin()
                )
            )
        routes.append(route)
    return pa.array(routes, pa.list_(pa.int32()))


def label_components(edges: pa.Table) -> pa.Table:
    """Label each node of one site's graph with the smallest node in its connected ``component``, using union-find."""
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in zip(values(edges["node"]), values(edges["other"])):
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    nodes = list(parent)
    site_ids = pa.repeat(edges["site_id"][0], len(nodes))
    return pa.table(
        {
            "site_id": site_ids,
            "node": nodes,
            "component": [find_root(node) for node in nodes],
        }
    )


def fit_centres(places: pa.Table) -> pa.Table:
    """Fit ``zone_count`` centres to one site's distinct, weighted locations by running k-means to convergence.

    Initializes from the ``centres`` column if present, and otherwise from the best of several seeded
    k-means++ runs. No cluster is left empty.
    """
    places = places.sort_by([("x", "ascending"), ("y", "ascending")])
    points = np.column_stack([places["x"].to_numpy(), places["y"].to_numpy()])
    weights = places["buildings"].to_numpy()
    k = places["zone_count"][0].as_py()
    if "centres" in places.column_names:
        initial_centres = np.array(
            [
                (centre["x"], centre["y"])
                for centre in places["centres"].drop_null()[0].as_py()
            ]
        )
    else:
        rng = np.random.default_rng(0)
        fits = (
            _run_lloyd(points, weights, _init_centres(points, weights, k, rng))
            for _ in range(_NUM_RESTARTS)
        )
        _, initial_centres = min(fits, key=lambda fit: fit[0])
    _, centres = _run_lloyd(points, weights, initial_centres)
    return pa.table(
        {
            "site_id": pa.repeat(places["site_id"][0], k),
            "x": centres[:, 0],
            "y": centres[:, 1],
        }
    )


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    selected = []
    min_sq_dists = np.full(len(points), np.inf)
    for _ in range(k):
        sampling_weights = (
            weights * np.maximum(min_sq_dists, np.finfo(float).tiny)
            if selected
            else weights.astype(float)
        )
        sampling_weights[selected] = 0
        selected.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - points[selected[-1]]) ** 2).sum(axis=1)
        )
    return points[selected]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    x, y = np.ascontiguousarray(points.T)
    seen = set()
    while True:
        # Break distance ties in favour of the first sorted centre, matching the downstream assignment in Spark.
        centres = centres[np.lexsort(centres.T[::-1])]
        sq_dists = (x - centres[:, :1]) ** 2 + (y - centres[:, 1:]) ** 2
        labels, min_sq_dists = sq_dists.argmin(axis=0), sq_dists.min(axis=0)
        if centres.tobytes() in seen:
            return (weights * min_sq_dists).sum(), centres
        seen.add(centres.tobytes())
        sizes = np.bincount(labels, weights, len(centres))
        sums = [np.bincount(labels, weights * axis, len(centres)) for axis in (x, y)]
        centres = np.column_stack(sums) / np.maximum(sizes, 1)[:, None]
        centres[sizes == 0] = points[min_sq_dists.argmax()]


def rebalance(options: pa.Table) -> pa.Table:
    """Greedily apply the best move in a site's ``options`` until none lowers the cost; return the moved buildings.

    Each row pairs a building with a candidate ``target`` zone and that zone's site-wide ``load`` and ``members``.
    ``stays`` marks the row for the building's current zone. A move never leaves a zone empty.
    """
    options = options.sort_by([("building", "ascending"), ("target", "ascending")])
    _, building_ids = np.unique(options["building"].to_numpy(), return_inverse=True)
    _, first_rows, zone_ids = np.unique(
        options["target"].to_numpy(), return_index=True, return_inverse=True
    )
    cost, scale, workload = (
        options[name].to_numpy() for name in ("cost", "scale", "urgent_rooms")
    )
    load, zone_sizes = (
        options[name].to_numpy()[first_rows] for name in ("load", "members")
    )
    initial_rows = np.flatnonzero(options["stays"].to_numpy())
    selected_rows = initial_rows.copy()
    while True:
        current_rows = selected_rows[building_ids]
        marginal_cost = cost + 2 * scale * workload * (
            load[zone_ids] - workload * (zone_ids == zone_ids[current_rows])
        )
        gain = np.where(
            zone_sizes[zone_ids[current_rows]] > 1,
            marginal_cost[current_rows] * (1 - _MIN_IMPROVEMENT) - marginal_cost,
            0,
        )
        best_row = gain.argmax()
        if gain[best_row] <= 0:
            return options.select(["site_id", "building", "target"]).take(
                selected_rows[selected_rows != initial_rows]
            )
        for zone_id, sign in (
            (zone_ids[current_rows[best_row]], -1),
            (zone_ids[best_row], 1),
        ):
            zone_sizes[zone_id] += sign
            load[zone_id] += sign * workload[best_row]
        selected_rows[building_ids[best_row]] = best_row


def _split_struct_arrays(column: pa.Array) -> list[list[np.ndarray]]:
    offsets, fields = flatten_structs(column)
    return [[field[start:end] for field in fields] for start, end in pairwise(offsets)]
