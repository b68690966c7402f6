"""Property-based tests that check the in-task kernels against brute-force references."""

from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roomsweep.kernels.geometry import fit_centres, label_components
from roomsweep.kernels.matching import Matching
from roomsweep.kernels.turns import dispatch_turns

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

spans = st.tuples(st.integers(0, 6), st.integers(0, 6))
room_sets = st.integers(0, 2**7 - 1)
shift_lists = st.lists(st.tuples(st.integers(0, 3), room_sets), min_size=1, max_size=5)

QUEUE_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("zone", "room", "building", "room_type")),
        *((name, pa.string()) for name in ("order_building", "order_room")),
        *((name, pa.int64()) for name in ("priority", "room_seq", "urgent_listings")),
        (
            "busy",
            pa.list_(pa.struct([("busy_from", pa.int64()), ("busy_to", pa.int64())])),
        ),
    ]
)


def reference_max_coverage(shifts):
    """Return the maximum number of assignable rooms, using the max-flow min-cut theorem."""

    def compute_cut_capacity(cut_flags):
        room_mask = 0
        for (_, candidate_mask), is_cut in zip(shifts, cut_flags):
            room_mask |= 0 if is_cut else candidate_mask
        return room_mask.bit_count() + sum(
            shift[0] * is_cut for shift, is_cut in zip(shifts, cut_flags)
        )

    return min(map(compute_cut_capacity, product([False, True], repeat=len(shifts))))


@property_test_settings
@given(
    listings=st.dictionaries(
        st.tuples(st.sampled_from("xyz"), st.sampled_from("abcdefg")), st.integers(1, 4)
    ),
    busy=st.dictionaries(st.sampled_from("abcdefg"), st.lists(spans, max_size=2)),
    shifts=st.lists(st.tuples(spans, st.integers(1, 3)), min_size=1, max_size=6),
    fallback=st.booleans(),
)
def test_each_turn_assigns_highest_priority_free_rooms_in_best_zone(
    listings, busy, shifts, fallback
):
    queue = [
        {"zone": zone, "room": room, "priority": priority, "room_seq": i}
        | {"urgent_listings": int(priority <= 2), "busy": busy.get(room, [])}
        for i, ((zone, room), priority) in enumerate(listings.items())
    ]
    turns = [
        {
            "shift_seq": i,
            "work_from": start,
            "slot_to": end,
            "slots": 1,
            "slot_capacity": capacity,
        }
        for i, ((start, end), capacity) in enumerate(shifts)
    ]
    tables = pa.Table.from_pylist(turns[::-1]), pa.Table.from_pylist(
        queue[::-1], QUEUE_SCHEMA
    )
    assignments = dispatch_turns(
        *tables, ["shift_seq"], ["shift_seq"], fallback, repeat=False
    ).to_pylist()

    for i, ((start, end), capacity) in enumerate(shifts):
        assigned_rooms = {row["room"] for row in assignments if row["shift_seq"] < i}
        unassigned = [row for row in queue if row["room"] not in assigned_rooms]
        available = [
            row
            for row in unassigned
            if all(b <= start or a >= end for a, b in row["busy"])
        ]
        scores = Counter(row["zone"] for row in unassigned if row["urgent_listings"])
        zones = sorted({row["zone"] for row in (available if fallback else unassigned)})
        best_zone = max(zones, key=scores.__getitem__, default=None)
        candidates = sorted(
            (row for row in available if row["zone"] == best_zone),
            key=lambda row: row["priority"],
        )
        actual = [
            row["room"]
            for row in assignments
            if row["shift_seq"] == i and row["pick_seq"]
        ]
        assert actual == [row["room"] for row in candidates[:capacity]]


@property_test_settings
@given(shift_lists)
def test_matching_is_valid_and_maximum(shifts):
    matching = Matching(*zip(*shifts))
    for assigned_mask, (capacity, candidate_mask) in zip(matching.holds, shifts):
        assert (
            assigned_mask & ~candidate_mask == 0
            and assigned_mask.bit_count() <= capacity
        )
    assert sum(matching.holds) == matching.covered
    assert sum(
        assigned_mask.bit_count() for assigned_mask in matching.holds
    ) == reference_max_coverage(shifts)
    assert matching.covered.bit_count() == reference_max_coverage(shifts)


@property_test_settings
@given(
    st.lists(st.tuples(*[st.sampled_from("abcdefghij")] * 2), min_size=1, max_size=12)
)
def test_connected_components_are_labelled_by_smallest_node(edges):
    @cache
    def find_reachable(nodes):
        expanded = nodes.union(*(edge for edge in edges if nodes.intersection(edge)))
        return nodes if expanded == nodes else find_reachable(expanded)

    table = pa.Table.from_pylist(
        [{"site_id": 1, "node": a, "other": b} for a, b in edges]
    )
    labels = {
        row["node"]: row["component"] for row in label_components(table).to_pylist()
    }
    assert labels == {
        node: min(find_reachable(frozenset(node))) for edge in edges for node in edge
    }


@property_test_settings
@given(
    st.dictionaries(spans, st.integers(1, 9), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_centroids_are_weighted_means_of_nearest_points(locations, max_clusters):
    k = min(max_clusters, len(locations))
    points = np.array(list(locations), float)
    weights = np.array(list(locations.values()))
    columns = {"x": points[:, 0], "y": points[:, 1], "buildings": weights}
    fitted = fit_centres(
        pa.table(
            columns
            | {"site_id": [1] * len(locations), "zone_count": [k] * len(locations)}
        )
    )
    centroids = np.column_stack([fitted["x"], fitted["y"]])
    labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    means = [
        np.average(points[labels == i], axis=0, weights=weights[labels == i])
        for i in range(k)
    ]
    assert np.allclose(means, centroids)
