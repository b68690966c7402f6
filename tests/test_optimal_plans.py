"""Tests for the exact upper bound on urgent coverage and the optimized plan that approaches it."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, product
from random import Random

import pytest

from roomsweep.operators.exchanges import BLOCK_ROWS, optimize_shift_zones
from roomsweep.plans.optimal import max_urgent_coverage, optimal_one_zone_plan
from tests.support import STATEMENTS, collect_sorted, write_tables


@pytest.fixture(scope="module")
def facts(duck):
    def select(columns, statement, condition="true"):
        return duck.sql(
            f"SELECT {columns} FROM ({STATEMENTS.sql(statement)}) WHERE {condition}"
        ).fetchall()

    return {
        "capacity": dict(select("shift_seq, one_week_capacity", "shift_capacity")),
        "free": set(select("site_id, room, shift_seq", "shift_room_pairs", "is_free")),
        "listed": set(select("site_id, room, zone, priority", "clean_rooms")),
        "urgent": set(select("site_id, room", "clean_rooms", "priority <= 2")),
        "planned": set(select("site_id, room", "one_week_plan")),
    }


def count_per_site(rooms):
    return Counter(site for site, _ in rooms)


def reference_upper_bounds(facts):
    """Return the size of a maximum matching of urgent rooms to shift slots per site, using augmenting paths."""
    slots_by_room = defaultdict(list)
    room_by_slot = {}
    for site, room, shift in facts["free"]:
        slots_by_room[site, room] += [
            (shift, slot_index) for slot_index in range(facts["capacity"][shift])
        ]

    def try_augment(room, visited):
        for slot in slots_by_room[room]:
            if slot not in visited:
                visited.add(slot)
                if slot not in room_by_slot or try_augment(room_by_slot[slot], visited):
                    room_by_slot[slot] = room
                    return True
        return False

    return count_per_site(room for room in facts["urgent"] if try_augment(room, set()))


@pytest.mark.parametrize("limit", [1_000_000, 200])
def test_upper_bound_matches_reference(data, facts, limit_groups, monkeypatch, limit):
    limit_groups(limit)
    monkeypatch.setattr("roomsweep.operators.matching._PAIRS_PER_ROW", 0.01)
    counts = (
        count_per_site(facts["urgent"]),
        count_per_site(facts["urgent"] & facts["planned"]),
        reference_upper_bounds(facts),
    )
    expected = [
        (site, *(count[site] for count in counts))
        for site in {row[0] for row in facts["listed"]}
    ]
    assert collect_sorted(max_urgent_coverage(data.spark, data.data_dir)) == sorted(
        expected
    )


def test_optimized_plan_satisfies_constraints_and_improves_coverage(data, facts):
    picks = optimal_one_zone_plan(data.spark, data.data_dir).collect()
    rooms = {(pick.site_id, pick.room) for pick in picks}
    assert len(rooms) == len(picks)

    picks_by_shift = defaultdict(list)
    for pick in picks:
        assert (pick.site_id, pick.room, pick.shift_seq) in facts["free"]
        assert (pick.site_id, pick.room, pick.zone, pick.priority) in facts["listed"]
        picks_by_shift[pick.shift_seq].append(pick)
    for shift, shift_picks in picks_by_shift.items():
        assert len({pick.zone for pick in shift_picks}) == 1
        assert sorted(pick.pick_seq for pick in shift_picks) == list(
            range(1, len(shift_picks) + 1)
        )
        assert len(shift_picks) <= facts["capacity"][shift]

    assert (
        count_per_site(facts["planned"] & facts["urgent"])
        < count_per_site(rooms & facts["urgent"])
        <= reference_upper_bounds(facts)
    )


def test_assigns_long_shifts_to_large_zones_regardless_of_site_size_and_group_limit(
    spark, tmp_path, limit_groups
):
    # Allocating in sheet order would give the large zones to the short shifts and only the remainder to the long ones.
    rooms, shifts = [], []
    for site, num_pairs in ((1, 1), (2, 105)):
        zones = [
            f"{size} {pair}"
            for pair in range(num_pairs)
            for size in ["large"] * 6 + ["small"] * 2
        ]
        rooms += [
            {
                "site_id": site,
                "room_seq": i,
                "room_name": f"A {i}",
                "zone_name": zone,
                "priority_text": "1",
            }
            for i, zone in enumerate(zones)
        ]
        shifts += [
            {
                "site_id": site,
                "shift_seq": i,
                "day_code": "M",
                "start_text": "9:00",
                "end_text": end,
            }
            for i, end in enumerate(["9:20"] * num_pairs + ["10:00"] * num_pairs)
        ]
    data_dir = write_tables(tmp_path, room_listings=rooms, worker_shifts=shifts)
    columns = "site_id", "shift_seq", "zone", "pick_seq", "room"
    picks = collect_sorted(optimal_one_zone_plan(spark, data_dir), *columns)
    assert Counter(pick[1:3] for pick in picks if pick[0] == 1) == {
        (0, "small 0"): 2,
        (1, "large 0"): 6,
    }
    assert len({pick[4] for pick in picks if pick[0] == 2}) == 840

    limit_groups(800)
    assert collect_sorted(optimal_one_zone_plan(spark, data_dir), *columns) == picks


def write_site_tables(output_dir, shifts, rooms):
    """Write the rows from ``generate_sites`` as raw tables, treating their times as hours on a single Monday."""

    def format_hour(hour):
        return f"{(hour - 1) % 12 + 1}:00 {'AM' if hour < 12 else 'PM'}"

    booking_defaults = {
        "booking_id": 0,
        "status": "Confirmed",
        "day_code": "Mon",
        "date_text": "2026-01-05",
    }
    return write_tables(
        output_dir,
        worker_shifts=[
            {"site_id": site, "shift_seq": shift_seq, "day_code": "M"}
            | {
                "start_text": f"2026-01-05 {start}:00",
                "end_text": f"2026-01-05 {end}:00",
            }
            for site, shift_seq, _, start, end, _ in shifts
        ],
        room_listings=[
            {
                "site_id": site,
                "room_seq": i,
                "room_name": room,
                "zone_name": zone,
                "priority_text": "41"[is_urgent],
            }
            for i, (site, room, zone, is_urgent, _) in enumerate(rooms)
        ],
        class_bookings=[
            booking_defaults
            | {
                "site_id": site,
                "locations": room,
                "start_text": format_hour(start),
                "end_text": format_hour(end),
            }
            for site, room, _, _, busy_spans in rooms
            for start, end in busy_spans
        ],
    )


def generate_sites(num_sites, zones):
    rng, shifts, rooms = Random(3), [], []
    for site in range(num_sites):
        for _ in range(rng.randint(2, zones + 3)):
            start = rng.randint(8, 13)
            hours = rng.choice([1, 1, 2])
            shifts.append(
                (
                    site,
                    len(shifts),
                    f"z{rng.randrange(zones)}",
                    start,
                    start + hours,
                    6 * hours,
                )
            )
        for room in range(rng.randint(8, 20) * zones):
            zone = rng.randrange(zones)
            busy_spans = [
                (hour, hour + 1)
                for hour in range(8, 15)
                if rng.random() < (0.8 if (hour + zone) % 3 else 0.2)
            ]
            rooms.append(
                (site, f"A {room}", f"z{zone}", rng.random() < 0.7, busy_spans)
            )
    return shifts, rooms


def assert_locally_optimal(shifts, rooms, zone_by_shift):
    """Assert that no single move or swap improves ``zone_by_shift``, and return the number of urgent rooms covered."""

    @cache
    def compute_zone_coverage(site, zone, zone_shifts):
        urgent_rooms = [
            (room, spans)
            for s, room, z, is_urgent, spans in rooms
            if (s, z, is_urgent) == (site, zone, True)
        ]
        free_pairs = [
            (site, room, shift_seq)
            for (room, spans), (_, shift_seq, _, start, end, _) in product(
                urgent_rooms, zone_shifts
            )
            if not any(
                busy_from < end and busy_to > start for busy_from, busy_to in spans
            )
        ]
        capacity = {shift[1]: shift[5] for shift in zone_shifts}
        return reference_upper_bounds(
            {
                "free": free_pairs,
                "capacity": capacity,
                "urgent": [(site, room) for room, _ in urgent_rooms],
            }
        )[site]

    def compute_site_coverage(site, moves):
        assignment = {
            shift: moves.get(shift, zone_by_shift.get(shift[1]))
            for shift in shifts
            if shift[0] == site
        }
        return sum(
            compute_zone_coverage(
                site, zone, tuple(s for s in assignment if assignment[s] == zone)
            )
            for zone in {*assignment.values()}
        )

    for shift, zone in product(shifts, {room[2] for room in rooms}):
        assert compute_site_coverage(shift[0], {shift: zone}) <= compute_site_coverage(
            shift[0], {}
        )
    for a, b in (pair for pair in combinations(shifts, 2) if pair[0][0] == pair[1][0]):
        assert compute_site_coverage(
            a[0], {a: zone_by_shift.get(b[1]), b: zone_by_shift.get(a[1])}
        ) <= compute_site_coverage(a[0], {})
    return sum(
        compute_site_coverage(site, {}) for site in {shift[0] for shift in shifts}
    )


def test_plan_is_locally_optimal_with_booking_conflicts(spark, tmp_path):
    shifts, rooms = generate_sites(30, zones=4)
    # Add two equal-length shifts. The standard plan assigns each to the zone that is booked during that shift.
    for zone, hour in (("A", 9), ("B", 13)):
        shifts.append((99, len(shifts), None, hour, hour + 1, 6))
        rooms += [
            (99, f"{zone} {i}", zone, True, [(hour, hour + 1)] * (i < 5))
            for i in range(6)
        ]
    picks = optimal_one_zone_plan(
        spark, write_site_tables(tmp_path, shifts, rooms)
    ).collect()
    assert sum(pick.site_id == 99 for pick in picks) == 12
    zone_by_shift = {pick.shift_seq: pick.zone for pick in picks}
    assert assert_locally_optimal(shifts, rooms, zone_by_shift) == sum(
        pick.priority == 1 for pick in picks
    )


def run_exchange_shifts(spark, shifts, rooms, block_rows):
    spans_type = "array<struct<busy_from: bigint, busy_to: bigint>>"
    tables = (
        (
            shifts,
            "site_id bigint, shift_seq bigint, zone string, work_from bigint, work_to bigint, capacity int",
        ),
        (
            rooms,
            f"site_id bigint, room string, zone string, is_urgent boolean, busy {spans_type}",
        ),
    )
    tables = (spark.createDataFrame(*table).coalesce(1) for table in tables)
    return dict(
        collect_sorted(optimize_shift_zones(*tables, block_rows), "shift_seq", "zone")
    )


def test_multi_block_site_converges_to_local_optimum(spark):
    shifts, rooms = generate_sites(4, zones=6)
    zone_by_shift = run_exchange_shifts(spark, shifts, rooms, block_rows=600)
    assert (
        len(zone_by_shift) == len(shifts)
        and assert_locally_optimal(shifts, rooms, zone_by_shift) > 0
    )


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 300])
def test_reassigns_shifts_to_zone_larger_than_block(spark, block_rows):
    shifts = [(1, i, "small", 9, 10, 6) for i in range(3)]
    rooms = [(1, f"A {i}", "large" if i else "small", True, []) for i in range(400)]
    assert run_exchange_shifts(spark, shifts, rooms, block_rows) == dict.fromkeys(
        range(3), "large"
    )
