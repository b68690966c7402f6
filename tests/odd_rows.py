"""Generate small raw tables with many edge-case values. All names and malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count
from random import Random

SITE_IDS = (-3, 0, 9_000_000_000)
ROOMS_ONLY = 901
SHIFTS_ONLY = 902
BOOKINGS_ONLY = 903

ROOM_NAMES = [
    *(
        f"{building} {number}"
        for building in ("A", "AB", "C", "DD", "E", "FG")
        for number in (1, 9, 10, 110)
    ),
    *(
        "Hall 3",
        "annex 1",
        "Île 2",
        "Ａ 1",
        "\U0001d400 1",
        'A "7"',
        "A\\8",
        "A, B",
        "#1",
        "A\n2",
    ),
    *("\tA 1\xa0", " C 9 ", " ", " NA ", "L" + "o" * 62, "L" + "o" * 90 + "ng"),
]
ROOM_NAME_TYPOS = [
    "a 1",
    "A-10",
    "AB1",
    "AB 11",
    "A 1100",
    "Ile 2",
    "x",
    "-",
    "Online",
    "L" + "o" * 63,
    "L" + "o" * 89 + "ng",
]
MISSING_VALUES = [None, "", "N/A", "nan", "NULL"]
ZONES = ["North", " North\t", "north", "10", "2", " ", "Ｚ", "\U0001d419", None, "NA"]
PRIORITIES = [
    *"1122345",
    "2.9",
    "-1.5",
    "0",
    "3e0",
    " +1 ",
    ".5",
    "2.",
    "1d",
    "inf",
    "1e99",
    "٢",
    None,
]
PERSONS = ["Ana", "Ana ", "ana", "Ø, Bo", 'C "D"', None, "None"]
# 2026-03-08 02:30 falls in a DST gap in the test session's time zone.
DATES = [
    *["2026-01-05", "1/6/2026", "01/07/2026"] * 4,
    "2026-01-12",
    "2026-03-08",
    "2025-12-29",
]
BAD_DATES = [
    "2026-02-30",
    "2026-1-5",
    "1/5/26",
    "0000-01-01",
    " 2026-01-05",
    "2026-01-05\n",
    "TBA",
    None,
]
BAD_TIMES = [
    "noon",
    "14:30",
    "0:30 AM",
    "13:00 PM",
    "9:60 AM",
    "9:10AM",
    "9:10 AM\n",
    " 9:10 AM",
    "",
    None,
]
SHIFT_TIMES = [
    ("9:00", "9:25"),
    ("09:00", "10:00"),
    ("9:30 AM", "9:50:30 am"),
    ("10:00", "10:09:59"),
    ("10:00", "10:10"),
    ("11:45 AM", "12:30 PM"),
    ("13:00:30", "13:40"),
    ("12:00 AM", "0:35"),
    ("1:50", "2:30"),
    ("22:00", "2:00"),
    ("9:00", "9:00"),
    ("24:00", "9:00"),
    ("9:00", "0:10 PM"),
]
DAYS = [("Mon", "M"), ("Tue", "Tu"), ("Weds", "W")]


def generate_edge_case_tables(
    seed: int = 1, sites: tuple[int, ...] = SITE_IDS
) -> dict[str, list[dict]]:
    rng, ids = Random(seed), count(10**12, 3)
    bookings = [
        _generate_booking(rng, next(ids), site_id)
        for site_id in (*sites, BOOKINGS_ONLY)
        for _ in range(150)
    ]
    changes = [
        _generate_change(rng, next(ids), rng.choice(bookings[::6])) for _ in range(250)
    ]
    checks = [
        _generate_check(rng, next(ids), site_id)
        for site_id in sites
        for _ in range(120)
    ]
    return {
        "class_bookings": bookings + rng.sample(bookings, 40),
        "booking_changes": changes + rng.sample(changes, 30),
        "room_checks": checks + rng.sample(checks, 30),
        "worker_shifts": [
            _shift(rng, next(ids), site_id)
            for site_id in (*sites, SHIFTS_ONLY)
            for _ in range(24)
        ],
        "room_listings": [
            _generate_listing(rng, next(ids), site_id)
            for site_id in (*sites, ROOMS_ONLY)
            for _ in range(70)
        ],
        "building_coords": [
            {
                "coord_seq": next(ids),
                "site_id": site_id,
                "building": name,
                "lat_text": lat,
                "lon_text": lon,
            }
            for site_id, origin in zip(sites, [(10, 179.999), (89.999, 0), (-33, 18)])
            for name, lat, lon in _generate_positions(rng, *origin)
        ],
        "site_settings": [
            {
                "site_id": site_id,
                "check_minutes": minutes,
                "time_factor": factor,
                "buffer_minutes": buffer,
            }
            for site_id, (minutes, factor, buffer) in zip(
                sites, [(7, 0.5, 5), (0, float("nan"), -1), (5, 50, None)]
            )
        ],
    }


def _choose_with_edge_cases(
    rng: Random, typical_values: list, edge_cases: list
) -> object:
    return rng.choice(edge_cases if rng.random() < 0.1 else typical_values)


def _format_class_time(minutes: int) -> str:
    return (datetime.min + timedelta(minutes=minutes)).strftime("%I:%M %p")


def _generate_booking(rng: Random, booking_id: int, site_id: int) -> dict:
    date_index = rng.randrange(len(DATES))
    start = rng.choice([0, 130, *range(450, 840, 10), 1075, 1400])
    end = start + rng.choice([-20, 0, 1, 10, 30, 50, 50, 110, 600]) % 1440
    rooms = [
        rng.choice(ROOM_NAMES + ROOM_NAME_TYPOS + [""])
        for _ in range(rng.choice([1, 1, 2, 5]))
    ]
    return {
        "booking_id": booking_id,
        "site_id": site_id,
        "status": _choose_with_edge_cases(
            rng, ["Confirmed"], ["confirmed", "Confirmed ", "Cancelled", None]
        ),
        "day_code": _choose_with_edge_cases(
            rng, [DAYS[date_index % 3][0]], ["Wed", "Sat", "Fri", "mon", None]
        ),
        "date_text": _choose_with_edge_cases(rng, [DATES[date_index]], BAD_DATES),
        "start_text": _choose_with_edge_cases(
            rng,
            [_format_class_time(start), _format_class_time(start).lstrip("0").lower()],
            BAD_TIMES,
        ),
        "end_text": _choose_with_edge_cases(rng, [_format_class_time(end)], BAD_TIMES),
        "locations": _choose_with_edge_cases(
            rng, [", ".join(rooms), ",".join(rooms * 2)], MISSING_VALUES
        ),
        "last_date_text": rng.choice(
            ["2026-01-26", "3/9/2026", "2027-01-06", "2025-01-01", "x", None]
        ),
        "event_title": rng.choice(
            ['a, "b"\\', "two\nlines", "a\r\nb\rc", '"', " ", " NA", "\\N", None]
        ),
    }


def _generate_change(rng: Random, change_id: int, booking: dict) -> dict:
    key = {
        "booking_id": booking["booking_id"] + rng.choice([0, 0, 1]),
        "site_id": booking["site_id"],
    }
    is_deleted = rng.random() < 0.25
    return {
        **(key if is_deleted else _generate_booking(rng, *key.values())),
        "change_id": change_id,
        "is_deleted": is_deleted,
        "changed_at": datetime(2026, 1, rng.randint(1, 3)),
        "received_at": datetime(2026, 1, 9),
    }


def _shift(rng: Random, shift_seq: int, site_id: int) -> dict:
    date_index = rng.randrange(len(DATES))
    date_prefix = _choose_with_edge_cases(
        rng, [f"{DATES[date_index]} "], ["", "", " ", "2026-02-30 ", "2026-01-05T"]
    )
    start, end = _choose_with_edge_cases(
        rng,
        [(date_prefix + start, date_prefix + end) for start, end in SHIFT_TIMES],
        [("2026-01-05 23:40", "1/6/2026 0:20"), (None, "9:00"), ("9:00", "later")],
    )
    return {
        "shift_seq": shift_seq,
        "site_id": site_id,
        "person": rng.choice(PERSONS),
        "day_code": _choose_with_edge_cases(
            rng, [DAYS[date_index % 3][1]], ["Sa", " M", "F", None]
        ),
        "start_text": start,
        "end_text": end,
    }


def _generate_listing(rng: Random, room_seq: int, site_id: int) -> dict:
    return {
        "room_seq": room_seq,
        "site_id": site_id,
        "room_name": _choose_with_edge_cases(rng, ROOM_NAMES, MISSING_VALUES),
        "zone_name": rng.choice(ZONES),
        "priority_text": rng.choice(PRIORITIES),
        "room_type": rng.choice(
            ["Lab", "Lab", " Lab ", 'Practice, "Music"', None, "NA"]
        ),
    }


def _generate_check(rng: Random, check_id: int, site_id: int) -> dict:
    day = datetime(2026, 1, 5) + timedelta(
        days=rng.choice([-364, -1, 0, 2, 2, 2, 7, 14, 28, 62])
    )
    checked_at = day + timedelta(
        minutes=rng.choice([0, 150, *range(540, 720, 30)]),
        microseconds=rng.randrange(2),
    )
    return {
        "check_id": check_id,
        "site_id": site_id,
        "room_name": _choose_with_edge_cases(
            rng, ROOM_NAMES[::2], ROOM_NAME_TYPOS + MISSING_VALUES
        ),
        "person": rng.choice(PERSONS[:1] * 6 + PERSONS),
        "checked_at": _choose_with_edge_cases(rng, [checked_at], [None]),
        "minutes_spent": _choose_with_edge_cases(
            rng,
            [3.0, 5.0, 8.5, 10.0, 120.0],
            [None, 0.0, 500.0, float("nan"), float("inf")],
        ),
        "issue_found": rng.choice([True, False, False, None]),
        "received_at": datetime(2026, 1, rng.randint(1, 30)),
    }


def _generate_positions(rng: Random, lat: float, lon: float) -> list[tuple]:
    def sample_nearby_coords() -> tuple[str, str]:
        unwrapped_lon = lon + rng.uniform(0, 0.003 if lat < 89 else 360)
        return (
            f"{lat - rng.uniform(0, 0.003):.7f}",
            f"{(unwrapped_lon + 180) % 360 - 180:.7f}",
        )

    invalid = [
        ("A", "91", "0"),
        ("A", "1,5", "2"),
        ("AB", None, "0"),
        (" ", "1", "1"),
        ("NA", "1", "1"),
    ]
    colocated = [(name, "0", " 0e0 ") for name in ("E", "FG", "H", "Y", "Z", "L")]
    return (
        invalid
        + colocated
        + [
            (name, *sample_nearby_coords())
            for name in ["A", " AB", "a", "C", "C", "DD", *"MNOPQRST"]
        ]
    )
