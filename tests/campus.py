"""A small synthetic campus dataset whose expected reports can be computed by hand.

In the one-week plan, Ana checks ABC 101 and ABC 103 on Monday, while ABC 102 is booked all day. Ben checks
DEF 1 after her, and Cy's five-minute shift is too short for a check. XYZ 9 is in a zone that nobody visits.
"""

from datetime import datetime

SITE_ID = 7000


def make_timestamp(hour: int, minute: int = 0, day: int = 5) -> datetime:
    return datetime(2026, 1, day, hour, minute)


def _make_rows(key_column: str, columns: str, *rows: tuple) -> list[dict]:
    names = columns.split()
    return [
        {"site_id": SITE_ID, key_column: -i, **dict(zip(names, row))}
        for i, row in enumerate(rows[::-1], 1)
    ]


ANA, BEN, CY = -3, -2, -1

CAMPUS_TABLES = {
    "room_listings": _make_rows(
        "room_seq",
        "room_name zone_name priority_text",
        ("ABC 101", "North", "1"),
        ("ABC 102", "North", "1"),
        ("ABC 103", "North", "2"),
        ("ABC 555", "North", "4"),
        ("DEF 1", "South", "1"),
        ("GHI 22", "South", "2"),
        ("XYZ 9", "West", "5"),
    ),
    "worker_shifts": _make_rows(
        "shift_seq",
        "person day_code start_text end_text",
        ("Ana", "M", "2026-01-05 09:00", "2026-01-05 09:25"),
        ("Ben", "M", "2026-01-05 10:00", "2026-01-05 10:10"),
        ("Cy", "W", "2026-01-06 10:00", "2026-01-06 10:05"),
    ),
    "class_bookings": _make_rows(
        "booking_id",
        "status day_code date_text start_text end_text locations last_date_text",
        (
            "Confirmed",
            "Mon",
            "2026-01-05",
            "8:00 AM",
            "6:00 PM",
            "ABC 102",
            "2026-01-19",
        ),
        (
            "Confirmed",
            "Mon",
            "2026-01-05",
            "9:00 AM",
            "9:50 AM",
            "abc-101",
            "2026-01-05",
        ),
        ("Confirmed", "Mon", "2026-01-05", "9:00 AM", "9:55 AM", "DEF 1", "2026-01-05"),
    ),
    "building_coords": _make_rows(
        "coord_seq",
        "building lat_text lon_text",
        ("ABC", "0", "0"),
        ("DEF", "0", "0.001"),
        ("GHI", "0", "0.003"),
        ("XYZ", "0", "0.006"),
    ),
    "room_checks": _make_rows(
        "check_id",
        "room_name person checked_at issue_found remark received_at",
        ("ABC 101", "Ana", make_timestamp(9, 5), True, "lamp", make_timestamp(20)),
        ("ABC 102", "Ana", make_timestamp(9, 15), False, None, make_timestamp(20)),
        ("DEF 1", "Ben", make_timestamp(12), None, None, make_timestamp(20)),
        ("ABC 101", "Ben", make_timestamp(13), True, "still", make_timestamp(20)),
        (
            "ABC 101",
            "Ana",
            make_timestamp(10, 35, day=6),
            False,
            None,
            make_timestamp(20, day=6),
        ),
        (
            "Shed",
            "Cy",
            make_timestamp(10, 1, day=6),
            True,
            None,
            make_timestamp(20, day=6),
        ),
    ),
}
