"""Edge case tests for the column functions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from roomsweep.functions import budget, geo, text, times
from roomsweep.functions.literals import look_up

TEST_DATE = date(2026, 3, 8)


def make_timestamp(hour, minute=0, second=0):
    return datetime(2026, 3, 8, hour, minute, second)


TEXT_CASES = {
    "strip": (
        text.strip_text,
        {"\t\xa0a b \n": "a b", "​a": "​a", " ": "", None: None},
    ),
    "missing": (
        text.null_if_missing,
        {"N/A": None, "": None, " N/A": " N/A", "Na": "Na"},
    ),
    "blank": (text.is_blank, {None: True, "null": True, "\t": True, "x": False}),
    "locations": (text.split_locations, {"a, b,": ["a", " b", ""], "a,a": ["a", "a"]}),
    "building": (
        text.building_code,
        {"SCI 1": "SCI", "Hall 3": "H", "annex 1": None, "Île": None},
    ),
    "zone": (
        text.zone_label,
        {None: "nan", "NA": "nan", " NA": "NA", " ": "", " East ": "East"},
    ),
    "priority": (
        text.coerce_priority,
        {"2.9": 2, "-1.5": -1, " +3e0": 3, "2147483647.9": 2147483647, "2147483648": 5}
        | dict.fromkeys(["tbd", "", "1d", "2f", "inf", "0x1", "1e999", None], 5),
    ),
    "fold": (text.fold_name, {"AB-1 C": "ab1c", "Île\t1": "Île\t1"}),
    "booking day": (
        times.booking_weekday,
        {"Weds": "Wednesday", "Wed": None, "mon": None},
    ),
    "shift day": (
        times.shift_weekday,
        {"Th": "Thursday", " M": None, "Sa": None, None: None},
    ),
    "look up": (
        lambda col: look_up(col, {"it's\\": "x"}),
        {"it's\\": "x", "its": None},
    ),
    "date": (
        times.parse_date,
        dict.fromkeys(["2026-03-08", "3/8/2026", "03/08/2026"], TEST_DATE)
        | dict.fromkeys(
            ["2026-3-8", "2/30/2026", "3/8/26", "2026-03-08\n", "0000-01-01", "TBA"]
        ),
    ),
    "short years and month names": (
        lambda col: times.parse_date(col, ["M/d/yy", "d-MMM-yyyy", "MMMM d, yyyy"]),
        dict.fromkeys(["3/8/26", "03/08/26", "8-mAr-2026", "MARCH 08, 2026"], TEST_DATE)
        | dict.fromkeys(
            [
                "2/29/26",
                "3/8/026",
                "8-March-2026",
                "Mar 8, 2026",
                "April 31, 2026",
                "8-Mar-0000",
            ]
        ),
    ),
    "own date format": (
        lambda col: times.parse_date(col, ["d.M.yyyy"]),
        {"8.3.2026": TEST_DATE, "8x3x2026": None, "2026-03-08": None},
    ),
    "class time": (
        lambda col: times.date_with_clock(lit(TEST_DATE), col),
        {
            "2:30 AM": make_timestamp(2, 30),
            "12:05 am": make_timestamp(0, 5),
            "12:05 PM": make_timestamp(12, 5),
        }
        | {"09:10 pM": make_timestamp(21, 10)}
        | dict.fromkeys(["14:30", "0:10 AM", "13:00 PM", "9:10AM", "9:60 AM", "noon"]),
    ),
    "shift time": (
        lambda col: times.parse_shift_time(col, anchor_date=TEST_DATE),
        {
            "2:30": make_timestamp(2, 30),
            "1:02:03 pm": make_timestamp(13, 2, 3),
            "3/8/2026 12:00 AM": make_timestamp(0),
        }
        | {"2025-01-02 23:59:59": datetime(2025, 1, 2, 23, 59, 59)}
        | dict.fromkeys(
            ["24:00", "13:00 PM", "0:10 AM", " 9:00", "9:00 ", "2026-03-08", "x 9:00"]
        ),
    ),
}

TIMESTAMP_CASES = {
    "iso week": (
        times.iso_week,
        {datetime(2025, 12, 29): 1, datetime(2027, 1, 3, 23): 53},
    ),
    "week start": (times.week_start, {make_timestamp(23): date(2026, 3, 2)}),
    "label": (
        times.clock_label,
        {make_timestamp(2, 30, 59): "02:30", make_timestamp(0): "00:00"},
    ),
    "minutes": (
        lambda end: budget.usable_minutes(
            times.timestamp_ntz_literal(make_timestamp(1)), end, 5
        ),
        {make_timestamp(3, 0, 30): 115.5},
    ),
}

NUMBER_CASES = {
    "half": (
        lambda base: budget.effective_check_minutes(base, 0.5),
        {5.0: 2, 7.0: 4, 10.0: 5, 1.0: 1},
    ),
    "capacity": (
        lambda minutes: budget.shift_capacity(minutes, 10),
        {9.99: 0, 10.0: 1, -30.0: 0},
    ),
    "first week": (budget.first_week_size, {1.0: 1, 2.0: 1, 5.0: 3}),
}

CASES = [
    pytest.param(data_type, *case, id=name)
    for data_type, cases in (
        ("string", TEXT_CASES),
        ("timestamp_ntz", TIMESTAMP_CASES),
        ("double", NUMBER_CASES),
    )
    for name, case in cases.items()
]


@pytest.mark.parametrize(("kind", "function", "expected"), CASES)
def test_column_function_returns_expected_values(spark, kind, function, expected):
    input_df = spark.createDataFrame([(value,) for value in expected], f"cell {kind}")
    assert dict(input_df.select("cell", function(F.col("cell"))).collect()) == expected


def test_time_without_date_requires_run_date(spark):
    with pytest.raises(PySparkException, match="run date is needed"):
        spark.range(1).select(times.parse_shift_time(lit("9:00"))).collect()


def test_distance_across_antimeridian(spark):
    def make_point(lon):
        return struct(lit(0.0).alias("lat"), lit(lon).alias("lon"))

    metres = (
        spark.range(1)
        .select(geo.distance_m(make_point(179.5), make_point(-179.5)))
        .first()[0]
    )
    assert metres == pytest.approx(111_194.93, abs=0.01)
