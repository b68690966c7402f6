"""Parse and clean raw exports into typed tables.

Building the parsing expressions takes hundreds of JVM calls, and every job and micro-batch needs them,
so they are cached per ``Spelling`` configuration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, inline, lit, min_by, struct

from roomsweep.config import DEFAULT_PRIORITY
from roomsweep.functions import text, times
from roomsweep.functions.budget import shift_minutes

# The only booking status that reserves a room.
CONFIRMED = "Confirmed"

BOOKING_COLUMNS = (
    "site_id",
    "booking_id",
    "room",
    "day",
    "start_date",
    "start_ts",
    "end_ts",
)


@dataclass(frozen=True)
class Spelling:
    """Parsing options for raw exports: weekday codes, date formats and the default for unparseable priorities."""

    booking_days: Mapping[str, str] = field(
        default_factory=times.BOOKING_DAY_CODES.copy, hash=False
    )
    shift_days: Mapping[str, str] = field(
        default_factory=times.SHIFT_DAY_CODES.copy, hash=False
    )
    date_formats: Sequence[str] = field(default=times.DATE_FORMATS, hash=False)
    default_priority: int = DEFAULT_PRIORITY


DEFAULT_SPELLING = Spelling()


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter and join condition that references it. It
    does not inline through a generator, and a single-row generator adds negligible overhead.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(columns_struct)))


def filter_confirmed_bookings(raw_df: DataFrame) -> DataFrame:
    """Return the raw bookings whose status is exactly ``Confirmed``."""
    return raw_df.filter(col("status") == CONFIRMED)


def with_booking_times(
    raw_df: DataFrame, spelling: Spelling = DEFAULT_SPELLING
) -> DataFrame:
    """Add ``day``, ``start_date`` and the start and end times; each is null if it cannot be parsed.

    Times are added both as timestamps (``start_ts``, ``end_ts``) and as seconds since midnight
    (``start_second``, ``end_second``). Operators use the latter, which is several times cheaper.
    """
    start_date = col("start_date")
    return with_columns_evaluated_once(
        raw_df, **_booking_time_columns(spelling)
    ).withColumns(
        {
            "start_ts": times.add_seconds(start_date, col("start_second")),
            "end_ts": times.add_seconds(start_date, col("end_second")),
        }
    )


def explode_locations(raw_df: DataFrame) -> DataFrame:
    """Explode ``locations`` into one row per trimmed ``room``; a missing value yields a null room."""
    tokens = text.split_locations(text.null_if_missing(col("locations")))
    exploded = raw_df.withColumn("token", explode_outer(tokens))
    return with_columns_evaluated_once(
        exploded, room=text.strip_text(col("token"))
    ).drop("token")


def clean_bookings(
    raw_df: DataFrame, *extra_columns: str, spelling: Spelling = DEFAULT_SPELLING
) -> DataFrame:
    """Return confirmed bookings, one row per booked room, passing through ``extra_columns``.

    No other rows are dropped or corrected: duplicates are kept, and start and end times may be null or reversed.
    """
    parsed = with_booking_times(filter_confirmed_bookings(raw_df), spelling)
    return explode_locations(parsed).select(
        *BOOKING_COLUMNS, "start_second", "end_second", *extra_columns
    )


def filter_bounded_bookings(bookings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the site, room, date and start/end seconds of cleaned bookings with a non-null room, date and times.

    Also accepts a published bookings table, which has timestamps but no seconds columns.
    """
    if "start_second" not in bookings.columns:
        bookings = bookings.withColumns(
            {
                f"{bound}_second": times.second_of_day(col(f"{bound}_ts"))
                for bound in ("start", "end")
            }
        )
    required_columns = ["room", "start_date", "start_second", "end_second"]
    return bookings.dropna(subset=required_columns).select(
        "site_id", *required_columns, *extra_columns
    )


def filter_valid_bookings(bookings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return bounded bookings that have a non-empty room and start before they end. Duplicates are kept."""
    is_valid = (col("room") != "") & (col("start_second") < col("end_second"))
    return filter_bounded_bookings(bookings, *extra_columns).filter(is_valid)


def deduplicate_valid_bookings(
    bookings: DataFrame, *extra_columns: str, partitions: int | None = None
) -> DataFrame:
    """Return valid bookings with their ``booking_id``, deduplicated to one row per booking and room.

    If ``partitions`` is set, deduplication runs in that many tasks, and the scan tasks buffer no rows in memory.
    """
    valid_df = filter_valid_bookings(bookings, "booking_id", *extra_columns)
    return (
        valid_df.repartition(partitions, *valid_df.columns) if partitions else valid_df
    ).distinct()


def with_shift_times(
    raw_df: DataFrame, run_date: date | None, spelling: Spelling = DEFAULT_SPELLING
) -> DataFrame:
    """Add ``day``, ``start_ts`` and ``end_ts``. Times without a date default to ``run_date``."""
    return with_columns_evaluated_once(
        raw_df, **_shift_time_columns(spelling, run_date)
    )


def filter_valid_shifts(shifts: DataFrame) -> DataFrame:
    """Return shifts with a non-null weekday, start and end. ``person`` may be null."""
    return shifts.dropna(subset=["day", "start_ts", "end_ts"])


def filter_usable_shifts(shifts: DataFrame, buffer: int = 0) -> DataFrame:
    """Return shifts that have time left after subtracting the buffer."""
    return shifts.filter(shift_minutes(buffer) > 0)


def clean_shifts(
    raw_df: DataFrame,
    run_date: date | None = None,
    spelling: Spelling = DEFAULT_SPELLING,
) -> DataFrame:
    """Parse raw shifts and drop unparseable rows. Reversed, duplicate and overlapping shifts are kept."""
    person = text.null_if_missing(col("person")).alias("person")
    valid_df = filter_valid_shifts(with_shift_times(raw_df, run_date, spelling))
    return valid_df.select("site_id", "shift_seq", person, "day", "start_ts", "end_ts")


def clean_rooms(
    raw_df: DataFrame, *extra_columns: str, spelling: Spelling = DEFAULT_SPELLING
) -> DataFrame:
    """Return one typed listing per row with a room name, passing through ``extra_columns``.

    A room may be listed more than once.
    """
    room_name = text.null_if_missing(col("room_name"))
    room_type = (
        text.null_if_missing(raw_df["room_type"])
        if "room_type" in raw_df.columns
        else lit("")
    )
    return raw_df.filter(room_name.isNotNull()).select(
        "site_id",
        "room_seq",
        *_listing_columns(spelling),
        room_type.alias("room_type"),
        *extra_columns,
    )


def clean_coordinates(raw_df: DataFrame) -> DataFrame:
    """Return one position per building, from its first row with a name and in-range latitude and longitude."""
    parsed = with_columns_evaluated_once(
        raw_df,
        lat=text.parse_decimal(col("lat_text")),
        lon=text.parse_decimal(col("lon_text")),
    )
    in_range = col("lat").between(-90, 90) & col("lon").between(-180, 180)
    return (
        parsed.filter(~text.is_blank(col("building")) & in_range)
        .groupBy("site_id", text.strip_text(col("building")).alias("building"))
        .agg(
            F.min("coord_seq").alias("coord_seq"),
            min_by("lat", "coord_seq").alias("lat"),
            min_by("lon", "coord_seq").alias("lon"),
        )
    )


def clean_checks(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return check log rows with a timestamp and a room, passing through ``extra_columns``. Duplicates are kept."""
    checks = raw_df.select(
        "check_id",
        "site_id",
        text.strip_text(col("room_name")).alias("room"),
        "person",
        "checked_at",
        "minutes_spent",
        "issue_found",
        *extra_columns,
    )
    return checks.filter(col("checked_at").isNotNull() & (col("room") != ""))


def deduplicate_checks(checks: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``check_id``, ``site_id``, ``room`` and ``extra_columns``, dropping duplicate deliveries."""
    return checks.select("check_id", "site_id", "room", *extra_columns).distinct()


@lru_cache
def _booking_time_columns(spelling: Spelling) -> Mapping[str, Column]:
    return {
        "day": times.booking_weekday(col("day_code"), spelling.booking_days),
        "start_date": times.parse_date(col("date_text"), spelling.date_formats),
        "start_second": times.parse_clock(col("start_text")),
        "end_second": times.parse_clock(col("end_text")),
    }


@lru_cache
def _shift_time_columns(
    spelling: Spelling, run_date: date | None
) -> Mapping[str, Column]:
    return {
        "day": times.shift_weekday(col("day_code"), spelling.shift_days),
        "start_ts": times.parse_shift_time(
            col("start_text"), spelling.date_formats, run_date
        ),
        "end_ts": times.parse_shift_time(
            col("end_text"), spelling.date_formats, run_date
        ),
    }


@lru_cache
def _listing_columns(spelling: Spelling) -> Sequence[Column]:
    room = text.strip_text(col("room_name"))
    return (
        room.alias("room"),
        text.building_code(room).alias("building"),
        text.zone_label(col("zone_name")).alias("zone"),
        text.coerce_priority(col("priority_text"), spelling.default_priority).alias(
            "priority"
        ),
    )
