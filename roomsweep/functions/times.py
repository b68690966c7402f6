"""Column expressions for weekdays, dates and wall-clock times.

All timestamps are ``timestamp_ntz``. Strings are validated against a regex before casting, so
malformed cells avoid the cost of a JVM exception and no value undergoes a time zone conversion.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    date_sub,
    expr,
    floor,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    weekday,
    weekofyear,
    when,
)

from roomsweep.functions.literals import look_up

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
MONTHS = tuple(
    "January February March April May June July August September October November December".split()
)

# Weekday abbreviations used in the timetable and the shift sheets.
BOOKING_DAY_CODES = dict(zip(("Mon", "Tue", "Weds", "Thu", "Fri"), WEEKDAYS))
SHIFT_DAY_CODES = dict(zip(("M", "Tu", "W", "Th", "F"), WEEKDAYS))

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
NUM_DAY_BUCKETS = 52 * 7

_EPOCH = datetime(1970, 1, 1)
_DATE_FIELDS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": f"(?i:{'|'.join(MONTHS)})",
    "MMM": f"(?i:{'|'.join(month[:3] for month in MONTHS)})",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_CLASS_TIME = r"\A(?:0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]\z"
_SHIFT_TIME = (
    r"\A(?:([^:]+) )?([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?(?: ([AaPp])[Mm])?\z"
)


def booking_weekday(
    code: Column, codes: Mapping[str, str] = BOOKING_DAY_CODES
) -> Column:
    """Map a timetable day code to its weekday name, or null if unknown."""
    return look_up(code, codes)


def shift_weekday(code: Column, codes: Mapping[str, str] = SHIFT_DAY_CODES) -> Column:
    """Map a shift sheet day code to its weekday name, or null if unknown."""
    return look_up(code, codes)


def weekday_number(day: Column) -> Column:
    """Map a weekday name to its index, from 0 for ``Monday`` to 6 for ``Sunday``, or null if unknown."""
    names = (*WEEKDAYS, "Saturday", "Sunday")
    return look_up(day, {name: number for number, name in enumerate(names)})


def parse_date(cell: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the entire cell as a date, or return null if it matches no format or is not a valid date.

    A format contains a year, a month and a day in any order, separated by any non-letter text. ``yy`` is
    a year from 2000 to 2099, ``MMM`` and ``MMMM`` are case-insensitive English month names, and ``M`` and
    ``d`` accept one or two digits.
    """
    return coalesce(
        *(_to_iso_date(cell, date_format) for date_format in formats)
    ).try_cast("date")


def parse_clock(cell: Column) -> Column:
    """Parse a 12-hour time such as ``9:10 AM`` into seconds since midnight, or null if invalid."""
    hour = _to_24_hour(
        substring_index(cell, ":", 1).cast("int"), substring(cell, -2, 1)
    )
    minute = substring(cell, -5, 2).cast("int")
    return when(cell.rlike(_CLASS_TIME), hour * HOUR_SECONDS + minute * 60)


def date_with_clock(day: Column, cell: Column) -> Column:
    """Combine ``day`` with the cell's 12-hour time into a timestamp, or null if either is missing or invalid."""
    return add_seconds(day, parse_clock(cell))


def parse_shift_time(
    cell: Column, formats: Sequence[str] = DATE_FORMATS, anchor_date: date | None = None
) -> Column:
    """Parse a 12- or 24-hour time with an optional date prefix into a timestamp, or null if invalid.

    A time without a date uses ``anchor_date``. If that is not provided, such a time fails the job,
    because a guessed date would silently determine which bookings conflict with the shift.
    """
    if anchor_date is None:
        default_date = raise_error(
            concat(lit("A run date is needed for the shift time "), cell)
        )
    else:
        default_date = lit(anchor_date.isoformat()).cast("date")

    def build_timestamp(fields: Column) -> Column:
        am_pm, date_text = fields[3], fields[4]
        raw_hour, minute, second = (fields[index].cast("int") for index in range(3))
        hour = when((am_pm == "") & (raw_hour <= 23), raw_hour).when(
            raw_hour.between(1, 12), _to_24_hour(raw_hour, am_pm)
        )
        day = when(date_text != "", parse_date(date_text, formats)).when(
            hour.isNotNull(), default_date
        )
        return add_seconds(day, hour * HOUR_SECONDS + minute * 60 + second)

    # Wrap the fields in a single-element array so the regex is evaluated once, not once per field reference.
    wrapped_fields = array(
        split(regexp_replace(cell, _SHIFT_TIME, "$2 $3 0$4 $5 $1"), " ", 5)
    )
    return when(cell.rlike(_SHIFT_TIME), transform(wrapped_fields, build_timestamp)[0])


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal without any time zone conversion."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def add_seconds(start: Column, seconds: Column) -> Column:
    """Add wall-clock seconds to a timestamp, or to a date at midnight."""
    return start.cast("timestamp_ntz") + seconds * expr("INTERVAL 1 SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def second_of_day(timestamp: Column) -> Column:
    """Return the whole seconds since midnight."""
    return (
        F.hour(timestamp) * HOUR_SECONDS
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def day_slot(seconds: Column) -> Column:
    """Map a time in seconds to a day bucket for use as a join key. Days 52 weeks apart share a bucket."""
    return pmod(floor(seconds / DAY_SECONDS), NUM_DAY_BUCKETS)


def day_buckets(start: Column, end: Column) -> Column:
    """Return the distinct ``day_slot`` values of an interval: at most 364, even if its year is mistyped."""
    first_day = floor(start / DAY_SECONDS)
    last_day = floor(end / DAY_SECONDS)
    days = sequence(
        first_day, greatest(first_day, least(last_day, first_day + NUM_DAY_BUCKETS - 1))
    )
    return transform(days, lambda day: pmod(day, NUM_DAY_BUCKETS))


def iso_week(timestamp: Column) -> Column:
    """Return the ISO week number, without the year."""
    return weekofyear(timestamp.cast("date"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def clock_label(timestamp: Column) -> Column:
    """Format the time of day as 24-hour ``HH:mm``."""
    return _format_hour_minute(F.hour(timestamp), F.minute(timestamp))


def format_seconds_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as 24-hour ``HH:mm``."""
    return _format_hour_minute(
        floor(seconds / HOUR_SECONDS), floor(seconds % HOUR_SECONDS / 60)
    )


def _to_iso_date(cell: Column, date_format: str) -> Column:
    tokens = re.split("([A-Za-z]+)", date_format)
    fields, separators = tokens[1::2], tokens[::2]
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or not set(
        fields
    ) <= set(_DATE_FIELDS):
        raise ValueError(f"unsupported date format {date_format!r}")
    pattern = "".join(
        f"({_DATE_FIELDS[token]})" if token in fields else re.escape(token)
        for token in tokens
    )
    pattern = rf"\A{pattern}\z"
    if date_format == "yyyy-MM-dd":
        return when(cell.rlike(pattern), cell)

    separator = separators[1]
    if separators == ["", separator, separator, ""]:
        # Splitting on a uniform separator is much cheaper than evaluating the regex three more times.
        middle = substring_index(substring_index(cell, separator, 2), separator, -1)
        parts = (
            substring_index(cell, separator, 1),
            middle,
            substring_index(cell, separator, -1),
        )
    else:
        parts = (regexp_extract(cell, pattern, group) for group in (1, 2, 3))
    date_parts = {
        field[0]: _normalize_date_part(part, field)
        for field, part in zip(fields, parts)
    }
    return when(
        cell.rlike(pattern),
        concat_ws("-", date_parts["y"], date_parts["M"], date_parts["d"]),
    )


def _normalize_date_part(part: Column, field: str) -> Column:
    if field.startswith("MMM"):
        month_numbers = {
            month[:3].lower(): str(number) for number, month in enumerate(MONTHS, 1)
        }
        return look_up(lower(substring(part, 1, 3)), month_numbers)
    return concat(lit("20"), part) if field == "yy" else part


def _format_hour_minute(hour: Column, minute: Column) -> Column:
    padded_hour, padded_minute = (
        lpad(part.cast("string"), 2, "0") for part in (hour, minute)
    )
    return concat(padded_hour, lit(":"), padded_minute)


def _to_24_hour(hour: Column, am_pm: Column) -> Column:
    return hour % 12 + when(am_pm.isin("P", "p"), 12).otherwise(0)
