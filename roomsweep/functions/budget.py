"""Column expressions for shift capacity and for splitting work across two weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, ceil, col, concat, floor, greatest, lit

from roomsweep.functions.times import seconds_between


def usable_minutes(start: Column, end: Column, buffer: Column | int = 0) -> Column:
    """Return the fractional minutes from ``start`` to ``end``, minus the buffer."""
    return seconds_between(start, end) / 60 - buffer


def shift_minutes(buffer: Column | int = 0) -> Column:
    """Compute ``usable_minutes`` from the ``start_ts`` and ``end_ts`` columns."""
    return usable_minutes(col("start_ts"), col("end_ts"), buffer)


def effective_check_minutes(
    base_minutes: Column | int, factor: Column | float
) -> Column:
    """Scale the check time by ``factor``, rounding half to even, with a minimum of 1."""
    return greatest(
        lit(1), bround(lit(base_minutes).cast("double") * factor).cast("int")
    )


def shift_capacity(available_minutes: Column, check_minutes: Column | int) -> Column:
    """Return the number of room checks that fit in the available minutes, including an exact fit."""
    return greatest(lit(0), floor(available_minutes / check_minutes))


def first_week_size(picks: Column) -> Column:
    """Return half the number of picks, rounded up."""
    return ceil(picks / 2)


def week_label(day: Column, week: Column) -> Column:
    """Format a weekday and week number as a label, such as ``Monday 2``."""
    return concat(day, lit(" "), week.cast("string"))
