"""Column expressions for parsing names and numbers from spreadsheet cells."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    split,
    translate,
    when,
)

from roomsweep.config import DEFAULT_PRIORITY
from roomsweep.functions.literals import literal_array

# Code points with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Placeholders that spreadsheets and data tools write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Sentinel for listings without a zone. It is ranked like any other zone.
NO_ZONE = "nan"

_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def null_if_missing(cell: Column) -> Column:
    """Return null if the cell is empty or exactly matches a missing-value marker, otherwise the cell unchanged."""
    return when(~array_contains(literal_array(MISSING_MARKERS), cell), cell)


def strip_text(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(cell, lit(WHITE_SPACE))


def is_blank(cell: Column) -> Column:
    """Check whether the cell is missing or contains only whitespace. Never returns null."""
    return coalesce(strip_text(null_if_missing(cell)), lit("")) == ""


def split_locations(cell: Column) -> Column:
    """Split the cell on commas, keeping duplicate and empty tokens."""
    # Most cells contain a single room, and checking for a comma is much cheaper than splitting.
    return when(~cell.contains(","), array(cell)).otherwise(split(cell, ","))


def building_code(room: Column) -> Column:
    """Extract the leading uppercase ASCII letters of a room name, or null if there are none."""
    return nullif(regexp_extract(room, "^([A-Z]+)", 1), lit(""))


def zone_label(cell: Column) -> Column:
    """Return the trimmed zone name, or ``NO_ZONE`` for a missing cell."""
    return coalesce(strip_text(null_if_missing(cell.cast("string"))), lit(NO_ZONE))


def parse_decimal(cell: Column) -> Column:
    """Parse the trimmed cell as a double, or null if invalid. Unlike a cast, this rejects ``1d`` and ``inf``."""
    stripped = strip_text(cell.cast("string"))
    return when(stripped.rlike(_DECIMAL), stripped.try_cast("double"))


def parse_priority(cell: Column) -> Column:
    """Parse the cell as a 32-bit integer, truncating toward zero. Return null if invalid or out of range."""
    return parse_decimal(cell).try_cast("int")


def coerce_priority(cell: Column, default: int = DEFAULT_PRIORITY) -> Column:
    """Parse the cell as a priority, falling back to ``default`` if it is unparseable."""
    return coalesce(parse_priority(cell), lit(default))


def fold_name(name: Column) -> Column:
    """Normalize a name for matching by lowercasing ASCII letters and removing spaces and hyphens."""
    return translate(name, string.ascii_uppercase + " -", string.ascii_lowercase)
