"""Find the rooms that a plan does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomsweep.operators.listings import LISTING_COLUMNS, ROOM_KEY, distinct_rooms
from roomsweep.operators.skew import (
    LargeGroupsHint,
    LargeGroups,
    asc_nulls_last,
    find_large_sites,
    lookup_join,
    with_row_number,
)


def get_unassigned_room_names(rooms: DataFrame, assigned_rooms: DataFrame) -> DataFrame:
    """Return each site's distinct room names that are not in ``assigned_rooms``."""
    return distinct_rooms(rooms).join(assigned_rooms, ROOM_KEY, "anti")


def get_room_details(rooms: DataFrame, room_names: DataFrame) -> DataFrame:
    """Return all listings for the rooms in ``room_names``."""
    return lookup_join(rooms, room_names, ROOM_KEY, "semi").select(*rooms.columns)


def to_room_records(rooms: DataFrame) -> DataFrame:
    """Select the report columns from listings with a non-null room name."""
    return rooms.filter(col("room").isNotNull()).select("site_id", *LISTING_COLUMNS)


def distinct_room_records(rooms: DataFrame) -> DataFrame:
    """Deduplicate the output of ``to_room_records``, treating nulls as equal."""
    return to_room_records(rooms).distinct()


def sort_unchecked(records: DataFrame, large_sites: LargeGroups | None) -> DataFrame:
    """Add ``line_no``, the row number within each site's report: most urgent first, then by location."""
    order_by = asc_nulls_last("priority", "building", "room", "zone", "room_type")
    return with_row_number(records, ["site_id"], order_by, "line_no", large_sites)


def unchecked_rooms(
    rooms: DataFrame, assignments: DataFrame, large_sites: LargeGroupsHint = ...
) -> DataFrame:
    """Report the listings whose room is not in ``assignments``, which may come from any plan or rota."""
    records = distinct_room_records(rooms.join(assignments, ROOM_KEY, "anti"))
    return sort_unchecked(records, find_large_sites(rooms, large_sites)).select(
        "site_id", "line_no", *LISTING_COLUMNS
    )
