"""Deduplicate and aggregate listings by room name. A room may be listed many times, even in different zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from roomsweep.config import URGENT_PRIORITY
from roomsweep.operators.skew import lookup_join

ROOM_KEY = ["site_id", "room"]
LISTING_COLUMNS = ("room", "building", "zone", "priority", "room_type")


def is_urgent(threshold: int = URGENT_PRIORITY) -> Column:
    """Return whether ``priority`` is at or below ``threshold``. Zero and negative priorities count as urgent."""
    return col("priority") <= threshold


def distinct_rooms(rooms: DataFrame) -> DataFrame:
    """Return the distinct room names for each site."""
    return rooms.select(*ROOM_KEY).dropna().distinct()


def filter_listed_rooms(
    df: DataFrame, rooms: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Keep rows whose room is listed at their site. Input already in ``num_partitions`` by room is not reshuffled."""
    if num_partitions:
        # Use an inner join: Catalyst would push a semi join below the shuffle of ``df``, adding a second shuffle.
        return df.join(
            distinct_rooms(rooms).repartition(num_partitions, *ROOM_KEY), ROOM_KEY
        )
    return lookup_join(df, distinct_rooms(rooms), ROOM_KEY, "semi")


def get_room_priorities(rooms: DataFrame) -> DataFrame:
    """Return the most urgent ``priority`` among each room's listings."""
    return rooms.groupBy(*ROOM_KEY).agg(F.min("priority").alias("priority"))


def main_listings(rooms: DataFrame) -> DataFrame:
    """Return the most urgent listing for each room, breaking ties by input order."""
    primary_listing = F.min(
        struct("priority", "room_seq", "building", "zone", "room_type")
    )
    return (
        rooms.groupBy(*ROOM_KEY)
        .agg(primary_listing.alias("first"))
        .select(*ROOM_KEY, "first.*")
    )


def build_zone_queues(
    rooms: DataFrame, urgent_priority: int = URGENT_PRIORITY
) -> DataFrame:
    """Return one row per zone and room, with the listing that a shift in that zone would be assigned.

    ``urgent_listings`` counts the room's urgent listings in the zone, which is its contribution to the zone score.
    """
    primary_listing = F.min(struct("priority", "room_seq", "building", "room_type"))
    return (
        rooms.groupBy("site_id", "zone", "room")
        .agg(
            primary_listing.alias("first"),
            count_if(is_urgent(urgent_priority)).alias("urgent_listings"),
        )
        .select("site_id", "zone", "room", "first.*", "urgent_listings")
    )
