"""Predict a room's priority from its type and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from roomsweep.dataset import Dataset
from roomsweep.functions.text import parse_priority
from roomsweep.learning.room_classes import (
    compute_booking_loads,
    room_kind,
    with_hierarchical_mean,
)
from roomsweep.operators.cleaning import clean_rooms
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.operators.skew import lookup_join
from roomsweep.workspace import materialize

HIGHEST, LOWEST = 1, 5


def predict_priorities(raw_rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each listing's ``known_priority``, if a valid one was entered, and its ``predicted_priority``.

    The prediction is the mean priority of rooms with the same kind and booking load across all sites.
    The room's own listings are excluded from every sum (leave-one-out), so a prediction that differs
    from the entered value suggests an anomalous entry.
    """
    parsed_priority = parse_priority(col("priority_text"))
    listings = materialize(
        clean_rooms(raw_rooms, "priority_text").select(
            "room_seq",
            *ROOM_KEY,
            room_kind().alias("kind"),
            when(parsed_priority.between(HIGHEST, LOWEST), parsed_priority).alias(
                "known_priority"
            ),
        )
    )
    room_kind_stats = materialize(
        listings.groupBy(*ROOM_KEY, "kind")
        .agg(
            count("known_priority").alias("count"),
            F.sum("known_priority").alias("total"),
        )
        .fillna({"total": 0})
        .join(compute_booking_loads(bookings), ROOM_KEY, "left")
        .withColumns(
            {
                f"room_{name}": F.sum(name).over(Window.partitionBy(*ROOM_KEY))
                for name in ("count", "total")
            }
        )
    )
    room_sums = (col("room_count"), col("room_total"))
    room_kind_sums = (col("count"), col("total"))
    predictions = with_hierarchical_mean(
        room_kind_stats,
        ["kind", "load"],
        (HIGHEST + LOWEST) / 2,
        own=[room_sums, room_kind_sums, room_kind_sums],
    )
    return lookup_join(listings, predictions, [*ROOM_KEY, "kind"]).select(
        "room_seq",
        *ROOM_KEY,
        "known_priority",
        col("expected").alias("predicted_priority"),
    )


def learn_room_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suggested priority for every listing, learned from the other rooms."""
    dataset = Dataset(spark, data_dir)
    return predict_priorities(dataset.raw("room_listings"), dataset.bookings)
