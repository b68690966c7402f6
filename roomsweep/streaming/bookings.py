"""Streaming jobs over the timetable and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roomsweep.config import ConflictMode
from roomsweep.functions import text
from roomsweep.functions.times import add_seconds
from roomsweep.operators import cleaning
from roomsweep.operators.availability import join_blocking_bookings
from roomsweep.operators.intervals import minutes_between
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.sources.keyed_table import KeyedTable
from roomsweep.sources.pruning import build_site_filter, store_sorted_by_site
from roomsweep.streaming.feeds import deduplicate_stream, start_upsert_stream
from roomsweep.warehouse.timetable import (
    BOOKING_KEY,
    VERSION_ORDER,
    export_to_versions,
    filter_newer_changes,
)


class RoomTotals:
    """Running totals of bookings and booked minutes per room and weekday, from the streamed timetable export."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, [*ROOM_KEY, "day"])

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw bookings. Duplicate bookings are counted once per room."""
        valid = cleaning.filter_valid_bookings(
            cleaning.clean_bookings(stream).dropna(subset="day"), "booking_id", "day"
        )
        totals = (
            deduplicate_stream(valid)
            .groupBy(*self._table.key)
            .agg(
                count("*").alias("bookings"),
                F.sum(minutes_between()).alias("booked_minutes"),
                F.min(add_seconds(col("start_date"), col("start_second"))).alias(
                    "first_start"
                ),
                F.max(add_seconds(col("start_date"), col("end_second"))).alias(
                    "last_end"
                ),
            )
        )
        return start_upsert_stream(totals, self._table, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()


class LiveBookings:
    """Cleaned bookings for planning, kept up to date from a change feed.

    Each booking is stored as one row with an array of rooms, so a change replaces them all at once.
    Deleted or cancelled bookings remain as tombstones without rooms, so stale changes that arrive late are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, export: DataFrame) -> None:
        self._table = KeyedTable(spark, path, BOOKING_KEY)
        self._export = export

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw changes, first initializing the table from the export if needed."""
        if not self._table.exists():
            initial_versions = export_to_versions(self._export).drop(
                "last_date_text", "event_title"
            )
            self._table.upsert(_clean_versions(initial_versions.distinct()))
        return start_upsert_stream(stream, self._table, trigger_interval, self._merge)

    def read(self) -> DataFrame:
        """Return the current bookings, one row per booking and distinct room."""
        exploded = self._table.read().withColumn("room", explode("rooms"))
        return exploded.select(*cleaning.BOOKING_COLUMNS)

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        self._table.upsert(
            _clean_versions(
                filter_newer_changes(changes, self._table.read_keys(changes))
            ),
            batch_id,
        )


class PlanAlerts:
    """Alerts for changes that book a class into a room during the shift the room is assigned to."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        picks: DataFrame,
        mode: ConflictMode = ConflictMode.ABSOLUTE,
    ) -> None:
        self._table = KeyedTable(spark, path, ["site_id", "change_id", "room"])
        self._mode = mode
        picks = picks.select(
            *ROOM_KEY, "shift_seq", "person", "day", "start_ts", "end_ts"
        )
        self._picks = store_sorted_by_site(picks, "picks")

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw changes. Each is evaluated independently; alerts are never retracted."""
        bookings = cleaning.clean_bookings(
            stream.filter(~col("is_deleted")), "change_id"
        )
        return start_upsert_stream(
            bookings, self._table, trigger_interval, self._raise_alerts
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._table.read()

    def _raise_alerts(self, bookings: DataFrame, batch_id: int) -> None:
        columns = [
            "change_id",
            "booking_id",
            "start_date",
            "start_second",
            "end_second",
        ]
        alerts = join_blocking_bookings(
            build_site_filter(bookings)(self._picks), bookings, self._mode, *columns
        ).select(
            "change_id",
            "room",
            "site_id",
            "booking_id",
            add_seconds(col("start_date"), col("start_second")).alias("class_start"),
            add_seconds(col("start_date"), col("end_second")).alias("class_end"),
            "shift_seq",
            "person",
        )
        if self._table.exists():
            alerts = alerts.join(
                self._table.read(near=bookings), self._table.key, "anti"
            )
        self._table.upsert(alerts.distinct(), batch_id)


def _clean_versions(versions: DataFrame) -> DataFrame:
    tokens = text.split_locations(text.null_if_missing(col("locations")))
    rooms = coalesce(
        array_distinct(transform(tokens, text.strip_text)), array(lit(None))
    )
    is_active = ~col("is_deleted") & (col("status") == cleaning.CONFIRMED)
    return cleaning.with_booking_times(versions).select(
        *BOOKING_KEY,
        *VERSION_ORDER,
        when(is_active, rooms).alias("rooms"),
        "day",
        "start_date",
        "start_ts",
        "end_ts",
    )
