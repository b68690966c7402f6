"""Assign rooms to shifts as they are submitted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.operators import cleaning
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.operators.selection import exclude_taken_rooms
from roomsweep.plans.standard import one_week_plan
from roomsweep.sources.keyed_table import KeyedTable
from roomsweep.sources.pruning import build_site_filter, store_sorted_by_site
from roomsweep.streaming.feeds import start_upsert_stream


class LivePlan:
    """A one-week plan built incrementally from a stream of shifts, against static rooms and bookings.

    The stored picks are the only state: each batch is planned with the rooms that are still unassigned.
    As a result, no site has to fit into a single state row, and a pick never changes once written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rooms: DataFrame,
        bookings: DataFrame,
        run_date: date | None = None,
        config: PlanConfig = DEFAULT_CONFIG,
    ) -> None:
        self._table = KeyedTable(spark, path, ROOM_KEY)
        self._run_date = run_date
        self._config = config
        # Store the cleaned inputs to avoid recomputing them for every batch.
        self._rooms = store_sorted_by_site(rooms, "rooms")
        self._bookings = store_sorted_by_site(
            cleaning.filter_bounded_bookings(bookings, "day"), "bookings"
        )

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw shifts. Rooms are assigned in batch order, then by ``shift_seq``."""
        return start_upsert_stream(
            cleaning.clean_shifts(stream, self._run_date),
            self._table,
            trigger_interval,
            self._allocate,
        )

    def read(self) -> DataFrame:
        """Return the picks made so far."""
        return self._table.read()

    def _allocate(self, shifts: DataFrame, batch_id: int) -> None:
        site_filter = build_site_filter(shifts)
        rooms = site_filter(self._rooms)
        if self._table.exists():
            rooms = exclude_taken_rooms(rooms, self._table.read(near=shifts))
        picks = one_week_plan(shifts, rooms, site_filter(self._bookings), self._config)
        self._table.upsert(picks, batch_id)
