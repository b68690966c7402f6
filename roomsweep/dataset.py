"""Cleaned views over a directory of raw tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roomsweep.config import RUN_DATE
from roomsweep.operators import cleaning
from roomsweep.operators.skew import estimate_num_partitions, ensure_min_partitions
from roomsweep.sources.tables import read_table

RUN_DATE_SETTING = "spark.roomsweep.runDate"


@dataclass(frozen=True)
class Dataset:
    """Lazy views of the Parquet tables in ``data_dir``. Only the tables that are accessed need to exist."""

    spark: SparkSession
    data_dir: str

    @property
    def run_date(self) -> date:
        """Default date for shift times that have no date part, read from ``spark.roomsweep.runDate``."""
        return date.fromisoformat(
            self.spark.conf.get(RUN_DATE_SETTING, RUN_DATE.isoformat())
        )

    def raw(self, name: str) -> DataFrame:
        """Read a raw table without cleaning it."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def bookings(self) -> DataFrame:
        """Confirmed bookings, one row per booked room."""
        return cleaning.clean_bookings(
            ensure_min_partitions(self.raw("class_bookings"))
        )

    @cached_property
    def booking_partitions(self) -> int:
        """Number of partitions for operations that sort or group the full bookings table."""
        return estimate_num_partitions(self.raw("class_bookings"))

    @cached_property
    def shifts(self) -> DataFrame:
        """Shifts that parsed successfully."""
        return cleaning.clean_shifts(self.raw("worker_shifts"), self.run_date)

    @cached_property
    def rooms(self) -> DataFrame:
        """Cleaned room listings."""
        return cleaning.clean_rooms(self.raw("room_listings"))

    @cached_property
    def positions(self) -> DataFrame:
        """Building coordinates, one row per building."""
        return cleaning.clean_coordinates(self.raw("building_coords"))

    @cached_property
    def checks(self) -> DataFrame:
        """Logged inspections, including duplicates from redelivery."""
        return cleaning.clean_checks(self.raw("room_checks"))
