"""Weekly batch jobs that read three CSV exports and write the sheets that supervisors print."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.operators import cleaning
from roomsweep.operators.coverage import unchecked_rooms
from roomsweep.operators.rota import to_rota_records
from roomsweep.operators.skew import (
    LargeGroups,
    find_large_sites,
    ensure_min_partitions,
)
from roomsweep.plans.standard import one_week_plan, two_week_picks
from roomsweep.session import run_concurrently
from roomsweep.sources import exports, sheets
from roomsweep.sources.dialects import DEFAULT_DIALECT, Dialect
from roomsweep.sources.tables import read_table
from roomsweep.sources.watch import FileWatcher
from roomsweep.workspace import materialize


@dataclass(frozen=True)
class PlanInputs:
    """The three raw exports, the default date for undated shift times, parsing options and a file watcher."""

    bookings: DataFrame
    shifts: DataFrame
    rooms: DataFrame
    run_date: date | None = None
    spelling: cleaning.Spelling = cleaning.DEFAULT_SPELLING
    watch: FileWatcher | None = None

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        bookings: str,
        shifts: str,
        rooms: str,
        run_date: date | None = None,
        dialect: Dialect = DEFAULT_DIALECT,
    ) -> PlanInputs:
        """Load the exports from CSV paths. A job writes no sheets if the files change before it has read them."""
        watcher = FileWatcher(spark, [bookings, shifts, rooms])
        readers = (
            (exports.read_bookings, bookings),
            (exports.read_shifts, shifts),
            (exports.read_rooms, rooms),
        )
        tables = run_concurrently(
            spark, (partial(reader, spark, path, dialect) for reader, path in readers)
        )
        return cls(*tables, run_date, watch=watcher)

    @classmethod
    def from_sheets(
        cls,
        bookings: DataFrame,
        shifts: DataFrame,
        rooms: DataFrame,
        run_date: date | None = None,
    ) -> PlanInputs:
        """Build inputs from already loaded exports with their original headers. See ``exports.bind_sheet``."""
        layouts = exports.BOOKINGS_LAYOUT, exports.SHIFTS_LAYOUT, exports.ROOMS_LAYOUT
        return cls(
            *map(exports.bind_sheet, (bookings, shifts, rooms), layouts), run_date
        )

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, run_date: date | None = None
    ) -> PlanInputs:
        """Load the exports from Parquet tables in ``data_dir``."""
        table_names = ("class_bookings", "worker_shifts", "room_listings")
        bookings, shifts, rooms = (
            read_table(spark, data_dir, name) for name in table_names
        )
        return cls(ensure_min_partitions(bookings), shifts, rooms, run_date)

    def spelt(self, spelling: cleaning.Spelling) -> PlanInputs:
        """Return a copy that parses the exports with different weekday codes or date formats."""
        return replace(self, spelling=spelling)

    def confirm_unchanged(self) -> None:
        """Raise ``FilesChanged`` if the watched files have changed since they were opened."""
        if self.watch:
            self.watch.confirm_unchanged()

    def cleaned(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the cleaned shifts, rooms and bookings, as expected by the planning functions."""
        return (
            cleaning.clean_shifts(self.shifts, self.run_date, self.spelling),
            cleaning.clean_rooms(self.rooms, spelling=self.spelling),
            cleaning.clean_bookings(self.bookings, spelling=self.spelling),
        )


class PlanOutputs(NamedTuple):
    """The DataFrames written to a job's two output sheets."""

    assignments: DataFrame
    unchecked: DataFrame


def run_one_week(
    inputs: PlanInputs, output_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> PlanOutputs:
    """Run the one-week job, overwriting ``one_week_plan`` and ``unchecked_rooms`` in ``output_dir``."""
    draft = _DraftPlan.of(inputs, partial(one_week_plan, config=config))
    paths = f"{output_dir}/one_week_plan", f"{output_dir}/unchecked_rooms"
    return draft.write(draft.picks, sheets.write_assignments, *paths)


def run_two_week(
    inputs: PlanInputs, output_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> PlanOutputs:
    """Run the two-week job, overwriting ``two_week_rota`` and ``two_week_unchecked`` in ``output_dir``."""
    draft = _DraftPlan.of(inputs, partial(two_week_picks, config=config))
    paths = f"{output_dir}/two_week_rota", f"{output_dir}/two_week_unchecked"
    return draft.write(
        to_rota_records(draft.picks, draft.large), sheets.write_rota, *paths
    )


def distinct_sites(*tables: DataFrame) -> DataFrame:
    """Return the distinct ``site_id`` values across all ``tables``."""
    return reduce(
        DataFrame.union, (table.select("site_id") for table in tables)
    ).distinct()


@dataclass(frozen=True)
class _DraftPlan:
    """A job's ``picks``, the ``sites`` to write sheets for, and the skewed sites among them (``large``)."""

    rooms: DataFrame
    picks: DataFrame
    sites: DataFrame
    large: LargeGroups | None

    @classmethod
    def of(
        cls,
        inputs: PlanInputs,
        plan_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    ) -> _DraftPlan:
        """Build the draft, listing sites and detecting skew concurrently while the bookings are read."""
        spark, (_, rooms, bookings) = inputs.rooms.sparkSession, inputs.cleaned()
        raw_shifts, rooms = run_concurrently(
            spark, (partial(materialize, table) for table in (inputs.shifts, rooms))
        )
        shifts = cleaning.clean_shifts(raw_shifts, inputs.run_date, inputs.spelling)
        steps = (
            lambda: plan_fn(shifts, rooms, bookings),
            lambda: materialize(distinct_sites(raw_shifts, rooms)),
            # A site's sheets never have more rows than it has listings, so one skew check serves all steps.
            lambda: find_large_sites(rooms),
        )
        draft = cls(rooms, *run_concurrently(spark, steps))
        inputs.confirm_unchanged()
        return draft

    def write(
        self,
        assignments: DataFrame,
        write_plan: Callable[..., None],
        plan_path: str,
        unchecked_path: str,
    ) -> PlanOutputs:
        """Write the sheets for ``assignments`` and for the rooms left unassigned."""
        assignments = materialize(assignments)

        def write_unchecked_report() -> DataFrame:
            unchecked = materialize(
                unchecked_rooms(self.rooms, assignments, self.large)
            )
            sheets.write_unchecked(
                unchecked, unchecked_path, self.sites, self.large, all_sites=True
            )
            return unchecked

        steps = write_unchecked_report, partial(
            write_plan, assignments, plan_path, self.sites, self.large, all_sites=True
        )
        unchecked, _ = run_concurrently(self.rooms.sparkSession, steps)
        return PlanOutputs(assignments, unchecked)
