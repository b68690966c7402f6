"""Publish all four sheets in a single run that can be interrupted and resumed at any point."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.operators.coverage import unchecked_rooms
from roomsweep.operators.rota import to_assignment_records, to_rota_records
from roomsweep.plans.jobs import PlanInputs, distinct_sites
from roomsweep.plans.standard import ONE_WEEK, TWO_WEEK, build_both_plans
from roomsweep.sources import sheets
from roomsweep.sources.markers import MarkerStore
from roomsweep.workspace import materialize

_HEADERS = {
    "one_week_plan": sheets.ASSIGNMENT_HEADERS,
    "unchecked_rooms": sheets.UNCHECKED_HEADERS,
    "two_week_rota": sheets.ASSIGNMENT_HEADERS,
    "two_week_unchecked": sheets.UNCHECKED_HEADERS,
}
_CONSTANTS_PREFIX = "constants,"


class Publication:
    """The outputs of a single run, stored in a dedicated directory.

    An output is published once it has a completion marker in ``_finished``. Files of an output
    without a marker are treated as a partial write and overwritten on the next attempt.

    The picks of both plans are computed in one pass and checkpointed in ``_work``, so a restart
    neither recomputes them nor mixes outputs from different inputs.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark, self.output_dir = spark, output_dir
        self._finished = MarkerStore(spark, f"{output_dir}/_finished")

    def publish(
        self, inputs: PlanInputs, config: PlanConfig = DEFAULT_CONFIG
    ) -> list[str]:
        """Publish all pending outputs and return their names."""
        return list(self.steps(inputs, config))

    def steps(
        self, inputs: PlanInputs, config: PlanConfig = DEFAULT_CONFIG
    ) -> Iterator[str]:
        """Publish pending outputs one at a time, yielding each name so that callers can report progress."""
        self._hold_to_constants({**asdict(config), "run_date": inputs.run_date})
        if not self._finished.has("picks"):
            self._plan(inputs, config)
        sites, listings, picks = map(self._work, ("sites", "rooms", "picks"))
        week_picks, rota_picks = (
            picks.filter(col("plan_name") == plan_name)
            for plan_name in (ONE_WEEK, TWO_WEEK)
        )

        for name, write, build_df in (
            (
                "one_week_plan",
                sheets.write_assignments,
                lambda: to_assignment_records(week_picks),
            ),
            (
                "unchecked_rooms",
                sheets.write_unchecked,
                lambda: materialize(unchecked_rooms(listings, week_picks)),
            ),
            (
                "two_week_rota",
                sheets.write_rota,
                lambda: materialize(to_rota_records(rota_picks)),
            ),
            (
                "two_week_unchecked",
                sheets.write_unchecked,
                lambda: materialize(unchecked_rooms(listings, rota_picks)),
            ),
        ):
            if not self.is_published(name):
                write(build_df(), self._path(name), sites)
                self._finished.add(name)
                yield name

    def is_published(self, name: str) -> bool:
        """Return whether the named output has a completion marker."""
        return name in self._finished.names()

    def read(self, name: str) -> DataFrame:
        """Read a published output. Raise ``FileNotFoundError`` if it is missing or partially written."""
        if not self.is_published(name):
            raise FileNotFoundError(
                f"{name} has not been published in {self.output_dir}"
            )
        return sheets.read_sheets(self.spark, self._path(name), _HEADERS[name])

    def summary(self) -> DataFrame:
        """Count rows and distinct rooms per site and output in the published files."""
        outputs = (
            self.read(name).select("site_id", lit(name).alias("output_name"), "room")
            for name in _HEADERS
        )
        counts = (
            reduce(DataFrame.union, outputs)
            .groupBy("site_id", "output_name")
            .agg(
                count("*").alias("row_count"),
                count_distinct("room").alias("room_count"),
            )
        )
        expected = self._work("sites").withColumn(
            "output_name", explode(lit(list(_HEADERS)))
        )
        return expected.join(counts, ["site_id", "output_name"], "left").fillna(0)

    def _hold_to_constants(self, run_params: dict[str, object]) -> None:
        expected_marker = _CONSTANTS_PREFIX + ",".join(
            f"{name}={value}" for name, value in run_params.items()
        )
        existing_markers = [
            name
            for name in self._finished.names()
            if name.startswith(_CONSTANTS_PREFIX)
        ]
        if not existing_markers:
            self._finished.add(expected_marker)
        elif existing_markers != [expected_marker]:
            raise ValueError(
                f"The run in {self.output_dir} was begun with other {existing_markers[0]}"
            )

    def _plan(self, inputs: PlanInputs, config: PlanConfig) -> None:
        """Checkpoint sites, rooms and picks under a single marker so they all come from the same input version."""
        shifts, rooms, bookings = inputs.cleaned()
        self._kept(
            "sites", distinct_sites(inputs.bookings, inputs.shifts, inputs.rooms)
        )
        self._kept(
            "picks",
            build_both_plans(shifts, self._kept("rooms", rooms), bookings, config),
        )
        inputs.confirm_unchanged()
        self._finished.add("picks")

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(f"_work/{name}"))
        return self._work(name)

    def _work(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(f"_work/{name}"))

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"
