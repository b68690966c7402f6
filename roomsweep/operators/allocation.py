"""Greedy, sequential allocation of rooms to shifts.

Each shift is assigned the zone with the most urgent listings remaining and takes that zone's first free rooms.
Its choice depends on all earlier picks at its site, so sites are the only unit of parallelism.

Everything that does not depend on earlier picks is precomputed with joins and aggregations: listings are
reduced to zone queues, and the timetable to the few spans per room that lie near a shift. The turns then
run on the reduced data, in one task per site. A site that is still too large for one task is processed
in multiple passes over bounded subsets (see ``excerpts``), with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructField, StructType

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.functions.budget import shift_capacity, shift_minutes
from roomsweep.kernels.turns import (
    CURSOR_TYPE,
    PICKED_COLUMNS,
    RESULT_FIELDS,
    dispatch_turns,
)
from roomsweep.operators.availability import to_shift_spans, with_busy_spans
from roomsweep.operators.excerpts import allocate_in_passes
from roomsweep.operators.listings import LISTING_COLUMNS, ROOM_KEY, build_zone_queues
from roomsweep.operators.skew import cogroup_by_keys, find_large_groups
from roomsweep.workspace import materialize


@dataclass(frozen=True)
class TurnRules:
    """Options that override the standard allocation. ``Column`` values are expressions over the shifts.

    Attributes:
        order: the sort columns that determine the order in which shifts take turns.
        scenario: non-null columns that partition a site's shifts into independent plans, each of
            which starts with all rooms unassigned.
        room_minutes: time per room; overrides the configured check time.
        buffer_minutes: time deducted from a shift; overrides the configured buffer.
        by_location: order rooms of equal priority by building and name instead of list order. It
            may depend on the ``scenario`` columns only.
        fallback: skip zones in which no unassigned room is free.
        timed: give each room its own time slot, and require it to be free only during that slot.
        repeat: repeat all turns until a full round picks no rooms.
    """

    order: Sequence[str] = ("shift_seq",)
    scenario: Sequence[str] = ()
    room_minutes: Column | None = None
    buffer_minutes: Column | None = None
    by_location: Column | bool = False
    fallback: bool = False
    timed: bool = False
    repeat: bool = False


STANDARD_RULES = TurnRules()


def room_capacity(config: PlanConfig) -> Column:
    """Return the number of rooms that fit into a shift at the full check time."""
    return shift_capacity(shift_minutes(config.buffer_minutes), config.check_minutes)


def working_shifts(shifts: DataFrame, config: PlanConfig) -> DataFrame:
    """Return the shifts that have capacity for at least one room."""
    return shifts.where(room_capacity(config) > 0)


def allocate_rooms(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame | None,
    config: PlanConfig = DEFAULT_CONFIG,
    rules: TurnRules = STANDARD_RULES,
) -> DataFrame:
    """Return one row per pick, with the shift's columns, a 1-based ``pick_seq`` and the picked listing."""
    allocation = run_allocation(shifts, rooms, bookings, config, rules)
    return filter_picks(allocation).select(
        *shifts.columns, "pick_seq", *LISTING_COLUMNS
    )


def filter_picks(allocation: DataFrame) -> DataFrame:
    """Filter the output of ``run_allocation`` to the rows in which a room was picked."""
    return allocation.where(col("pick_seq").isNotNull())


def run_allocation(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame | None,
    config: PlanConfig = DEFAULT_CONFIG,
    rules: TurnRules = STANDARD_RULES,
) -> DataFrame:
    """Run the allocation and return its full output; see ``AllocationProblem.play``."""
    return prepare_allocation(shifts, rooms, bookings, config, rules).play()


def prepare_allocation(
    shifts: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame | None,
    config: PlanConfig = DEFAULT_CONFIG,
    rules: TurnRules = STANDARD_RULES,
) -> AllocationProblem:
    """Precompute everything that does not depend on picks. This is the only scan of the bookings.

    To reuse the output of ``build_busy_queues`` across plans, pass it as ``rooms``, with None as ``bookings``.
    """
    turns = _build_turns(shifts, config, rules)
    queues = (
        rooms if bookings is None else build_busy_queues(rooms, bookings, turns, config)
    )
    return AllocationProblem(turns, queues, shifts.columns, rules)


def build_busy_queues(
    rooms: DataFrame,
    bookings: DataFrame,
    shift_spans: DataFrame,
    config: PlanConfig,
    *keys: str,
) -> DataFrame:
    """Build the zone queues, add each room's ``busy`` spans, and materialize the result."""
    # A single shuffle by room serves both the queue aggregation and the join with the spans.
    queues = build_zone_queues(rooms.repartition(*ROOM_KEY), config.urgent_priority)
    return materialize(
        with_busy_spans(queues, bookings, shift_spans, config.conflict_mode, *keys)
    )


@dataclass(frozen=True)
class AllocationProblem:
    """Precomputed inputs for the sequential stage of the allocation.

    Attributes:
        turns: the spans of the shifts that have time for a room, with their slots and capacity.
        queues: one row per zone and room, with the room's ``busy`` spans.
        shift_columns: the columns of ``turns`` that are passed through to the output.
        rules: the allocation options.
    """

    turns: DataFrame
    queues: DataFrame
    shift_columns: Sequence[str]
    rules: TurnRules

    def play(self) -> DataFrame:
        """Run all turns of the allocation.

        In addition to the columns of ``allocate_rooms``, the output has ``lap`` (the round) and ``slot_no``,
        both 1-based, and ``zone_rooms_left`` after the pick. Unless turns repeat, a shift that is assigned
        a zone but gets no room in its first slot produces a row with a null ``pick_seq``.
        """
        rules = self.rules
        queues = self._queues_per_plan()
        task_rows = self.queues.select(
            "site_id", (1 + size("busy")).alias("rows")
        ).union(self.turns.select("site_id", lit(1)))
        large_sites = find_large_groups(task_rows, ["site_id"], F.sum("rows"))
        if large_sites is None:
            return self._in_tasks(self.turns, queues, rules.order).drop("cursor")

        (regular_turns, large_turns), (regular_queues, large_queues) = map(
            large_sites.split, (self.turns, queues)
        )
        multi_pass_df = allocate_in_passes(
            large_turns,
            large_queues,
            self._plan_key,
            rules.order,
            rules.fallback,
            self._in_tasks,
        )
        single_pass_df = self._in_tasks(regular_turns, regular_queues, rules.order)
        return single_pass_df.unionByName(multi_pass_df).drop("cursor")

    @property
    def _plan_key(self) -> list[str]:
        return ["site_id", *self.rules.scenario]

    def _queues_per_plan(self) -> DataFrame:
        queues = self.queues
        by_location = lit(self.rules.by_location)
        if self.rules.scenario:
            queues = queues.join(
                self.turns.select(*self._plan_key).distinct(), "site_id"
            )
        return queues.withColumns(
            {
                f"order_{name}": when(by_location, col(name))
                for name in ("building", "room")
            }
        )

    def _in_tasks(
        self, turns: DataFrame, queues: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        shift_columns = self.shift_columns
        fallback = self.rules.fallback
        repeat = self.rules.repeat
        fields = [
            *(turns.schema[name] for name in shift_columns),
            *(queues.schema[name] for name in PICKED_COLUMNS),
            *from_arrow_schema(RESULT_FIELDS),
            StructField("cursor", from_arrow_type(CURSOR_TYPE)),
        ]
        return cogroup_by_keys(turns, queues, self._plan_key).applyInArrow(
            lambda left, right: dispatch_turns(
                left, right, order, shift_columns, fallback, repeat
            ),
            StructType(fields).toNullable(),
        )


def _build_turns(shifts: DataFrame, config: PlanConfig, rules: TurnRules) -> DataFrame:
    """Return the shifts that have time for a room, divided into equal slots. The first slot ends at ``slot_to``."""
    room_minutes = lit(
        config.check_minutes if rules.room_minutes is None else rules.room_minutes
    )
    buffer_minutes = (
        config.buffer_minutes if rules.buffer_minutes is None else rules.buffer_minutes
    )
    capacity = shift_capacity(shift_minutes(buffer_minutes), room_minutes)
    slot_columns = {
        "slots": lit(1),
        "slot_capacity": capacity,
        "slot_to": col("work_to"),
    }
    if rules.timed:
        start = col("work_from")
        slot_seconds = room_minutes * 60
        slot_columns = {
            "slots": capacity,
            "slot_capacity": lit(1),
            "slot_to": start + slot_seconds,
        }
        slot_columns["work_to"] = start + capacity * slot_seconds
    return materialize(
        to_shift_spans(shifts.where(capacity > 0), config.conflict_mode).withColumns(
            slot_columns
        )
    )
