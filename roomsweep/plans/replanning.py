"""Incrementally update a stored plan when the timetable changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when

from roomsweep.config import DEFAULT_CONFIG, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.operators.allocation import build_busy_queues, working_shifts
from roomsweep.operators.availability import get_editable_spans, to_shift_spans
from roomsweep.operators.cleaning import clean_bookings
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.operators.skew import broadcast_if_small, ensure_min_partitions
from roomsweep.plans.standard import one_week_plan
from roomsweep.sources.keyed_table import KeyedTable
from roomsweep.sources.pruning import build_site_filter
from roomsweep.sources.tables import resolve_table_path
from roomsweep.warehouse.timetable import apply_changes
from roomsweep.workspace import materialize


class StoredPlan:
    """A one-week plan persisted as a keyed table that supports replanning individual sites."""

    def __init__(
        self, spark: SparkSession, path: str, config: PlanConfig = DEFAULT_CONFIG
    ) -> None:
        self._table = KeyedTable(spark, path, ROOM_KEY)
        self._config = config

    def exists(self) -> bool:
        """Return whether a plan has been stored."""
        return self._table.exists()

    def create(
        self, shifts: DataFrame, rooms: DataFrame, bookings: DataFrame | None
    ) -> None:
        """Compute and store the ``one_week_plan`` for all sites, unless the table already exists."""
        if not self.exists():
            self._table.upsert(one_week_plan(shifts, rooms, bookings, self._config))

    def replan(
        self,
        sites: DataFrame,
        shifts: DataFrame,
        rooms: DataFrame,
        bookings: DataFrame | None,
    ) -> DataFrame:
        """Recompute and replace the picks for ``sites`` only, and return the changes from ``diff_plans``."""
        filter_sites = build_site_filter(sites)
        old_plan, shifts, rooms = map(
            filter_sites, (self._table.read(near=sites), shifts, rooms)
        )
        new_plan = materialize(
            one_week_plan(
                shifts,
                rooms,
                None if bookings is None else filter_sites(bookings),
                self._config,
            )
        )
        self._table.upsert(new_plan, removed=old_plan)
        return diff_plans(old_plan, new_plan)

    def read(self) -> DataFrame:
        """Read the current picks."""
        return self._table.read()


def diff_plans(old_plan: DataFrame, new_plan: DataFrame) -> DataFrame:
    """Return the rooms that were ``added``, ``dropped`` or ``moved`` to another shift between two plans."""

    def select_prefixed(plan: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = (
            col(name).alias(f"{prefix}_{name}") for name in ("shift_seq", "person")
        )
        return plan.select(*ROOM_KEY, *prefixed_cols)

    old_shift = col("old_shift_seq")
    new_shift = col("new_shift_seq")
    change_kind = (
        when(old_shift.isNull(), "added")
        .when(new_shift.isNull(), "dropped")
        .otherwise("moved")
    )
    return (
        select_prefixed(old_plan, "old")
        .join(select_prefixed(new_plan, "new"), ROOM_KEY, "full")
        .filter(~old_shift.eqNullSafe(new_shift))
        .select(
            *ROOM_KEY,
            change_kind.alias("change_kind"),
            old_shift,
            new_shift,
            "old_person",
            "new_person",
        )
    )


def replan_changed_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Store the plan for the exported timetable, replan the sites with booking changes, and return the diff."""
    data = Dataset(spark, data_dir)
    plan = StoredPlan(spark, resolve_table_path(spark, output_dir, "plan"), config)
    changes = data.raw("booking_changes")
    if plan.exists():
        # Only the changed sites are read.
        bookings = clean_bookings(
            apply_changes(ensure_min_partitions(data.raw("class_bookings")), changes)
        )
        return plan.replan(changes, data.shifts, data.rooms, bookings)

    # The old and new plans need only the spans near a shift, so the full timetable is cleaned and shuffled once.
    shifts = materialize(working_shifts(data.shifts, config))
    exported_spans = materialize(
        get_editable_spans(data.bookings, shifts, config.conflict_mode)
    )

    def to_editable_spans(changed_bookings: DataFrame, *extra_cols: str) -> DataFrame:
        return get_editable_spans(
            clean_bookings(changed_bookings, *extra_cols),
            shifts,
            config.conflict_mode,
            *extra_cols,
        )

    # Split off the spans of unchanged sites so that they skip the join with the changes.
    changed_sites = materialize(changes.select("site_id").distinct())
    site_lookup = broadcast_if_small(changed_sites, changed_sites.count())
    affected_spans, unaffected_spans = (
        exported_spans.join(site_lookup, "site_id", how) for how in ("semi", "anti")
    )
    spans = apply_changes(
        affected_spans, changes, to_editable_spans, keep_replaced=True
    )
    spans = spans.unionByName(unaffected_spans, allowMissingColumns=True)

    # Both plans have the same rooms and nearly the same spans, so join rooms to spans once and reuse the result.
    queues = build_busy_queues(
        data.rooms,
        spans,
        to_shift_spans(shifts, config.conflict_mode),
        config,
        "is_new",
    )
    plan.create(shifts, _select_timetable_version(queues, is_new=False), None)
    return plan.replan(
        changed_sites, shifts, _select_timetable_version(queues, is_new=True), None
    )


def _select_timetable_version(queues: DataFrame, is_new: bool) -> DataFrame:
    """Filter the busy spans in ``queues`` to the new or the old timetable, keeping spans common to both."""
    version_spans = F.filter(
        "busy", lambda span: span["is_new"].isNull() | (span["is_new"] == is_new)
    )
    return queues.withColumn(
        "busy", transform(version_spans, lambda span: span.dropFields("is_new"))
    )
