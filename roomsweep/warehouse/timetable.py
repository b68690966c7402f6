"""Apply late, duplicate and out-of-order changes to the timetable.

For each booking, the change with the latest ``changed_at`` applies, with ties broken by the largest
``change_id``. Any change takes precedence over the export.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, lead, lit, row_number, struct

from roomsweep.operators.skew import find_large_groups, lookup_join, with_row_number
from roomsweep.sources.keyed_table import KeyedTable
from roomsweep.sources.tables import (
    BOOKING_TEXT_COLUMNS,
    read_table,
    overwrite_table,
    resolve_table_path,
)
from roomsweep.workspace import materialize

BOOKING_KEY = ["site_id", "booking_id"]
VERSION_ORDER = ["changed_at", "change_id"]

_VERSION_COLUMNS = [*BOOKING_KEY, *VERSION_ORDER, "is_deleted", *BOOKING_TEXT_COLUMNS]
_PLANNING_TEXT_COLUMNS = [
    "status",
    "day_code",
    "date_text",
    "start_text",
    "end_text",
    "locations",
]


def export_to_versions(
    export: DataFrame, columns: Sequence[str] = BOOKING_TEXT_COLUMNS
) -> DataFrame:
    """Convert the export's ``columns`` to initial versions that sort before all changes. Duplicates are kept."""
    version_defaults = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "change_id": lit(None).cast("long"),
        "is_deleted": lit(False),
    }
    return export.withColumns(version_defaults).select(
        *BOOKING_KEY, *version_defaults, *columns
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per booking. Spark reduces each booking to one row per task before the shuffle."""
    window = Window.partitionBy(*BOOKING_KEY).orderBy(*map(desc, VERSION_ORDER))
    ranked = changes.withColumn("age", row_number().over(window))
    return ranked.filter(col("age") == 1).select(*_VERSION_COLUMNS)


def filter_newer_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest change per booking, unless ``stored`` already has the same or a newer version."""
    stored_versions = stored.filter(col("change_id").isNotNull()).select(
        *BOOKING_KEY, struct(*VERSION_ORDER).alias("stored_version")
    )
    is_newer = isnull("stored_version") | (
        struct(*VERSION_ORDER) > col("stored_version")
    )
    joined = get_latest_changes(changes).join(stored_versions, BOOKING_KEY, "left")
    return joined.filter(is_newer).drop("stored_version")


def apply_changes(
    export: DataFrame,
    changes: DataFrame,
    transform: Callable[..., DataFrame] | None = None,
    keep_replaced: bool = False,
) -> DataFrame:
    """Return the raw bookings with the changes applied, without storing them. Duplicates in the export are kept.

    The export is shuffled, so it is cheaper to clean and prune it first. In that case ``transform`` must do the same
    to the changed bookings. Like ``clean_bookings``, it takes the raw rows and the names of extra columns to keep.

    With ``keep_replaced``, the result contains the timetable both before and after the changes. The ``is_new`` column
    is false for replaced or deleted rows, true for rows added by the changes, and null for unchanged rows.
    """
    latest_changes = get_latest_changes(changes)
    upserts = latest_changes.filter(~col("is_deleted"))
    columns = BOOKING_TEXT_COLUMNS
    if transform:
        upserts = transform(upserts, *VERSION_ORDER, "is_deleted")
        columns = export.drop(*BOOKING_KEY).columns
    initial_versions = export_to_versions(export, columns)
    if keep_replaced:
        changed_keys = (
            changes.select(*BOOKING_KEY).distinct().withColumn("is_new", lit(False))
        )
        flagged = lookup_join(initial_versions, changed_keys, BOOKING_KEY, "left")
        return flagged.unionByName(upserts.withColumn("is_new", lit(True)))
    unchanged = lookup_join(initial_versions, latest_changes, BOOKING_KEY, "anti")
    return unchanged.unionByName(upserts)


class Timetable:
    """The stored timetable.

    Deleted bookings remain as tombstones, so a stale change that arrives late cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, BOOKING_KEY)

    def create(self, export: DataFrame) -> None:
        """Initialize the table from the export, unless the table already exists."""
        if not self._table.exists():
            self._table.upsert(export_to_versions(export).distinct())

    def merge(self, changes: DataFrame) -> None:
        """Insert, update and delete bookings. Batches may arrive in any order and may overlap."""
        self._table.upsert(
            filter_newer_changes(changes, self._table.read_keys(changes))
        )

    def read(self) -> DataFrame:
        """Return the non-deleted bookings as raw text, each with its ``last_change_id``."""
        existing = self._table.read().filter(~col("is_deleted"))
        last_change_id = col("change_id").alias("last_change_id")
        return existing.select(*BOOKING_KEY, *BOOKING_TEXT_COLUMNS, last_change_id)


def merge_booking_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the timetable from the export, merge all changes into it, and return its rows."""
    timetable = Timetable(spark, resolve_table_path(spark, output_dir, "timetable"))
    timetable.create(read_table(spark, data_dir, "class_bookings"))
    timetable.merge(read_table(spark, data_dir, "booking_changes"))
    return timetable.read()


def build_version_history(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each booking with its version number and validity period (SCD Type 2)."""
    columns = [*BOOKING_KEY, *VERSION_ORDER, "is_deleted", *_PLANNING_TEXT_COLUMNS]
    versions = (
        export_to_versions(export)
        .select(*columns)
        .union(changes.select(*columns))
        .distinct()
    )
    large_groups = find_large_groups(changes, BOOKING_KEY)
    versions = with_row_number(
        versions, BOOKING_KEY, VERSION_ORDER, "version_no", large_groups
    )
    if large_groups is None:
        window = Window.partitionBy(*BOOKING_KEY).orderBy(*VERSION_ORDER)
        versions = versions.withColumn("valid_to", lead("changed_at").over(window))
    else:
        versions = materialize(versions)
        end_times = versions.select(
            *BOOKING_KEY,
            (col("version_no") - 1).alias("version_no"),
            col("changed_at").alias("valid_to"),
        )
        versions = versions.join(end_times, [*BOOKING_KEY, "version_no"], "left")
    return versions.select(
        *BOOKING_KEY,
        col("version_no").cast("int"),
        "change_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        "is_deleted",
        *_PLANNING_TEXT_COLUMNS,
    )


def booking_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``booking_versions`` table, used to look up the timetable as of the time a plan was made."""
    export = read_table(spark, data_dir, "class_bookings")
    changes = read_table(spark, data_dir, "booking_changes")
    return overwrite_table(
        build_version_history(export, changes), output_dir, "booking_versions"
    )
