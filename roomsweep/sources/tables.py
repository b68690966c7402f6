"""Read raw Parquet tables and write result tables that are overwritten on rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsweep.workspace import new_scratch_path

BOOKING_TEXT_COLUMNS = (
    "status",
    "day_code",
    "date_text",
    "start_text",
    "end_text",
    "locations",
    "last_date_text",
    "event_title",
)
BOOKING_TEXT_SCHEMA = ", ".join(f"{name} string" for name in BOOKING_TEXT_COLUMNS)

SCHEMAS = {
    "class_bookings": (
        f"booking_id bigint, site_id bigint, {BOOKING_TEXT_SCHEMA}, entered_at timestamp_ntz"
    ),
    "worker_shifts": (
        "shift_seq bigint, site_id bigint, person string, day_code string, start_text string, "
        "end_text string"
    ),
    "room_listings": (
        "room_seq bigint, site_id bigint, room_name string, zone_name string, "
        "priority_text string, room_type string"
    ),
    "building_coords": (
        "coord_seq bigint, site_id bigint, building string, lat_text string, lon_text string"
    ),
    "booking_changes": (
        "change_id bigint, booking_id bigint, site_id bigint, is_deleted boolean, "
        f"{BOOKING_TEXT_SCHEMA}, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "room_checks": (
        "check_id bigint, site_id bigint, room_name string, person string, "
        "checked_at timestamp_ntz, minutes_spent double, issue_found boolean, remark string, "
        "received_at timestamp_ntz"
    ),
    "site_settings": "site_id bigint, check_minutes int, time_factor double, buffer_minutes int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def resolve_table_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, or a new shared scratch path if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def overwrite_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table at ``resolve_table_path`` with ``df`` and read it back."""
    path = resolve_table_path(df.sparkSession, output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
