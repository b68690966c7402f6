"""Quarantine raw rows that cleaning silently drops, fills with a default or leaves unusable."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from roomsweep.dataset import Dataset
from roomsweep.functions.text import is_blank, null_if_missing, parse_priority
from roomsweep.operators import cleaning
from roomsweep.operators.skew import ensure_min_partitions
from roomsweep.sources.tables import overwrite_table


def find_invalid_bookings(raw_df: DataFrame) -> DataFrame:
    """Return confirmed bookings that cannot block a room because of an invalid day, date, time or location."""
    parsed_df = cleaning.with_booking_times(cleaning.filter_confirmed_bookings(raw_df))
    has_date = col("start_date").isNotNull()
    failure_conditions = {
        "bad_day": isnull("day"),
        "bad_date": ~has_date,
        "bad_start": isnull("start_second"),
        "bad_end": isnull("end_second"),
        "no_location": null_if_missing(col("locations")).isNull(),
        "no_length": has_date & (col("end_second") <= col("start_second")),
    }
    return _find_invalid_rows(parsed_df, raw_df.columns, failure_conditions).distinct()


def find_invalid_shifts(raw_df: DataFrame, run_date: date | None) -> DataFrame:
    """Return shifts that get no rooms because of an invalid day or time, or that have no worker."""
    failure_conditions = {
        "bad_day": isnull("day"),
        "bad_start": isnull("start_ts"),
        "bad_end": isnull("end_ts"),
        "no_length": col("end_ts") <= col("start_ts"),
        "no_person": null_if_missing(col("person")).isNull(),
    }
    return _find_invalid_rows(
        cleaning.with_shift_times(raw_df, run_date), raw_df.columns, failure_conditions
    )


def find_invalid_listings(raw_df: DataFrame) -> DataFrame:
    """Return room listings with a blank name, a blank zone or an unparseable priority."""
    failure_conditions = {
        "no_name": is_blank(col("room_name")),
        "no_zone": is_blank(col("zone_name")),
        "bad_priority": parse_priority(col("priority_text")).isNull(),
    }
    return _find_invalid_rows(raw_df, raw_df.columns, failure_conditions)


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the three exports and return one row per invalid row and failure reason.

    The ``quarantine`` table stores each invalid row with its reasons and its raw values as JSON. The
    ``quarantine_counts`` table stores the number of rows read and of distinct invalid rows per export and site.
    """
    data = Dataset(spark, data_dir)
    invalid_by_export = {
        "class_bookings": find_invalid_bookings(
            ensure_min_partitions(data.raw("class_bookings"))
        ),
        "worker_shifts": find_invalid_shifts(data.raw("worker_shifts"), data.run_date),
        "room_listings": find_invalid_listings(data.raw("room_listings")),
    }
    quarantine_df = overwrite_table(
        _union_exports(invalid_by_export), output_dir, "quarantine"
    )

    group_keys = ["export_name", "site_id"]
    input_df = _union_exports(
        {name: data.raw(name).select("site_id") for name in invalid_by_export}
    )
    read_counts = input_df.groupBy(*group_keys).agg(count("*").alias("rows_read"))
    invalid_counts = quarantine_df.groupBy(*group_keys).agg(
        count("*").alias("faulty_rows")
    )
    overwrite_table(
        read_counts.join(invalid_counts, group_keys, "left").fillna(0),
        output_dir,
        "quarantine_counts",
    )

    return quarantine_df.select(
        "export_name", "row_id", explode("reasons").alias("reason"), "site_id"
    )


def _find_invalid_rows(
    rows: DataFrame, raw_columns: list[str], failure_conditions: Mapping[str, Column]
) -> DataFrame:
    reasons = array_compact(
        array(
            *(
                when(condition, reason)
                for reason, condition in failure_conditions.items()
            )
        )
    )
    return rows.filter(reduce(or_, failure_conditions.values())).select(
        col(raw_columns[0]).alias("row_id"),
        "site_id",
        reasons.alias("reasons"),
        to_json(struct(*raw_columns), {"ignoreNullFields": "false"}).alias("cells"),
    )


def _union_exports(tables: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(lit(name).alias("export_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
