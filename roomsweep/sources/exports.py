"""Read and write the CSV exports used as planning input.

An export is a file or a directory of files. Columns are matched by header name, in any order, and extra
columns are ignored. The site comes from a ``site_id`` column or ``site_id=<n>`` partition directories; if
neither is present, all rows belong to ``DEFAULT_SITE``. Returned DataFrames use the column names of
the raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    raise_error,
    row_number,
    shiftright,
    struct,
    when,
)

from roomsweep.functions.text import null_if_missing
from roomsweep.operators.skew import get_group_limit, lookup_join
from roomsweep.session import run_concurrently
from roomsweep.sources.csv_files import CSV_DIALECT, CsvFiles, normalize_headers
from roomsweep.sources.dialects import DEFAULT_DIALECT, Dialect
from roomsweep.workspace import materialize

DEFAULT_SITE = 0

_ISSUE_KEY = ("file", "record_no", "flaw")


@dataclass(frozen=True)
class ExportLayout:
    """Mapping between a raw table's columns and its export headers.

    Attributes:
        table: the name of the raw table.
        id_column: the row ID column, which an export may omit.
        required: mapping of required column names to headers.
        optional: mapping of optional column names to headers.
        absent: the default value for missing optional columns.
        tidy_headers: strip and lowercase the headers before matching them.
        hand_made: whether the files are manually maintained sheets, whose rows are numbered if they have no ID.
    """

    table: str
    id_column: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    absent: str | None = None
    tidy_headers: bool = False
    hand_made: bool = True

    @property
    def headers(self) -> dict[str, str]:
        """Mapping of column names to headers for all text columns."""
        return {**self.required, **self.optional}

    @property
    def titles(self) -> dict[str, str]:
        """Mapping of column names to headers for the row ID, site ID and all text columns."""
        return {self.id_column: self.id_column, "site_id": "site_id", **self.headers}


# Column headers used by the booking system and spreadsheet exports.
BOOKINGS_LAYOUT = ExportLayout(
    "class_bookings",
    "booking_id",
    required={
        "status": "Status",
        "day_code": "day of week of first session",
        "date_text": "Start Date",
        "start_text": "Initial Start Time",
        "end_text": "Initial End Time",
        "locations": "Locations",
    },
    optional={"last_date_text": "End Date", "event_title": "Event Title"},
    hand_made=False,
)
SHIFTS_LAYOUT = ExportLayout(
    "worker_shifts",
    "shift_seq",
    required={
        "person": "person",
        "day_code": "day",
        "start_text": "start",
        "end_text": "end",
    },
)
ROOMS_LAYOUT = ExportLayout(
    "room_listings",
    "room_seq",
    required={
        "room_name": "complete 25live room name",
        "zone_name": "zone",
        "priority_text": "priority",
    },
    optional={"room_type": "type"},
    absent="",
    tidy_headers=True,
)
COORDINATES_LAYOUT = ExportLayout(
    "building_coords",
    "coord_seq",
    required={"building": "building", "lat_text": "lat", "lon_text": "long"},
    tidy_headers=True,
)
LAYOUTS = {
    layout.table: layout
    for layout in (BOOKINGS_LAYOUT, SHIFTS_LAYOUT, ROOMS_LAYOUT, COORDINATES_LAYOUT)
}


def read_bookings(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read the timetable export."""
    return read_export(spark, BOOKINGS_LAYOUT, path, dialect)


def read_shifts(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read the shift sheets. If ``shift_seq`` is missing, number each site's rows from 1."""
    return read_export(spark, SHIFTS_LAYOUT, path, dialect)


def read_rooms(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read the room list. If ``room_seq`` is missing, number each site's rows from 1."""
    return read_export(spark, ROOMS_LAYOUT, path, dialect)


def read_coordinates(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read the coordinate sheet. If ``coord_seq`` is missing, number each site's rows from 1."""
    return read_export(spark, COORDINATES_LAYOUT, path, dialect)


def read_export(
    spark: SparkSession,
    layout: ExportLayout,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Load an export losslessly. Missing cells become null; all other text is preserved.

    Each file is mapped using its own header, and large files are read in parallel. The presence of row IDs
    is determined per site. Rows are read lazily, so downstream filters and column pruning
    apply before any shuffle or materialization.

    Raises:
        ValueError: if a required column is missing, if only some of a site's files have IDs, or if the
            dialect is strict and a record is malformed.
    """
    id_col = layout.id_column
    files = _open_export(spark, layout, path, dialect)
    if dialect.strict and (
        issue := files.flaws().select(*_ISSUE_KEY).orderBy(*_ISSUE_KEY).first()
    ):
        raise ValueError(
            f"Record {issue.record_no} of {issue.file} is damaged: {issue.flaw}"
        )

    def with_default(name: str, value: Column, default: str | int | None) -> Column:
        return (
            when(col(f"has_{name}"), value).otherwise(default)
            if name in files.lacking
            else value
        ).alias(name)

    columns = [
        with_default(id_col, _parse_id(id_col), None),
        with_default("site_id", _parse_id("site_id"), DEFAULT_SITE),
    ]
    columns += [
        with_default(name, null_if_missing(col(name)), layout.absent)
        for name in layout.headers
    ]
    if id_col not in files.lacking:
        return files.rows().select(*columns)

    partitioned_by_site = "site_id" in files.in_folders
    df = files.rows(
        ["site_id"] if layout.hand_made and partitioned_by_site else []
    ).select(*columns, "_number")
    if id_col in files.found:
        has_id = col(id_col).isNotNull()
        mixed_sites = (
            df.groupBy("site_id")
            .agg((bool_or(has_id) != bool_and(has_id)).alias("mixed"))
            .where("mixed")
        )
        if site := mixed_sites.first():
            raise ValueError(
                f"In the export {path}, only some files of site {site.site_id} have the column {id_col!r}"
            )
    if layout.hand_made and "site_id" in files.found and not partitioned_by_site:
        df = _renumber_by_site(materialize(df))
    return df.withColumn(id_col, coalesce(id_col, "_number")).drop("_number")


def read_exports(
    spark: SparkSession, paths: Mapping[str, str], dialect: Dialect = DEFAULT_DIALECT
) -> list[DataFrame]:
    """Read multiple exports concurrently. ``paths`` maps table names to export paths."""
    tasks = (
        partial(read_export, spark, LAYOUTS[table], path, dialect)
        for table, path in paths.items()
    )
    return run_concurrently(spark, tasks)


def bind_sheet(cells: DataFrame, layout: ExportLayout) -> DataFrame:
    """Map an export loaded by another reader (e.g. JSON, ORC, a database or pandas) to its raw table schema.

    Headers are matched as for CSV files, using the first of any duplicates, and all values are cast to strings.
    DataFrame rows are unordered, so the ID column is required.

    Raises:
        ValueError: if the ID column or a required column is missing.
    """
    headers = (normalize_headers(cells) if layout.tidy_headers else cells).columns
    missing = [
        repr(header)
        for header in (layout.id_column, *layout.required.values())
        if header not in headers
    ]
    if missing:
        raise ValueError(
            f"The export of {layout.table} lacks the column {', '.join(missing)}"
        )

    # Select columns by position, since Spark's case-insensitive resolution cannot distinguish ``day`` from ``Day``.
    def get_string_column(name: str, header: str) -> Column:
        default = lit(DEFAULT_SITE if name == "site_id" else layout.absent).cast(
            "string"
        )
        return (
            null_if_missing(col(f"_{headers.index(header)}").cast("string"))
            if header in headers
            else default
        )

    positional_df = cells.toDF(*(f"_{i}" for i in range(len(headers))))
    mapped_df = positional_df.select(
        *(
            get_string_column(name, header).alias(name)
            for name, header in layout.titles.items()
        )
    )
    return mapped_df.withColumns(
        {name: _parse_id(name) for name in (layout.id_column, "site_id")}
    )


def write_export(raw_df: DataFrame, layout: ExportLayout, path: str) -> None:
    """Write a raw table, including its IDs, as an export that ``read_export`` can load."""
    text_cols = [col(name).alias(header) for name, header in layout.headers.items()]
    raw_df.select(layout.id_column, "site_id", *text_cols).write.csv(
        path, mode="overwrite", **CSV_DIALECT
    )


def build_load_report(
    spark: SparkSession, paths: Mapping[str, str], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Report row, null and character counts per export, site and text column.

    ``paths`` maps table names to export paths.
    """
    return reduce(
        DataFrame.unionByName,
        map(
            _profile_columns,
            map(LAYOUTS.get, paths),
            read_exports(spark, paths, dialect),
        ),
    )


def build_malformed_csv_report(
    spark: SparkSession, paths: Mapping[str, str], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Report malformed CSV records whose cells would be lost, shifted or corrupted on load.

    Returns one row per issue from ``CsvFiles.flaws``. ``site_id`` and ``row_id`` come from the record or its partition
    directory and are null if missing or non-numeric. ``paths`` maps table names to export paths.
    """

    def build_table_report(table: str) -> DataFrame:
        layout = LAYOUTS[table]
        site_id, row_id = (
            col(name).try_cast("long") for name in ("site_id", layout.id_column)
        )
        issues = _open_export(spark, layout, paths[table], dialect).flaws()
        return issues.select(
            lit(table).alias("export_name"),
            site_id.alias("site_id"),
            row_id.alias("row_id"),
            *_ISSUE_KEY,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(build_table_report, table) for table in paths)
        ),
    )


def _open_export(
    spark: SparkSession, layout: ExportLayout, path: str, dialect: Dialect
) -> CsvFiles:
    files = CsvFiles(spark, path, layout.titles, layout.tidy_headers, dialect)
    missing = [
        repr(header)
        for name, header in layout.required.items()
        if name in files.lacking
    ]
    if missing:
        raise ValueError(f"The export {path} lacks the column {', '.join(missing)}")
    return files


def _profile_columns(layout: ExportLayout, rows: DataFrame) -> DataFrame:
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("missing_count"),
            coalesce(F.sum(length(name)), lit(0)).alias("char_count"),
        )
        for name in layout.headers
    )
    return (
        rows.groupBy("site_id")
        .agg(array(*column_stats).alias("columns"))
        .select(lit(layout.table).alias("export_name"), "site_id", inline("columns"))
    )


def _parse_id(col_name: str) -> Column:
    error_message = concat_ws(
        " ", lit(f"The {col_name} of a line is no whole number:"), col_name
    )
    return coalesce(col(col_name).try_cast("long"), raise_error(error_message))


def _renumber_by_site(df: DataFrame) -> DataFrame:
    """Reassign ``_number`` from 1 within each site, for sheets that mix rows from several sites.

    Rows are split into chunks no larger than the group limit. A row's number is its rank within its chunk
    plus the row count of the preceding chunks, which avoids sorting an entire site in one task.
    """
    df = df.withColumn(
        "_run", shiftright("_number", get_group_limit(df.sparkSession).bit_length() - 1)
    )
    chunk_key = ["site_id", "_run"]
    running_total = F.sum("count").over(Window.partitionBy("site_id").orderBy("_run"))
    offsets = (
        df.groupBy(*chunk_key)
        .count()
        .select(*chunk_key, (running_total - col("count")).alias("_before"))
    )
    ranked_df = df.withColumn(
        "_number", row_number().over(Window.partitionBy(*chunk_key).orderBy("_number"))
    )
    numbered_df = lookup_join(ranked_df, offsets, chunk_key).withColumn(
        "_number", col("_before") + col("_number")
    )
    return numbered_df.select(*df.drop("_run").columns)
