"""Read and write the CSV reports that supervisors print.

Each output is partitioned by site into ``site_id=<n>`` directories and is overwritten on rerun. A site's
report is a single file unless it is too large for one task. In that case it is split into multiple files,
each with a header row, and row order follows file name order.

Finding the sites that need a header requires a scan of the rows. Set ``all_sites`` to skip that scan when
``sites`` already lists every site exactly once, including those that appear in the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_csv

from roomsweep.kernels.files import write_site_files
from roomsweep.operators.skew import (
    LargeGroupsHint,
    find_large_sites,
    repartition_by_keys,
    repartition_by_range,
)
from roomsweep.sources.csv_files import CSV_DIALECT
from roomsweep.sources.markers import MarkerStore

# Column names mapped to their CSV headers, in output order.
ASSIGNMENT_HEADERS = {
    "person": "Student",
    "day": "Day",
    "shift_start": "Shift Start",
    "shift_end": "Shift End",
    "room": "Room",
    "building": "Building",
    "zone": "Zone",
    "priority": "Priority",
    "room_type": "Room Type",
}
UNCHECKED_HEADERS = {
    "room": "room",
    "building": "building",
    "zone": "zone",
    "priority": "priority",
    "room_type": "type",
}

# The value Spark uses for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = Lock()


def write_assignments(
    plan: DataFrame,
    path: str,
    sites: DataFrame | None = None,
    large: LargeGroupsHint = ...,
    *,
    all_sites: bool = False,
) -> None:
    """Write a one-week plan in pick order. Any of ``sites`` without rows gets a header-only file."""
    _write_sheets(
        plan,
        ["shift_seq", "pick_seq"],
        ASSIGNMENT_HEADERS,
        path,
        sites,
        large,
        all_sites,
    )


def write_rota(
    rota: DataFrame,
    path: str,
    sites: DataFrame | None = None,
    large: LargeGroupsHint = ...,
    *,
    all_sites: bool = False,
) -> None:
    """Write a two-week rota in line order. Any of ``sites`` without rows gets a header-only file."""
    _write_sheets(rota, ["line_no"], ASSIGNMENT_HEADERS, path, sites, large, all_sites)


def write_unchecked(
    report: DataFrame,
    path: str,
    sites: DataFrame | None = None,
    large: LargeGroupsHint = ...,
    *,
    all_sites: bool = False,
) -> None:
    """Write the unchecked rooms in line order. Any of ``sites`` without rows gets a header-only file."""
    _write_sheets(report, ["line_no"], UNCHECKED_HEADERS, path, sites, large, all_sites)


def read_sheets(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read CSV reports as string columns named by the keys of ``headers``, plus ``site_id``."""
    schema = ", ".join([*(f"{name} string" for name in headers), "site_id bigint"])
    with _limit_listing_parallelism(spark):
        report_df = spark.read.csv(path, schema, multiLine=True, **CSV_DIALECT)
    # CSV does not distinguish null from ''. A room is never null, but its name may be empty.
    return report_df.fillna({"room": ""})


def conform_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select exactly ``columns``, in order, filling any that are missing from ``df`` with ''."""
    return df.select(
        *(name if name in df.columns else lit("").alias(name) for name in columns)
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery at one task per core. Spark defaults to one per site, up to 10,000."""
    with _LISTING_LOCK:
        original = spark.conf.get(_LISTING_PARALLELISM_CONF)
        spark.conf.set(
            _LISTING_PARALLELISM_CONF,
            min(int(original), spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_CONF, original)


def _write_sheets(
    df: DataFrame,
    sort_columns: Sequence[str],
    headers: Mapping[str, str],
    path: str,
    sites: DataFrame | None,
    large: LargeGroupsHint,
    all_sites: bool,
) -> None:
    """Write a CSV report per site. ``df`` may be scanned several times, so it should be stored or materialized."""

    def sort_and_conform(input_df: DataFrame) -> DataFrame:
        return conform_columns(
            input_df.sortWithinPartitions("site_id", *sort_columns),
            ["site_id", *headers],
        )

    def write(input_df: DataFrame, **options: object) -> None:
        report_df = sort_and_conform(input_df).toDF("site_id", *headers.values())
        report_df.write.partitionBy("site_id").csv(path, **CSV_DIALECT | options)

    # Spark writes no file for a site without rows, so add the header as a data row that sorts first.
    header_columns = [lit(header).alias(name) for name, header in headers.items()]
    if sites is None:
        sites = df.select("site_id").distinct()
    elif not all_sites:
        sites = sites.union(df.select("site_id")).distinct()
    large = find_large_sites(df, large)
    regular_df, skewed_df = large.split(df) if large else (df, None)
    header_df = (large.split(sites)[0] if large else sites).select(
        "site_id", *header_columns
    )
    string_df = regular_df.withColumns(
        {name: col(name).cast("string") for name in headers if name in df.columns}
    )
    output_df = string_df.unionByName(header_df, allowMissingColumns=True)
    if local_dir := MarkerStore(df.sparkSession, path).mounted_path():
        _overwrite_local_sheets(
            sort_and_conform(output_df.repartition("site_id")), path, local_dir
        )
    else:
        write(
            repartition_by_keys(output_df, ["site_id"]), mode="overwrite", header=False
        )
    if large:
        write(
            repartition_by_range(skewed_df, ["site_id", *sort_columns]), mode="append"
        )
    if not MarkerStore(df.sparkSession, path).has_any("site_id="):
        header_only_df = df.sparkSession.range(0, 1, numPartitions=1).select(
            *header_columns
        )
        header_only_df.write.csv(path, mode="append", **CSV_DIALECT | {"header": False})


def _overwrite_local_sheets(sorted_df: DataFrame, path: str, local_dir: str) -> None:
    """Write ``sorted_df`` to ``path``, mounted at ``local_dir``, matching Spark's CSV writer byte for byte.

    Without Hadoop's native library, Spark's writer spawns three ``chmod`` processes per site, which takes far
    longer than writing the report. It is therefore only used to clear the output; tasks write the files directly.
    """
    empty_writer = sorted_df.limit(0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    empty_writer.partitionBy("site_id").csv(path, mode="overwrite")
    site = coalesce(col("site_id").cast("string"), lit(_NULL_PARTITION))
    options = {name: str(value).lower() for name, value in CSV_DIALECT.items()}
    lines_df = sorted_df.select(
        site.alias("site"),
        to_csv(struct(*sorted_df.columns[1:]), options).alias("line"),
    )
    lines_df.mapInArrow(
        lambda batches: write_site_files(batches, local_dir), lines_df.schema
    ).collect()
    MarkerStore(sorted_df.sparkSession, path).add("_SUCCESS")
