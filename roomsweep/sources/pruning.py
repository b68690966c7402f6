"""Data-skipping filters that let a small batch avoid a full scan of a large table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roomsweep.functions.literals import is_one_of
from roomsweep.operators.skew import broadcast_if_small
from roomsweep.sources.tables import overwrite_table
from roomsweep.workspace import materialize

# Maximum number of site IDs to inline in a filter, which enables data skipping via Parquet statistics.
MAX_LISTED_SITES = 1000


def collect_min_literal(df: DataFrame, col_name: str) -> Column:
    """Collect a column's minimum as a literal, which unlike a subquery can be pushed down to the scan."""
    min_value = df.agg(F.min(col_name).cast("string")).first()[0]
    return lit(min_value).cast(df.schema[col_name].dataType)


def store_sorted_by_site(df: DataFrame, table_name: str) -> DataFrame:
    """Store ``df`` in the shared directory, sorting each file by site so that ``build_site_filter`` can skip data."""
    return overwrite_table(df.sortWithinPartitions("site_id"), None, table_name)


def build_site_filter(df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the sites present in ``df``."""
    sites = df.select("site_id").distinct()
    site_rows = sites.take(MAX_LISTED_SITES + 1)
    if 0 < len(site_rows) <= MAX_LISTED_SITES:
        predicate = is_one_of("site_id", [row.site_id for row in site_rows])
        return lambda table: table.filter(predicate)
    sites = materialize(sites)
    sites = broadcast_if_small(sites, sites.count())
    return lambda table: table.join(sites, "site_id", "semi")
