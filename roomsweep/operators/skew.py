"""Skew-tolerant windows and joins that stay parallel when one key holds a large share of the rows.

The session setting ``spark.roomsweep.maxGroupRows`` limits how many rows of one group a task may
process. Operators that need a whole group in one task count rows first and handle larger groups
separately. ``spark.roomsweep.taskRows`` sets the rows per task for steps that hold all their rows
in memory. Both settings affect only how the work is partitioned, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from types import EllipsisType

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from roomsweep.workspace import materialize

GROUP_LIMIT_SETTING = "spark.roomsweep.maxGroupRows"
DEFAULT_GROUP_LIMIT = 1_000_000
TASK_ROWS_SETTING = "spark.roomsweep.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_BROADCAST_ROWS = 100_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


@dataclass(frozen=True)
class LargeGroups:
    """The skewed groups that are too large for a single task."""

    keys: Sequence[str]
    groups: DataFrame

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows outside and inside these groups, using null-safe key matching."""
        keyed = df.withColumn("_group", struct(*self.keys))
        regular, skewed = (
            keyed.join(self.groups, "_group", how).drop("_group")
            for how in ("anti", "semi")
        )
        return regular, skewed


# The large groups, None if there are none, or ``...`` if they have not been computed yet.
LargeGroupsHint = LargeGroups | None | EllipsisType


def find_large_groups(
    df: DataFrame, keys: Sequence[str], size_agg: Column | None = None
) -> LargeGroups | None:
    """Return the groups whose ``size_agg`` (row count by default) exceeds the group limit, or None."""
    size_agg = count("*") if size_agg is None else size_agg
    skewed_keys = (
        df.groupBy(*keys)
        .agg(size_agg.alias("_size"))
        .where(col("_size") > get_group_limit(df.sparkSession))
        .select(struct(*keys).alias("_group"))
    )
    if skewed_keys.isEmpty():
        return None
    skewed_keys = materialize(skewed_keys)
    return LargeGroups(keys, broadcast_if_small(skewed_keys, skewed_keys.count()))


def asc_nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort keys with nulls last, the ordering used for all user-facing output."""
    return [col(name).asc_nulls_last() for name in col_names]


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    large_groups: LargeGroups | None,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` within each group.

    ``order_by`` must have no ties. ``large_groups`` may be computed from a cheaper table and on fewer
    keys, as long as it covers every oversized group. Those groups are range-partitioned; each range
    is summed in its own task and then offset by the total of the preceding ranges.
    """

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if large_groups is None:
        return df.withColumn(output_col, cumulative_sum(*keys))

    regular, skewed = large_groups.split(materialize(df))
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    ranges = materialize(
        repartition_by_range(skewed, [*keys, *order_by]).withColumn(
            "_range", struct(*keys, spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(col("_range")[key] for key in keys))
    offsets = (
        ranges.groupBy("_range")
        .agg(F.sum(value).alias("_sum"))
        .withColumn(
            "_offset",
            F.sum("_sum").over(group_window.orderBy("_range._number")) - col("_sum"),
        )
    )
    summed = lookup_join(
        ranges.withColumn(output_col, cumulative_sum("_range")), offsets, ["_range"]
    )
    summed = summed.withColumn(output_col, col(output_col) + col("_offset"))
    return regular.withColumn(output_col, cumulative_sum(*keys)).unionByName(
        summed.drop(*offsets.columns)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    large_groups: LargeGroups | None,
) -> DataFrame:
    """Add ``output_col``, a 1-based bigint row number within each group. See ``with_running_total``."""
    return with_running_total(df, keys, order_by, lit(1), output_col, large_groups)


def find_large_sites(
    df: DataFrame, precomputed: LargeGroupsHint = ...
) -> LargeGroups | None:
    """Return the sites with too many rows for one task, or reuse ``precomputed`` from a table at least as large."""
    return find_large_groups(df, ["site_id"]) if precomputed is ... else precomputed


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to an aggregate with one row per join key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
    a shuffle, which an aggregate on the join key does not. Rebalancing the smaller side re-enables it.
    """
    return df.join(lookup.hint("rebalance"), list(on), how)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting the keys that produce more pairs than the group limit.

    AQE detects skew by input size and misses keys that are only large in the join output. Both sides
    of such a key are salted into buckets, and the tiles (pairs of left and right buckets) are
    distributed across all tasks. Both inputs are read twice.
    """
    group_limit = get_group_limit(left.sparkSession)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    left_count = count_if(col("_left"))
    right_count = count_if(~col("_left"))
    # Keys dropped by the broadcast limit are the least skewed, and are joined as a single tile.
    bucket_counts = broadcast(
        tagged_keys.groupBy(*keys)
        .agg(
            (left_count.cast("double") * right_count).alias("_pairs"),
            ceil(left_count / math.isqrt(group_limit)).alias("_rows"),
            ceil(right_count / math.isqrt(group_limit)).alias("_columns"),
        )
        .where(col("_pairs") > group_limit)
        .orderBy(desc("_pairs"), *keys)
        .limit(MAX_BROADCAST_ROWS)
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(col(name), lit(1)) for name in (salt_col, replica_col)
        )
        return df.join(bucket_counts, list(keys), "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_salts).alias(salt_col),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_col),
        )

    tile_keys = [*keys, "_rows", "_columns"]
    salted_left = repartition_by_keys(add_salt(left, "_rows", "_columns"), tile_keys)
    return salted_left.join(add_salt(right, "_columns", "_rows"), tile_keys).drop(
        "_rows", "_columns"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan evenly if it has fewer partitions than there are cores.

    Parsing dirty text costs far more than shuffling it. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that uses all cores and bounds the rows per task. Triggers a count of ``df``.

    AQE only coalesces partitions, and sizes them by compressed bytes, which are very low for narrow rows.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )


def group_by_source_partition(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> GroupedData:
    """Group by ``keys`` and the source partition ID (``_source``) across ``num_partitions`` tasks.

    This pre-aggregates hot keys among many rare ones, where a plain ``groupBy`` would hold nearly a whole input
    split in memory. A hot key is still distributed across tasks, and yields one row per source partition.
    """
    tagged = df.withColumn("_source", spark_partition_id())
    return tagged.repartition(num_partitions, *keys, "_source").groupBy(
        *keys, "_source"
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` with a fixed count, so AQE cannot coalesce small but expensive partitions."""
    return df.repartition(_get_shuffle_partitions(df), *keys)


def repartition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition on ``order_by`` into partitions with roughly equal row counts."""
    return df.repartitionByRange(_get_shuffle_partitions(df), *order_by)


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``, distributed across all shuffle partitions."""
    # Re-alias the columns to avoid ambiguous key references when both sides share lineage.
    right = right.select(*(col(name).alias(name) for name in right.columns))
    return (
        repartition_by_keys(left, keys)
        .groupBy(*keys)
        .cogroup(repartition_by_keys(right, keys).groupBy(*keys))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
