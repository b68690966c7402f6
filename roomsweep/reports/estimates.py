"""Low-cost approximate aggregates for workload sizing, computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from roomsweep.dataset import Dataset
from roomsweep.functions.times import week_start
from roomsweep.operators.cleaning import deduplicate_checks
from roomsweep.operators.listings import ROOM_KEY, main_listings
from roomsweep.operators.skew import lookup_join

# 2^14 registers give a standard error of 0.8%. Small sets use a sparse representation and are nearly exact.
_HLL_LOG_REGISTERS = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_booked_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct booked rooms per week, per site and overall.

    One HyperLogLog sketch is built per site and week, and those sketches are merged for all three grains.
    """
    bookings_df = Dataset(spark, data_dir).bookings
    grain = (
        when(grouping("week_start") == 0, "week")
        .when(grouping("site_id") == 0, "site")
        .otherwise("all")
    )
    return (
        bookings_df.filter(isnotnull("start_date") & (col("room") != ""))
        .groupBy("site_id", week_start(col("start_date")).alias("week_start"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(*ROOM_KEY), _HLL_LOG_REGISTERS).alias("rooms"),
        )
        .groupingSets([["week_start"], ["site_id"], []], "site_id", "week_start")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("booking_rows"),
            hll_sketch_estimate(hll_union_agg("rooms")).alias("rooms_estimate"),
        )
        .select("grain", "site_id", "week_start", "booking_rows", "rooms_estimate")
    )


def approx_check_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate check duration quantiles per room type and count the checks over five and ten minutes."""
    data = Dataset(spark, data_dir)
    minutes = col("minutes_spent")
    # NaN sorts above infinity in Spark, so the upper bound drops it too.
    valid_checks_df = data.checks.filter((minutes > 0) & (minutes < float("inf")))
    checks_df = deduplicate_checks(valid_checks_df, "minutes_spent")
    quantiles = percentile_approx(
        minutes, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup_join(checks_df, main_listings(data.rooms), ROOM_KEY)
        .groupBy("room_type")
        .agg(
            count("*").alias("checks"),
            count_if(minutes > 5).alias("over_5"),
            count_if(minutes > 10).alias("over_10"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
