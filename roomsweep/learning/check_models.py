"""Models for check duration and fault probability, trained on the historical check log.

Both models use only a check's site and room at prediction time, so nothing recorded during the check
can leak into its prediction.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, least, lit, log, when

from roomsweep.config import DEFAULT_CONFIG, TRAIN_UNTIL
from roomsweep.dataset import Dataset
from roomsweep.functions.text import building_code
from roomsweep.functions.times import timestamp_ntz_literal
from roomsweep.learning.room_classes import (
    compute_booking_loads,
    to_decimal,
    room_kind,
    smoothed_mean,
    with_hierarchical_mean,
)
from roomsweep.operators.cleaning import deduplicate_checks
from roomsweep.operators.listings import ROOM_KEY, main_listings
from roomsweep.operators.skew import lookup_join
from roomsweep.workspace import materialize

MAX_PLAUSIBLE_MINUTES = 120

# Prior weights: how much data a room or building needs to weigh as much as its class, in checks for
# a room and expected faults for a building. A duration is far more informative than a binary outcome.
_ROOM_DURATION_PRIOR_WEIGHT = 1.0
_ROOM_OUTCOME_PRIOR_WEIGHT = 15.0
_BUILDING_FAULT_PRIOR_WEIGHT = 6.0
# Fault probability assumed when there is no training data.
_PRIOR_RISK = 0.15


def learn_check_minutes(
    spark: SparkSession, data_dir: str, now: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the actual and predicted minutes for each check at or after ``now``.

    Durations vary multiplicatively, so the model averages their logarithms: first by room kind, then
    by room, weighted by the room's number of earlier timed checks.
    """
    dataset = Dataset(spark, data_dir)
    minutes_spent = col("minutes_spent")
    actual_minutes = when(
        (minutes_spent > 0) & (minutes_spent <= MAX_PLAUSIBLE_MINUTES), minutes_spent
    )
    checks = deduplicate_checks(dataset.checks, "checked_at", "minutes_spent")
    room_stats = materialize(
        _aggregate_room_observations(
            checks, dataset.rooms, to_decimal(log(actual_minutes)), now
        )
    )

    room_stats = with_hierarchical_mean(
        room_stats, ["kind"], math.log(DEFAULT_CONFIG.check_minutes)
    )
    predicted_minutes = exp(
        smoothed_mean(
            col("total"), col("count"), col("expected"), _ROOM_DURATION_PRIOR_WEIGHT
        )
    )
    return lookup_join(
        checks.filter(~_is_checked_before(now)), room_stats, ROOM_KEY
    ).select(
        "check_id",
        *ROOM_KEY,
        actual_minutes.alias("actual_minutes"),
        predicted_minutes.alias("predicted_minutes"),
    )


def learn_issue_risk(
    spark: SparkSession, data_dir: str, now: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the outcome and predicted fault probability for each check at or after ``now``.

    The fault rate for the room's kind and booking load is scaled by the building's ratio of observed
    to expected faults, then used as the prior when smoothing the room's own fault rate.
    """
    dataset = Dataset(spark, data_dir)
    building_key = ["site_id", "building"]
    checks = deduplicate_checks(dataset.checks, "checked_at", "issue_found")
    room_stats = materialize(
        _aggregate_room_observations(
            checks, dataset.rooms, col("issue_found").cast("int"), now
        )
        .join(compute_booking_loads(dataset.bookings), ROOM_KEY, "left")
        .withColumn("building", building_code(col("room")))
    )

    room_stats = materialize(
        with_hierarchical_mean(room_stats, ["kind", "load"], _PRIOR_RISK)
    )
    expected_faults = F.sum(to_decimal(col("count") * col("expected"))).cast("double")
    building_factor = smoothed_mean(
        F.sum("total"), expected_faults, lit(1.0), _BUILDING_FAULT_PRIOR_WEIGHT
    )
    room_stats = lookup_join(
        room_stats,
        room_stats.groupBy(*building_key).agg(building_factor.alias("factor")),
        building_key,
        "left",
    )
    adjusted_prior = least(col("expected") * coalesce("factor", lit(1.0)), lit(1.0))
    risk = smoothed_mean(
        col("total"), col("count"), adjusted_prior, _ROOM_OUTCOME_PRIOR_WEIGHT
    )
    return lookup_join(
        checks.filter(~_is_checked_before(now)), room_stats, ROOM_KEY
    ).select("check_id", *ROOM_KEY, "issue_found", risk.alias("risk"))


def _aggregate_room_observations(
    checks: DataFrame, rooms: DataFrame, value: Column, now: datetime
) -> DataFrame:
    """Return each logged room with its ``kind`` and the ``count`` and ``total`` of ``value`` before ``now``."""
    training_value = when(_is_checked_before(now), value)
    room_kinds = main_listings(rooms).select(*ROOM_KEY, room_kind().alias("kind"))
    return (
        checks.groupBy(*ROOM_KEY)
        .agg(
            count(training_value).alias("count"),
            coalesce(F.sum(training_value), lit(0)).alias("total"),
        )
        .join(room_kinds, ROOM_KEY, "left")
    )


def _is_checked_before(cutoff: datetime) -> Column:
    return col("checked_at") < timestamp_ntz_literal(cutoff)
