"""Streaming jobs over the inspection log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roomsweep.functions.times import add_seconds, epoch_seconds, week_start
from roomsweep.operators.cleaning import clean_checks, deduplicate_checks
from roomsweep.operators.listings import ROOM_KEY, is_urgent, main_listings
from roomsweep.operators.selection import ZONE_KEY
from roomsweep.operators.skew import lookup_join
from roomsweep.sources.keyed_table import KeyedTable
from roomsweep.sources.pruning import collect_min_literal
from roomsweep.streaming.feeds import deduplicate_stream, start_upsert_stream
from roomsweep.workspace import materialize

MAX_GAP_MINUTES = 30

_WORKER_KEY = ["site_id", "person"]


class WeeklyCoverage:
    """The fraction of rooms checked per zone and week.

    Structured Streaming does not support distinct counts. Checks are therefore counted per room and week
    in an intermediate table, from which the zones affected by each batch are re-aggregated.
    """

    def __init__(self, spark: SparkSession, path: str, rooms: DataFrame) -> None:
        self._table = KeyedTable(spark, f"{path}/zones", [*ZONE_KEY, "week_start"])
        self._visits = KeyedTable(spark, f"{path}/rooms", [*ROOM_KEY, "week_start"])
        primary_listings = main_listings(rooms).select(
            *ZONE_KEY, "room", is_urgent().alias("is_urgent")
        )
        zone_sizes = primary_listings.groupBy(*ZONE_KEY).agg(
            count("*").alias("zone_rooms")
        )
        self._rooms = materialize(lookup_join(primary_listings, zone_sizes, ZONE_KEY))

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw log records. Checks of unlisted rooms are excluded."""
        week = week_start(col("checked_at")).alias("week_start")
        checks = deduplicate_stream(
            clean_checks(stream).select("check_id", *ROOM_KEY, week)
        )
        return start_upsert_stream(
            checks.groupBy(*self._visits.key).count(),
            self._table,
            trigger_interval,
            self._sum_up,
        )

    def read(self) -> DataFrame:
        """Return the current coverage metrics."""
        return self._table.read()

    def _sum_up(self, visits: DataFrame, batch_id: int) -> None:
        # With an empty room list, Spark could skip the batch, which must run to update the streaming state.
        visits = materialize(materialize(visits).join(self._rooms, ROOM_KEY))
        self._visits.upsert(visits)
        key = self._table.key
        metrics = (
            self._visits.read_matching(visits.select(*key), since="week_start")
            .groupBy(*key)
            .agg(
                F.sum("count").alias("checks"),
                count("*").alias("rooms_checked"),
                count_if("is_urgent").alias("urgent_checked"),
                F.max("zone_rooms").alias("zone_rooms"),
            )
            .withColumn("coverage", col("rooms_checked") / col("zone_rooms"))
        )
        self._table.upsert(metrics, batch_id)


class CheckSessions:
    """Sessions of consecutive checks per worker, with room and issue counts.

    A late check may extend a session or merge two, which session windows cannot emit without a
    watermark. Instead, the checks are stored, and each worker in a batch is re-sessionized from the
    earliest session that the batch can affect.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_minutes: int = MAX_GAP_MINUTES
    ) -> None:
        self._table = KeyedTable(spark, f"{path}/series", [*_WORKER_KEY, "round_start"])
        self._checks = KeyedTable(
            spark, f"{path}/checks", ["site_id", "check_id", "checked_at"]
        )
        self._pause_minutes = gap_minutes

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw log records. Records without a person are dropped."""
        return start_upsert_stream(
            clean_checks(stream).dropna(subset="person"),
            self._table,
            trigger_interval,
            self._regroup,
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self._table.read()

    def _regroup(self, batch: DataFrame, batch_id: int) -> None:
        checks = materialize(
            deduplicate_checks(batch, "person", "checked_at", "issue_found")
        )
        self._checks.upsert(checks)
        lower_bounds = checks.groupBy(*_WORKER_KEY).agg(
            F.min("checked_at").alias("since")
        )
        stale = None
        if self._table.exists():
            is_affected = add_seconds(
                col("round_end"), lit(self._pause_minutes * 60)
            ) >= col("since")
            stale = materialize(
                lookup_join(
                    self._table.read(near=checks), lower_bounds, _WORKER_KEY
                ).filter(is_affected)
            )
            start_times = lower_bounds.union(stale.select(*self._table.key))
            lower_bounds = start_times.groupBy(*_WORKER_KEY).agg(
                F.min("since").alias("since")
            )

        recent = self._checks.read(near=checks).filter(
            col("checked_at") >= collect_min_literal(lower_bounds, "since")
        )
        affected = lookup_join(recent, lower_bounds, _WORKER_KEY).filter(
            col("checked_at") >= col("since")
        )
        self._table.upsert(
            materialize(sessionize_checks(affected, self._pause_minutes)),
            batch_id,
            removed=stale,
        )


def sessionize_checks(
    checks: DataFrame, gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Group each worker's checks into sessions, starting a new one after any gap longer than ``gap_minutes``.

    Checks in the same time bucket of that length always share a session. The window runs over buckets
    only, so its size is bounded by the time range even if one worker logs most of the checks.
    """
    gap_seconds = gap_minutes * 60
    checks = materialize(
        checks.withColumn("period", _time_bucket(col("checked_at"), gap_seconds))
    )
    window = Window.partitionBy(*_WORKER_KEY).orderBy("period")
    continues_session = col("first") <= add_seconds(
        lag("last").over(window), lit(gap_seconds)
    )
    buckets = (
        checks.groupBy(*_WORKER_KEY, "period")
        .agg(F.min("checked_at").alias("first"), F.max("checked_at").alias("last"))
        .withColumn("new_start", when(continues_session, None).otherwise(col("first")))
        .select(
            *_WORKER_KEY, "period", F.max("new_start").over(window).alias("round_start")
        )
    )
    return (
        lookup_join(checks, buckets, [*_WORKER_KEY, "period"])
        .groupBy(*_WORKER_KEY, "round_start")
        .agg(
            F.max("checked_at").alias("round_end"),
            count("*").alias("checks"),
            count_distinct("room").alias("rooms"),
            count_if("issue_found").alias("issues"),
        )
    )


def _time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    return floor(epoch_seconds(timestamp) / bucket_seconds)
