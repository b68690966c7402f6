"""Inspection log reports: plan adherence, rule violations, backlog, faults and attendance."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from roomsweep.config import DEFAULT_CONFIG, REPORT_AT, PlanConfig
from roomsweep.dataset import Dataset
from roomsweep.functions.times import (
    HOUR_SECONDS,
    add_seconds,
    day_slot,
    day_buckets,
    epoch_seconds,
    second_of_day,
    timestamp_ntz_literal,
    week_start,
)
from roomsweep.operators.cleaning import (
    clean_checks,
    deduplicate_checks,
    filter_valid_bookings,
    filter_usable_shifts,
)
from roomsweep.operators.intervals import (
    ROOM_DATE_KEY,
    merge_overlapping_bookings,
    minutes_between,
)
from roomsweep.operators.listings import ROOM_KEY, main_listings, filter_listed_rooms
from roomsweep.operators.selection import SHIFT_KEY
from roomsweep.operators.skew import (
    asc_nulls_last,
    find_large_groups,
    find_large_sites,
    lookup_join,
    with_row_number,
    with_running_total,
    tiled_join,
    ensure_min_partitions,
)
from roomsweep.plans.standard import compute_one_week_picks
from roomsweep.reports.occupancy import count_weekly_sessions
from roomsweep.workspace import materialize

_ROOM_WEEK_KEY = ["site_id", "week_start", "room"]


def plan_vs_checks(
    spark: SparkSession, data_dir: str, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify rooms as done, missed or unplanned for each week in which their site has picks."""
    data = Dataset(spark, data_dir)
    picks_df = materialize(
        compute_one_week_picks(data, config)
        .withColumn("week_start", week_start(col("start_ts")))
        .select(*_ROOM_WEEK_KEY, "shift_seq", "start_ts", "end_ts")
    )
    site_week_key = ["site_id", "week_start"]
    checked_at = col("checked_at")
    checks_df = lookup_join(
        _load_checks_with_week(data),
        picks_df.select(*site_week_key).distinct(),
        site_week_key,
        "semi",
    )
    in_shift = (checked_at >= col("start_ts")) & (checked_at < col("end_ts"))
    checked_rooms_df = (
        checks_df.join(picks_df, _ROOM_WEEK_KEY, "left")
        .groupBy(*_ROOM_WEEK_KEY)
        .agg(count("*").alias("checks"), bool_or(in_shift).alias("in_shift"))
    )
    outcome = (
        when(isnull("shift_seq"), "unplanned")
        .when(col("checks") == 0, "missed")
        .when(col("in_shift"), "done_in_shift")
        .otherwise("done_that_week")
    )
    return (
        picks_df.join(checked_rooms_df, _ROOM_WEEK_KEY, "full")
        .fillna({"checks": 0})
        .select(*_ROOM_WEEK_KEY, "shift_seq", "checks", outcome.alias("outcome"))
    )


def check_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checks logged for an unlisted room, for a room already checked that week, or during a class."""
    data = Dataset(spark, data_dir)
    checks_df = materialize(_load_checks_with_week(data))
    sort_key = struct("checked_at", "check_id")
    first_checks_df = checks_df.groupBy(*_ROOM_WEEK_KEY).agg(
        F.min(sort_key).alias("first_of_week")
    )
    listed_rooms_df = data.rooms.groupBy(*ROOM_KEY).agg(lit(True).alias("is_listed"))
    partitions = data.booking_partitions
    checked_dates_df = checks_df.select(
        *ROOM_KEY, col("checked_at").cast("date").alias("start_date")
    ).distinct()
    # collect_list is bounded: a room has at most 720 disjoint blocks per date, and only dates with a check are joined.
    blocks_df = (
        merge_overlapping_bookings(filter_valid_bookings(data.bookings), partitions)
        .join(checked_dates_df.repartition(partitions, *ROOM_DATE_KEY), ROOM_DATE_KEY)
        .groupBy(*ROOM_DATE_KEY)
        .agg(collect_list(struct("start_second", "end_second")).alias("blocks"))
    )

    checked_at = col("checked_at")
    second = col("second")
    checks_df = checks_df.withColumns(
        {"start_date": checked_at.cast("date"), "second": second_of_day(checked_at)}
    )
    for lookup_df, join_key in (
        (first_checks_df, _ROOM_WEEK_KEY),
        (listed_rooms_df, ROOM_KEY),
        (blocks_df, ROOM_DATE_KEY),
    ):
        checks_df = lookup_join(checks_df, lookup_df, join_key, "left")
    during_class = exists(
        "blocks",
        lambda block: (block["start_second"] <= second)
        & (second < block["end_second"]),
    )
    return checks_df.select(
        "check_id",
        *ROOM_KEY,
        "checked_at",
        isnull("is_listed").alias("unlisted_room"),
        (sort_key > col("first_of_week")).alias("repeat_in_week"),
        coalesce(during_class, lit(False)).alias("during_class"),
    ).filter("unlisted_room OR repeat_in_week OR during_class")


def overdue_rooms(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_AT, cycle_days: int = 14
) -> DataFrame:
    """Return rooms not checked within ``cycle_days``, ranked per site by priority, then least recently checked."""
    data = Dataset(spark, data_dir)
    last_checked_at = col("last_checked_at")
    latest_checks_df = (
        data.checks.filter(col("checked_at") < timestamp_ntz_literal(now))
        .groupBy(*ROOM_KEY)
        .agg(F.max("checked_at").alias("last_checked_at"))
    )
    days_since = datediff(
        timestamp_ntz_literal(now).cast("date"), last_checked_at.cast("date")
    )
    overdue_df = (
        main_listings(data.rooms)
        .join(latest_checks_df, ROOM_KEY, "left")
        .filter(
            last_checked_at.isNull()
            | (
                last_checked_at
                < timestamp_ntz_literal(now - timedelta(days=cycle_days))
            )
        )
        .select(
            *ROOM_KEY,
            "zone",
            "priority",
            last_checked_at,
            days_since.alias("days_since"),
        )
    )
    order_by = ["priority", last_checked_at.asc_nulls_first(), "room"]
    ranked_df = with_row_number(
        overdue_df, ["site_id"], order_by, "backlog_rank", find_large_sites(data.rooms)
    )
    return ranked_df.withColumn("backlog_rank", col("backlog_rank").cast("int"))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each room's consecutive issue reports into episodes, from the first report to the next passing check.

    Checks with a null ``issue_found`` are ignored. An episode that is still open has a null ``cleared_at``.
    """
    check_log_df = clean_checks(Dataset(spark, data_dir).raw("room_checks"), "remark")
    issue_found = col("issue_found")
    conclusive_df = check_log_df.filter(issue_found.isNotNull()).withColumn(
        "remark", when(issue_found, col("remark"))
    )
    checks_df = materialize(
        deduplicate_checks(conclusive_df, "checked_at", "issue_found", "remark")
    )
    large_groups = find_large_groups(checks_df, ROOM_KEY)
    order_by = ["checked_at", "check_id"]
    pass_flag = (~issue_found).cast("int")
    # Gaps and islands: subtracting pass_flag groups a passing check with the preceding reports it clears.
    episodes_df = (
        with_running_total(
            checks_df, ROOM_KEY, order_by, pass_flag, "cleared", large_groups
        )
        .groupBy(*ROOM_KEY, (col("cleared") - pass_flag).alias("run"))
        .agg(
            F.min("checked_at").alias("opened_at"),
            min_by("remark", struct(*order_by)).alias("first_remark"),
            count_if(issue_found).alias("reports"),
            F.max(when(~issue_found, col("checked_at"))).alias("cleared_at"),
        )
        .filter(col("reports") > 0)
    )
    hours_to_clear = (_seconds_between("opened_at", "cleared_at") / HOUR_SECONDS).alias(
        "hours_to_clear"
    )
    return with_row_number(
        episodes_df, ROOM_KEY, ["run"], "episode_no", large_groups
    ).select(
        *ROOM_KEY,
        col("episode_no").cast("int"),
        "opened_at",
        "first_remark",
        "reports",
        "cleared_at",
        hours_to_clear,
    )


def fault_class_impact(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_AT
) -> DataFrame:
    """Count the class sessions that started in each listed room during each of its ``fault_episodes``.

    Open episodes are counted up to ``now`` and ranked for repair within each site by the room's next class.
    A room's episodes never overlap, so a running count of episode boundaries assigns each session to its
    episode without a range join.
    """
    data = Dataset(spark, data_dir)
    episode_key = [*ROOM_KEY, "episode_no"]
    episode_end = greatest(
        "opened_at", coalesce("cleared_at", timestamp_ntz_literal(now))
    ).alias("until")
    episodes_df = fault_episodes(spark, data_dir).select(
        *episode_key, "opened_at", "cleared_at", episode_end
    )
    episodes_df = materialize(filter_listed_rooms(episodes_df, data.rooms))
    session_start = add_seconds(
        date_add("start_date", col("week") * 7), col("start_second")
    )
    session_starts_df = materialize(
        filter_listed_rooms(
            count_weekly_sessions(
                ensure_min_partitions(data.raw("class_bookings")),
                data.booking_partitions,
            ),
            episodes_df,
        )
        .withColumn("week", explode(sequence(lit(0), col("sessions") - 1)))
        .groupBy(*ROOM_KEY, session_start.alias("moment"))
        .agg(count("*").alias("sessions"), F.sum(minutes_between()).alias("minutes"))
    )

    boundaries_df = episodes_df.select(
        *episode_key, posexplode(array("opened_at", "until")).alias("bound", "moment")
    )
    timeline_df = boundaries_df.unionByName(session_starts_df, allowMissingColumns=True)
    order_by = asc_nulls_last("moment", "episode_no", "bound")
    is_boundary = isnotnull("bound")
    impact_df = (
        with_running_total(
            timeline_df,
            ROOM_KEY,
            order_by,
            is_boundary.cast("int"),
            "passed",
            find_large_groups(timeline_df, ROOM_KEY),
        )
        .filter(~is_boundary & (col("passed") % 2 == 1))
        .groupBy(*ROOM_KEY, ceil(col("passed") / 2).alias("episode_no"))
        .agg(
            F.sum("sessions").alias("sessions_hit"),
            F.sum("minutes").alias("minutes_hit"),
        )
    )
    open_episodes_df = (
        episodes_df.filter(isnull("cleared_at"))
        .join(session_starts_df, ROOM_KEY, "left")
        .groupBy(*episode_key, "opened_at")
        .agg(
            F.min(when(col("moment") >= col("until"), col("moment"))).alias(
                "next_class_at"
            )
        )
    )
    repair_order = asc_nulls_last("next_class_at", "opened_at", "room")
    ranked_df = with_row_number(
        open_episodes_df,
        ["site_id"],
        repair_order,
        "repair_rank",
        find_large_sites(episodes_df),
    )
    repair_ranks_df = ranked_df.select(
        *episode_key, "next_class_at", col("repair_rank").cast("int")
    )
    return (
        episodes_df.drop("until")
        .join(impact_df, episode_key, "left")
        .fillna(0)
        .join(repair_ranks_df, episode_key, "left")
    )


def shift_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the checks each worker logged per shift, to identify missed shifts and late starts.

    If a worker's shifts overlap, a check is attributed to the one with the lowest ``shift_seq``.
    """
    data = Dataset(spark, data_dir)
    worker_key = ["site_id", "person"]
    start_ts = col("start_ts")
    end_ts = col("end_ts")
    checked_at = col("checked_at")
    shifts_df = materialize(filter_usable_shifts(data.shifts).dropna(subset="person"))
    shift_intervals_df = (
        shifts_df.groupBy(*worker_key, "start_ts", "end_ts")
        .agg(F.min("shift_seq").alias("shift_seq"))
        .withColumn(
            "day_slot",
            explode(day_buckets(epoch_seconds(start_ts), epoch_seconds(end_ts))),
        )
    )
    checks_df = deduplicate_checks(data.checks, "person", "checked_at")
    checks_df = materialize(
        checks_df.withColumn("day_slot", day_slot(epoch_seconds(checked_at)))
    )
    matched_df = (
        tiled_join(checks_df, shift_intervals_df, [*worker_key, "day_slot"])
        .filter((start_ts <= checked_at) & (checked_at < end_ts))
        .groupBy(*ROOM_KEY, "check_id", "checked_at")
        .agg(F.min("shift_seq").alias("shift_seq"))
    )
    shift_stats_df = (
        matched_df.groupBy(*SHIFT_KEY, "room")
        .agg(count("*").alias("checks"), F.min(checked_at).alias("first"))
        .join(main_listings(data.rooms), ROOM_KEY, "left")
        .groupBy(*SHIFT_KEY)
        .agg(
            F.sum("checks").alias("checks"),
            count("*").alias("rooms"),
            count_distinct("zone").alias("zones"),
            F.min("first").alias("first"),
        )
    )
    minutes_to_first_check = (_seconds_between("start_ts", "first") / 60).alias(
        "minutes_to_first_check"
    )
    attendance_df = shifts_df.join(shift_stats_df, SHIFT_KEY, "left").fillna(0)
    return attendance_df.select(
        *SHIFT_KEY, "person", "checks", "rooms", "zones", minutes_to_first_check
    )


def _seconds_between(start: str, end: str) -> Column:
    return (col(end) - col(start)).cast("decimal(20, 6)").cast("double")


def _load_checks_with_week(data: Dataset) -> DataFrame:
    checks_df = deduplicate_checks(data.checks, "checked_at")
    return checks_df.withColumn("week_start", week_start(col("checked_at")))
