"""Persistent ledger of the rooms checked in each week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from roomsweep.config import RESUME_AT
from roomsweep.functions.times import timestamp_ntz_literal, week_start
from roomsweep.operators.cleaning import clean_checks, deduplicate_checks
from roomsweep.sources.keyed_table import KeyedTable
from roomsweep.sources.tables import read_table, resolve_table_path
from roomsweep.workspace import materialize

LEDGER_KEY = ["site_id", "room", "week_start"]


class CheckLedger:
    """A table with one row per site, room and week, holding the check count and the earliest check.

    A second table stores the deduplicated checks. The weeks affected by a batch are recomputed from
    it, so loading is idempotent: replaying a check or an entire batch has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._weeks = KeyedTable(spark, f"{path}/weeks", LEDGER_KEY)
        self._checks = KeyedTable(
            spark, f"{path}/checks", ["site_id", "check_id", "week_start"]
        )

    def extend(self, raw_checks: DataFrame) -> None:
        """Load a batch of raw log records. An interrupted batch must be resubmitted."""
        checks = deduplicate_checks(clean_checks(raw_checks), "checked_at", "person")
        checks = materialize(
            checks.withColumn("week_start", week_start(col("checked_at")))
        )
        self._checks.upsert(checks)

        first_check = F.min(struct("checked_at", "check_id", "person"))
        weekly_summary = (
            self._checks.read_matching(checks.select(*LEDGER_KEY), since="week_start")
            .groupBy(*LEDGER_KEY)
            .agg(
                count("*").alias("checks"),
                first_check["checked_at"].alias("first_checked_at"),
                first_check["person"].alias("first_person"),
            )
        )
        self._weeks.upsert(weekly_summary)

    def read(self) -> DataFrame:
        """Return the ledger rows."""
        return self._weeks.read()


def extend_taken(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[datetime] = (RESUME_AT,),
) -> DataFrame:
    """Load the inspection log into the ledger in batches, splitting on ``received_at`` at each cut-off."""
    ledger = CheckLedger(spark, resolve_table_path(spark, output_dir, "ledger"))
    raw_checks = read_table(spark, data_dir, "room_checks")
    received_at = col("received_at")
    for start, end in pairwise([None, *sorted(cut_offs), None]):
        batch = (
            raw_checks.filter(received_at >= timestamp_ntz_literal(start))
            if start
            else raw_checks
        )
        batch = batch.filter(received_at < timestamp_ntz_literal(end)) if end else batch
        ledger.extend(batch)
    return ledger.read()
