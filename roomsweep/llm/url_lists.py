"""Filter captured URLs against a time-versioned blocklist and allowlist.

The list is a changelog of entries with ``pattern``, ``action`` and ``effective_at``. A pattern is a host, which
also matches its subdomains, with an optional path, which also matches its subpaths. The action is ``block``,
``allow`` or ``remove``, and applies until the pattern's next entry. Each capture is matched to the most specific
pattern in effect at fetch time, so reruns give the same results after later edits to the list.

The as-of join is implemented as an equi-join on time buckets. Each interval is assigned to one or two buckets
whose size is the smallest power of 16 greater than its length, and a capture probes one bucket for each size the
pattern uses. A pattern's intervals are disjoint, so a probe matches at most 17, however often it was edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    lead,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    rtrim,
    sequence,
    shiftright,
    struct,
    substring_index,
    transform,
    trim,
    unix_seconds,
)
from pyspark.sql.types import TimestampType

from roomsweep.functions.times import epoch_seconds
from roomsweep.llm.frames import checkpoint_and_free_shuffle, with_lookup
from roomsweep.operators.skew import lookup_join

# In ascending order of precedence, used to break ties between entries with the same pattern and second.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and credentials, then the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_MAX_EPOCH_SECONDS = 1 << 48


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``host``, ``path``, ``action`` and the half-open interval [``valid_from``, ``valid_to``) in epoch seconds.

    ``valid_to`` is null for entries still in effect. Entries without a host, a timestamp or a known action are
    ignored, and repeated entries are deduplicated.
    """
    action_code = array_position(lit(list(ACTIONS)), lower(trim("action")))
    valid_from = _to_epoch_seconds(entries, "effective_at")
    changes = (
        entries.select(
            *_parse_host_and_path("pattern"),
            valid_from.alias("valid_from"),
            action_code.alias("code"),
        )
        .filter((col("host") != "") & col("valid_from").isNotNull() & (col("code") > 0))
        .groupBy("host", "path", "valid_from")
        .agg(F.max("code").alias("code"))
        .withColumn("period", shiftright("valid_from", 16))
    )
    # Find the next change within each 18-hour period, then across periods, so that both window partitions are
    # bounded by the time range rather than by the number of entries per pattern.
    period_keys = ["host", "path", "period"]
    next_periods = (
        changes.groupBy(*period_keys)
        .agg(F.min("valid_from").alias("first"))
        .select(
            *period_keys,
            lead("first")
            .over(Window.partitionBy("host", "path").orderBy("period"))
            .alias("later"),
        )
    )
    return (
        changes.withColumn(
            "next",
            lead("valid_from").over(
                Window.partitionBy(*period_keys).orderBy("valid_from")
            ),
        )
        .join(next_periods, period_keys)
        .withColumn("action", element_at(lit(list(ACTIONS)), col("code").cast("int")))
        .filter(col("action") != "remove")
        .select(
            "host",
            "path",
            "action",
            "valid_from",
            coalesce("next", "later").alias("valid_to"),
        )
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching ``rule`` and ``action`` (null if none) to rows with ``url`` and ``fetched_at``.

    The longest host takes precedence, then the longest path. Hosts are compared in lowercase, paths exactly, and
    timestamps to the second. A capture without a timestamp is evaluated against the final state of the list. One
    without a parseable host matches nothing and is not blocked. Every input row is returned exactly once, including
    duplicates, and an empty list blocks nothing.
    """
    bucketed_rules = checkpoint_and_free_shuffle(
        _explode_time_buckets(build_validity_intervals(entries))
    )
    max_host_depth, max_path_depth = bucketed_rules.agg(
        F.max(_count_segments("host", ".")), F.max(_count_segments("path", "/"))
    ).first()
    host, path = _parse_host_and_path("url")
    # Segments beyond the deepest pattern cannot affect a match, so truncate to bound the fan-out of very deep URLs.
    join_keys = {
        "host": substring_index(host, ".", -(max_host_depth or 1)),
        "path": substring_index(path, "/", max_path_depth or 1),
        "time": coalesce(
            _to_epoch_seconds(captures, "fetched_at"), lit(_MAX_EPOCH_SECONDS - 1)
        ),
    }
    visits = captures.select(
        *(column.alias(name) for name, column in join_keys.items())
    ).distinct()

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "blocked": match["action"].eqNullSafe("block"),
            "rule": match["rule"],
            "action": match["action"],
        }

    return with_lookup(
        captures, _match_rules(visits, bucketed_rules), join_keys, build_output_columns
    )


def _match_rules(visits: DataFrame, bucketed_rules: DataFrame) -> DataFrame:
    """Return the most specific ``rule`` and its ``action`` for each visit (``host``, ``path``, ``time``) with a match."""

    def explode_ancestors(col_name: str, separator: str, direction: int) -> Column:
        def truncate(depth: Column) -> Column:
            return call_function(
                "substring_index", col(col_name), lit(separator), depth * direction
            )

        return explode(
            transform(sequence(lit(1), _count_segments(col_name, separator)), truncate)
        )

    bucket_sizes = bucketed_rules.groupBy("host", "path").agg(
        collect_set("bits").alias("sizes")
    )
    probes = (
        visits.withColumn("visit", struct("host", "path", "time"))
        .withColumn("host", explode_ancestors("host", ".", -1))
        .withColumn("path", explode_ancestors("path", "/", 1))
    )
    time = col("time")
    specificity = struct(
        length("host"), length("path"), concat("host", "path").alias("rule"), "action"
    )
    return (
        lookup_join(probes, bucket_sizes, ["host", "path"])
        .withColumn("bits", explode("sizes"))
        .withColumn("cell", _time_bucket(time))
        .join(bucketed_rules, ["host", "path", "bits", "cell"])
        .filter((col("valid_from") <= time) & (time < col("valid_to")))
        .groupBy("visit")
        .agg(F.max(specificity).alias("best"))
        .select("visit.*", "best.rule", "best.action")
    )


def _explode_time_buckets(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per overlapping time bucket (``cell``) of 2 ** ``bits`` seconds."""
    start = col("valid_from")
    end = col("valid_to")
    return (
        intervals.withColumn("valid_to", coalesce(end, lit(_MAX_EPOCH_SECONDS)))
        .withColumn("bits", 4 * length(F.hex(end - start)))
        .withColumn(
            "cell", explode(sequence(_time_bucket(start), _time_bucket(end - 1)))
        )
    )


def _time_bucket(seconds: Column) -> Column:
    return call_function("shiftright", seconds, col("bits"))


def _parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the lowercased host and the path from a URL column, without trailing separators."""
    host, path = (regexp_extract(url_col, _URL_PATTERN, group) for group in (1, 2))
    return lower(btrim(host, lit("."))).alias("host"), rtrim(path, lit("/")).alias(
        "path"
    )


def _count_segments(col_name: str, separator: str) -> Column:
    return regexp_count(col_name, lit(f"[{separator}]")) + 1


def _to_epoch_seconds(df: DataFrame, col_name: str) -> Column:
    """Convert a column to epoch seconds. Dates and naive timestamps are read as UTC, regardless of session time zone."""
    is_tz_aware = isinstance(df.select(col_name).schema[0].dataType, TimestampType)
    return (
        unix_seconds(col_name)
        if is_tz_aware
        else epoch_seconds(col(col_name).cast("timestamp_ntz"))
    )
