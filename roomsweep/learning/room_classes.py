"""Shared helpers for the room models: features that group similar rooms, and means shrunk towards those groups.

Models are fitted with aggregations and applied with joins, so they need no iteration and stay
distributed. All sums use integers or decimals, which makes them independent of summation order:
the same input always gives bit-identical predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    log2,
    lower,
    regexp_extract,
    struct,
)

from roomsweep.functions.text import strip_text
from roomsweep.operators.listings import ROOM_KEY
from roomsweep.operators.skew import lookup_join
from roomsweep.workspace import materialize

# Number of observations at which a class has the same weight as its parent class.
_CLASS_PRIOR_WEIGHT = 10


def room_kind() -> Column:
    """Normalise ``room_type`` to its lowercased first word to merge spelling variants, or '' if it has none."""
    first_word = regexp_extract(
        lower(strip_text(col("room_type"))), r"^[\p{L}\p{N}]*", 0
    )
    return coalesce(first_word, lit(""))


def compute_booking_loads(bookings: DataFrame) -> DataFrame:
    """Return each booked room's ``load``: its log2 booking count minus the site mean, in buckets of 0.5."""
    log_count = to_decimal(log2(F.count("*")))
    room_log_counts = materialize(
        bookings.dropna(subset="room").groupBy(*ROOM_KEY).agg(log_count.alias("own"))
    )
    site_means = room_log_counts.groupBy("site_id").agg(avg("own").alias("typical"))
    load = floor(2 * (col("own") - col("typical")))
    return lookup_join(room_log_counts, site_means, ["site_id"]).select(
        *ROOM_KEY, load.alias("load")
    )


def to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums do not depend on row order."""
    return value.cast("decimal(24, 8)")


def smoothed_mean(
    total: Column, count: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the mean of ``count`` observations and ``prior_weight`` pseudo-observations equal to ``prior``."""
    return (total.cast("double") + prior_weight * prior) / (count + prior_weight)


def with_hierarchical_mean(
    df: DataFrame,
    features: Sequence[str],
    prior: float,
    own: Sequence[tuple[Column, Column]] = (),
) -> DataFrame:
    """Add ``expected``: the mean over successively narrower classes, each shrunk towards its parent.

    Each row holds its observations as ``count`` and ``total``. The levels are all rows, rows grouped by
    the first feature, rows grouped by the first two, and so on; null is a valid grouping value.
    ``own`` optionally gives a count and total per level to exclude from a row's estimate (leave-one-out).
    """
    leaf_stats = materialize(
        df.groupBy(*features).agg(
            F.sum("count").alias("count"), F.sum("total").alias("total")
        )
    )
    sums = struct(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("count", "total"))
    )
    levels = [tuple(map(lit, leaf_stats.agg(sums).first()[0]))]
    joined = df
    for depth in range(1, len(features) + 1):
        class_key, name = struct(*features[:depth]).alias("_class"), f"_sums_{depth}"
        class_stats = leaf_stats.groupBy(class_key).agg(sums.alias(name))
        joined = lookup_join(
            joined.withColumn("_class", class_key), class_stats, ["_class"]
        )
        levels.append((col(f"{name}.count"), col(f"{name}.total")))

    expected = lit(prior)
    for (count, total), (own_count, own_total) in zip(
        levels, own or [(0, 0)] * len(levels)
    ):
        expected = smoothed_mean(
            total - own_total, count - own_count, expected, _CLASS_PRIOR_WEIGHT
        )
    return joined.select(*df.columns, expected.alias("expected"))
