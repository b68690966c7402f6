"""Fuzzy name matching within edit distance 1, using symmetric deletion to avoid pairwise comparison.

Two normalized names are at most one edit apart if and only if they are equal, become equal after
deleting the character at the same position in both, or one equals the other with one character
deleted. Indexing each name by itself and its deletion variants lets an equi-join find every match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from roomsweep.functions.text import fold_name
from roomsweep.operators.listings import ROOM_KEY

# Longer variants are keyed by their SHA-256 hash, so shuffle size grows linearly with name length.
_MAX_PLAIN_VARIANT_LENGTH = 63


def find_closest_names(unknown_rooms: DataFrame, known_rooms: DataFrame) -> DataFrame:
    """Return the closest match for each unknown room that is within one edit of a known room at its site.

    Both inputs must be deduplicated. ``edit_distance`` is 0 or 1, measured between normalized names.
    ``candidates`` counts the known names at that distance, and ``suggested_room`` is the first by name.
    """
    variant_index = (
        _generate_deletion_variants(known_rooms)
        .groupBy(
            "site_id",
            "form",
            col("cut").alias("known_cut"),
            col("is_plain").alias("known_plain"),
        )
        .agg(count("*").alias("names"), F.min("room").alias("suggested_room"))
    )
    pos, known_pos = col("cut"), col("known_cut")
    is_match = (
        (pos == known_pos)
        | ((known_pos == 0) & col("is_plain"))
        | ((pos == 0) & col("known_plain"))
    )
    edit_distance = (pos + known_pos > 0).cast("int").alias("edit_distance")
    best_match = F.min(struct("edit_distance", "suggested_room", "candidates")).alias(
        "closest"
    )
    return (
        _generate_deletion_variants(unknown_rooms)
        .join(variant_index, ["site_id", "form"])
        .filter(is_match)
        .groupBy(*ROOM_KEY, edit_distance)
        .agg(
            F.min("suggested_room").alias("suggested_room"),
            F.sum("names").alias("candidates"),
        )
        .groupBy(*ROOM_KEY)
        .agg(best_match)
        .select(
            *ROOM_KEY,
            "closest.suggested_room",
            "closest.edit_distance",
            "closest.candidates",
        )
    )


def _generate_deletion_variants(rooms: DataFrame) -> DataFrame:
    """Explode each normalized name into itself (``cut`` 0) and one variant per deleted position ``cut``.

    Deleting any character in a run of repeated characters gives the same variant. Only the first is
    flagged ``is_plain``, so a name is counted once when it matches a shorter name.
    """
    normalized, pos = col("folded"), col("cut")
    variant = concat(left(normalized, pos - 1), substr(normalized, pos + 1))
    needs_hash = length(normalized) - least(pos, lit(1)) > _MAX_PLAIN_VARIANT_LENGTH
    is_run_start = (pos <= 1) | (
        normalized.substr(pos, lit(1)) != normalized.substr(pos - 1, lit(1))
    )
    return (
        rooms.withColumn("folded", fold_name(col("room")))
        .withColumn("cut", explode(sequence(lit(0), length(normalized))))
        .select(
            *ROOM_KEY,
            pos,
            when(needs_hash, sha2(variant, 256)).otherwise(variant).alias("form"),
            is_run_start.alias("is_plain"),
        )
    )
