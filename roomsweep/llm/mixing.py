"""Mix sources to target weights with capped water-filling, using only DataFrame functions.

Each source is allocated a share of the word budget proportional to its weight, capped at ``max_epochs``
times its own size. The excess from capped sources is redistributed to the others. A source's documents are
then repeated once per full epoch, and a seeded sample covers the remaining fractional epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from roomsweep.llm.frames import unique_column_name, with_lookup
from roomsweep.operators.skew import (
    asc_nulls_last,
    broadcast_if_small,
    find_large_groups,
    with_row_number,
)
from roomsweep.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 62

WeightFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    ``weigh`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. The word budget is
    ``budget_share`` times the corpus word count, subject to the per-source caps.
    """

    weigh: WeightFn
    budget_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Return a function that looks up weights by source name. Unlisted and null sources get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(
                lit(value)
                for name, weight in weights.items()
                for value in (name, float(weight))
            )
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), lit(default))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns ``weights`` round-robin to sources ordered by name, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("corpus", lit(0))
        ranked = with_row_number(
            sources,
            ["corpus"],
            asc_nulls_last("source"),
            "rank",
            find_large_groups(sources, ["corpus"]),
        )
        weight = lit([float(weight) for weight in weights])[
            (col("rank") - 1) % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("corpus", "rank")

    return add_weights


def count_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row of ``docs`` appears in the mix.

    Returns ``doc_id``, ``size`` (in words), ``source_size``, the source's ``target``, ``taken`` (sampled words),
    ``source`` and ``copies``. A source's sampled word count is within half a document of its target.

    Null text has size 0, and a null source is treated as a separate source. Sources with no words or no
    positive weight get zero copies. Sampling depends only on the seed and ``doc_id``, so it is deterministic,
    and rows of a source with duplicate or null IDs are sampled together as one document. Empty input returns an
    empty DataFrame. Long texts are only word-counted, which needs memory for a few copies of the text.
    """
    doc_sizes = materialize(_sizes(docs))

    def output_columns(source: Column) -> dict[str, Column]:
        return {
            "source_size": source["source_size"],
            "target": source["target"],
            "copies": _copies(source, config.seed),
        }

    with_copies = with_lookup(
        doc_sizes,
        _build_sampling_plan(doc_sizes, config),
        {"source": col("source")},
        output_columns,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, the number of times given by ``count_copies``."""
    plan = _build_sampling_plan(materialize(_sizes(docs)), config)
    copies_col = unique_column_name(docs, "copies")
    with_copies = with_lookup(
        docs,
        plan,
        {"source": col("source")},
        lambda source: {copies_col: _copies(source, config.seed)},
    )
    return with_copies.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col).cast("int")))
    ).drop(copies_col)


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count to a DataFrame of ``source_size`` and ``weight``.

    The water level is the number of words allocated per unit of weight. Each iteration scans ``sources`` once,
    caps the sources that exceed their limit at the current level, and raises the level until the uncapped
    sources absorb the remaining budget.
    """
    cap = col("source_size") * float(max_epochs)
    weight = greatest("weight", lit(0.0))
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level > cap)
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(
            level,
            (budget_share * total_words - (capped_words or 0.0)) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _sizes(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
    return docs.select("doc_id", "source", word_count.cast("bigint").alias("size"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _HASH_BITS)


def _copies(source: Column, seed: int) -> Column:
    return source["epochs"] + when(
        _sampling_hash(seed) < source["cutoff"], 1
    ).otherwise(0)


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's full ``epochs`` and the hash ``cutoff`` below which a document gets an extra copy."""
    totals = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("docs")
        )
    )
    num_sources = totals.count()
    targets = allocate_budget(
        materialize(config.weigh(totals)), config.budget_share, config.max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = targets.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    cutoffs = _compute_cutoffs(
        doc_sizes.withColumn("draw", _sampling_hash(config.seed)), sources, num_sources
    )
    plan = with_lookup(
        sources,
        cutoffs,
        {"source": col("source")},
        lambda match: {"cutoff": match["cutoff"]},
    )
    return broadcast_if_small(materialize(plan), num_sources)


def _compute_cutoffs(
    hashed_docs: DataFrame, sources: DataFrame, num_sources: int
) -> DataFrame:
    """Find the sampling hash (``draw``) at which each source's cumulative word count reaches its ``rest``.

    To avoid sorting a whole source in one task, word counts are aggregated into about sqrt(n) equal-width hash
    buckets. Only the documents in the bucket where the running total crosses ``rest`` are sorted.
    """

    def bucket_columns(source: Column) -> dict[str, Column]:
        width = ceil(math.pow(2, _HASH_BITS) / ceil(sqrt(source["docs"])))
        return {
            "range_end": col("draw") - col("draw") % width + width,
            "rest": source["rest"],
        }

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("words")

    remainder = col("rest")
    word_count = F.sum("size").alias("words")
    bucketed = with_lookup(
        hashed_docs,
        broadcast_if_small(sources, num_sources),
        {"source": col("source")},
        bucket_columns,
    )
    cutoff_buckets = (
        bucketed.groupBy("source", "range_end", "rest")
        .agg(word_count)
        .withColumn("rest", remainder - sum_preceding_words("range_end"))
        .filter((remainder > 0) & (remainder <= col("words")))
    )
    join_keys = {"source": col("source"), "range_end": col("range_end")}
    return (
        with_lookup(
            bucketed,
            broadcast_if_small(cutoff_buckets, num_sources),
            join_keys,
            lambda match: {"rest": match["rest"]},
        )
        .filter(remainder.isNotNull())
        .groupBy("source", "range_end", "rest", "draw")
        .agg(word_count)
        .withColumn(
            "beyond", sum_preceding_words("draw") + col("words") / 2 > remainder
        )
        .groupBy("source")
        .agg(
            F.min(when(col("beyond"), col("draw")).otherwise(col("range_end"))).alias(
                "cutoff"
            )
        )
    )
