"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return the same columns. ``run`` writes
each result to Parquet and reads it back, so losing an executor never triggers recomputation of an earlier stage.

Every stage returns an empty result for empty input. Extra columns pass through, whatever their names, until packing
drops them. Texts of any length are processed whole, using tens of bytes of memory per byte of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roomsweep.llm.jobs import TRAINING_MIX, default_tokenizer_path, read_corpus_table
from roomsweep.llm.mixing import mix_sources
from roomsweep.llm.packing import PackingConfig, pack_documents
from roomsweep.llm.quality import drop_low_quality, fit_bands
from roomsweep.llm.repeats import remove_repeats
from roomsweep.llm.simhash import drop_near_duplicates
from roomsweep.sources.tables import overwrite_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible for this corpus. Null texts are too short."""
    return drop_low_quality(docs, fit_bands(docs))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence.

    No rows are dropped, and null texts stay null. ``n_chars`` is overwritten with the length of the remaining text.
    """
    return remove_repeats(docs, 100).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, preserving ids. Null counts as its own source."""
    return mix_sources(docs, TRAINING_MIX)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the chunks into sequences of 2048 tokens. Null text is treated as empty.

    All copies created by upsampling are packed, but copies of one document never share a sequence.
    """
    return pack_documents(
        docs, default_tokenizer_path(), PackingConfig(copies_apart=True)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("suffix_dedup", suffix_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result.

    Each stage overwrites the table named after it in ``output_dir``, or writes to the shared working directory.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = overwrite_table(stage(spark, df, sf_dir), output_dir, name)
    return df
