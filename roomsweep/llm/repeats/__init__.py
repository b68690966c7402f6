"""Exact substring deduplication using suffix ranks from distributed prefix doubling.

A byte is removed if it lies in a *window* of ``min_length`` bytes that also occurs earlier in the corpus
(Lee et al., 2022). Two suffixes start with the same window if and only if they still share a rank once prefix
doubling (Manber and Myers, 1993) reaches that length, so doubling stops there.

1. ``candidates`` prunes text whose windows are provably unique, and indexes the remaining positions.
2. ``seeds`` computes initial ranks for those positions from their leading bytes.
3. ``doubling`` sorts rank pairs at increasing offsets, reranks, and drops suffixes that have become unique.
4. ``spans`` converts all but the first suffix of each rank into byte ranges, and removes those ranges.

Hashes are only used for candidate selection and partitioning. All ranks are computed from the actual bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

from roomsweep.llm.frames import split_by_keys, unique_column_name, with_lookup
from roomsweep.llm.repeats.candidates import (
    find_candidate_segments,
    extract_segment_texts,
)
from roomsweep.llm.repeats.doubling import run_prefix_doubling
from roomsweep.llm.repeats.runs import MAX_LENGTH, compute_num_batches
from roomsweep.llm.repeats.seeds import SEED_BYTES, compute_seed_ranks
from roomsweep.llm.repeats.spans import kept_bytes, kept_text, find_duplicate_spans

__all__ = ["find_repeats", "kept_bytes", "kept_text", "remove_repeats"]

_MAX_DOC_ID = 2**63 - 1


def find_repeats(
    docs: DataFrame, min_length: int = 100, output_col: str = "spans"
) -> DataFrame:
    """Add each text's maximal duplicate UTF-8 byte ranges as a sorted ``array<struct<start, length>>`` column.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. They may overlap, but
    never cross document boundaries. Null, empty and short texts have no spans. Rows with the same ID and text
    are treated as one document and get the same spans; different texts with the same ID are ordered by hash.
    Empty input returns an empty DataFrame.

    ``docs`` is scanned several times, and only texts containing duplicates are shuffled. Long texts are ranked
    in segments, so memory use is limited to a few copies of the text.
    """
    if not 1 <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must be from 1 to {MAX_LENGTH}")
    join_keys = _document_keys()
    texts = docs.select(*(key.alias(name) for name, key in join_keys.items()), "text")
    segments = find_candidate_segments(texts, min_length)
    num_batches = compute_num_batches(segments)
    seed_bytes = min(SEED_BYTES, min_length)
    ranks = compute_seed_ranks(
        extract_segment_texts(texts, segments), seed_bytes, num_batches
    )
    ranks = run_prefix_doubling(ranks, seed_bytes, min_length, num_batches)
    spans = find_duplicate_spans(ranks, segments, min_length, num_batches)
    unmatched_docs, matched_docs = split_by_keys(
        docs, join_keys["doc"], spans.select("doc")
    )
    with_spans = with_lookup(
        matched_docs,
        spans,
        join_keys,
        lambda match: {output_col: coalesce(match["spans"], array())},
    )
    return with_spans.union(unmatched_docs.withColumn(output_col, array()))


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Return all rows with the spans found by ``find_repeats`` removed from ``text``. Null text stays null."""
    spans_col = unique_column_name(docs, "spans")
    return (
        find_repeats(docs, min_length, spans_col)
        .withColumn("text", kept_text(col("text"), col(spans_col)))
        .drop(spans_col)
    )


def _document_keys() -> dict[str, Column]:
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)),
        "digest": xxhash64("text"),
    }
