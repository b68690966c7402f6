"""Token alignment and id co-occurrence counts for two tokenizers, used to transfer a model between vocabularies.

A *group* ends at each token boundary shared by both sides. A *link* is an A token and a B token whose bytes overlap.
The *count* of an id pair is the number of documents in which it is linked. It is computed by external merge sort:

1. ``aligner`` tokenises and aligns each text once.
2. ``runs`` sorts a bounded buffer of pair-document records and spills it, radix-partitioned by A id, as zstd runs.
3. ``counting`` heap-merges the runs of a partition. All pairs of an A id are emitted together, so its maximum
   count is available immediately, and each block's contributions are streamed back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, make_valid_utf8, struct, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomsweep.llm.alignment.aligner import ALIGNMENT_SCHEMA, Aligner
from roomsweep.llm.alignment.counting import (
    SpillCounting,
    compute_document_totals,
    compute_pair_totals,
)
from roomsweep.llm.alignment.runs import encode_link_keys, spill_sorted_runs
from roomsweep.llm.words import rebatch_by_text_size
from roomsweep.session import broadcast_value
from roomsweep.sources.tables import overwrite_table

__all__ = ["Aligner", "SpillCounting", "align_tokens", "link_statistics", "pair_counts"]

_SLICE_BYTES = 1 << 20
_SPILL_SCHEMA = f"node bigint, row int, doc_id bigint, {ALIGNMENT_SCHEMA}, part int, blocks array<binary>, postings array<binary>"


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Return ``doc_id``, ``a_ids``, ``b_ids``, ``groups``, ``n_groups`` and ``n_links`` for each row, in one scan.

    ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that does not round-trip
    through both tokenizers, has no tokens. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows are each aligned,
    null ids are passed through, other columns are ignored, and empty input gives empty output. Long texts are split
    at word boundaries into sections of a few megabytes, which does not affect the result. Apart from the text and
    its result, only one section is processed at a time.
    """
    aligner_bc = broadcast_value(docs.sparkSession, aligner)

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            columns = aligner_bc.value.columns(aligner_bc.value.align(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return _select_texts(docs).mapInArrow(
        align_batches, f"doc_id bigint, {ALIGNMENT_SCHEMA}"
    )


def link_statistics(
    docs: DataFrame,
    aligner: Aligner,
    output_cols: Mapping[str, Column] | None = None,
    counting: SpillCounting = SpillCounting(),
) -> DataFrame:
    """Return the output of ``align_tokens``, or ``output_cols`` derived from it, with two link aggregates per row.

    ``count_sum`` is the sum of the links' counts. ``n_best`` is the number of links whose count is the corpus-wide
    maximum for their A id, including ties. Both are 0 for a text without tokens. Every row counts as a document,
    including duplicates. The output columns are written to the shared working directory along with the runs.
    """
    spilled = _align_and_spill(docs, aligner, counting)
    output_cols = output_cols or {
        name: col(name)
        for name in ("doc_id", *StructType.fromDDL(ALIGNMENT_SCHEMA).names)
    }
    output_struct = when(
        isnull("part"),
        struct(*(column.alias(name) for name, column in output_cols.items())),
    )
    stored = spilled.select(
        "node", "row", output_struct.alias("kept"), "part", "blocks", "postings"
    )
    stored = overwrite_table(stored, None, "runs")

    runs = stored.where(col("part").isNotNull()).drop("row", "kept")
    totals = compute_document_totals(
        runs, runs.select("node").distinct().count(), counting
    )
    docs_with_totals = stored.where(isnull("part")).join(
        totals, ["node", "row"], "left"
    )
    return docs_with_totals.select(
        "kept.*", *(zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
    )


def pair_counts(
    docs: DataFrame, aligner: Aligner, counting: SpillCounting = SpillCounting()
) -> DataFrame:
    """Return the vocabulary mapping: each linked ``a_id`` and ``b_id`` with its number of ``documents``.

    A pair is ``best`` if it has the maximum count for its A id, including ties. Texts are handled as in
    ``align_tokens``, duplicate rows are counted separately, and a corpus without tokens gives an empty result.
    """
    runs = (
        _align_and_spill(docs, aligner, counting)
        .where(col("part").isNotNull())
        .select("node", "part", "blocks")
    )
    runs = overwrite_table(runs, None, "runs")
    return compute_pair_totals(runs, runs.select("node").distinct().count(), counting)


def _align_and_spill(
    docs: DataFrame, aligner: Aligner, counting: SpillCounting
) -> DataFrame:
    aligner_bc = broadcast_value(docs.sparkSession, aligner)
    schema = StructType.fromDDL(_SPILL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    return _select_texts(docs).mapInArrow(
        lambda batches: _spill_partition(
            batches, aligner_bc.value, counting, arrow_schema
        ),
        schema,
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )


def _spill_partition(
    batches: Iterable[pa.RecordBatch],
    aligner: Aligner,
    counting: SpillCounting,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and one row per run, each with its spill id in ``node``."""
    spill_id, buffer, num_rows, num_links = (
        TaskContext.get().partitionId() << 32,
        [],
        0,
        0,
    )

    def build_batch(size: int, **columns: object) -> pa.RecordBatch:
        columns["node"] = np.full(size, spill_id)
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(size, field.type)) for field in schema],
            schema,
        )

    def flush_buffer() -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        runs = list(
            spill_sorted_runs(keys, counting.radix_bits, counting.block_records)
        )
        return build_batch(
            len(runs), **dict(zip(("part", "blocks", "postings"), zip(*runs)))
        )

    chunks = rebatch_by_text_size(batches, _SLICE_BYTES)
    buffer_limit = counting.buffer_links
    for batch in (
        chunk[start : start + buffer_limit]
        for chunk in chunks
        for start in range(0, len(chunk), buffer_limit)
    ):
        sections = aligner.align(batch["text"])
        row_ids = np.arange(num_rows, num_rows + len(batch), dtype=np.int32)
        yield build_batch(
            len(batch), row=row_ids, doc_id=batch["doc_id"], **aligner.columns(sections)
        )
        while sections:
            buffer.append(
                encode_link_keys(sections.pop(), counting.radix_bits) + num_rows
            )
            num_links += len(buffer[-1])
        num_rows += len(batch)
        if max(num_rows, num_links) >= buffer_limit:
            yield flush_buffer()
            spill_id, num_rows, num_links = spill_id + 1, 0, 0
    if buffer:
        yield flush_buffer()
