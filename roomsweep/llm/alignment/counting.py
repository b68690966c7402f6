"""Merge all spilled runs using a tree of Spark aggregations with bounded fan-in.

A frequent pair appears in every spill, so a single merge per partition would grow with the corpus. Instead, each task
merges about ``fan_in`` runs of a partition into one, level by level. The root has all counts for its A ids and computes
their maxima. The totals are then propagated back down, and each run receives only the totals for its own pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from roomsweep.llm.alignment.aligner import ID_BITS
from roomsweep.llm.alignment.runs import (
    CONTRIBUTION_DTYPE,
    POSTING_DTYPE,
    ROW_BITS,
    TOTAL_DTYPE,
    Block,
    BlockCodec,
    join_block_totals,
    compute_contributions,
    merge_counts,
    sum_by_row,
    with_maxima,
)
from roomsweep.llm.frames import checkpoint_and_free_shuffle
from roomsweep.operators.skew import cogroup_by_keys, repartition_by_keys

_RUN_SCHEMA = "node bigint, part int, blocks array<binary>"
_MERGE_KEY = ("part", "parent")

# Maps a block and its pair totals to the records returned to the block's run, which is a row of the table.
_ReplyFn = Callable[[pa.Table, Block, np.ndarray, BlockCodec], np.ndarray]


@dataclass(frozen=True)
class SpillCounting:
    """Tuning parameters for spilling and merging. They never affect results.

    A task spills after ``buffer_links`` links, into ``2 ** radix_bits`` runs whose blocks have about
    ``block_records`` records. Each merge combines about ``fan_in`` runs.
    """

    buffer_links: int = 4_000_000
    radix_bits: int = 6
    block_records: int = 65_536
    fan_in: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.buffer_links <= 1 << ROW_BITS - 1 and 0 < self.radix_bits < ID_BITS
        ):
            raise ValueError(
                f"buffer_links must be from 1 to {1 << ROW_BITS - 1}, radix_bits from 1 to {ID_BITS - 1}"
            )
        if self.block_records < 1 or self.fan_in < 2:
            raise ValueError("block_records must be at least 1, and fan_in at least 2")


def compute_document_totals(
    runs: DataFrame, num_spills: int, counting: SpillCounting
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` per ``node`` and ``row`` from the runs of ``num_spills`` spills.

    Each run has its spill id in ``node``, its partition in ``part``, and ``blocks`` of counts with their ``postings``.
    """
    replies = _compute_replies(runs, num_spills, counting, _reply_with_contributions)
    schema = "node bigint, row int, n_best bigint, count_sum bigint"
    return (
        repartition_by_keys(replies, ["node"])
        .groupBy("node")
        .applyInArrow(_sum_up, schema)
    )


def compute_pair_totals(
    runs: DataFrame, num_spills: int, counting: SpillCounting
) -> DataFrame:
    """Compute each pair's ``a_id``, ``b_id``, ``documents`` count and ``best`` flag from the spilled runs."""

    def build_pair_table(table: pa.Table) -> pa.Table:
        totals = np.concatenate(
            [with_maxima(counts) for counts in _merge_table_counts(table, counting)]
        )
        a_ids, b_ids = (
            ids.astype(np.int32) for ids in np.divmod(totals["pair"], 1 << ID_BITS)
        )
        return pa.table(
            {
                "a_id": a_ids,
                "b_id": b_ids,
                **{name: totals[name].copy() for name in ("documents", "best")},
            }
        )

    while num_spills > counting.fan_in:
        runs, num_spills = _assign_parents(runs, num_spills, counting)
        runs = _merge_by_parent(runs, counting)
    runs_by_part = repartition_by_keys(runs.select("part", "blocks"), ["part"]).groupBy(
        "part"
    )
    return runs_by_part.applyInArrow(
        build_pair_table, "a_id int, b_id int, documents bigint, best boolean"
    )


def _compute_replies(
    runs: DataFrame, num_nodes: int, counting: SpillCounting, reply_fn: _ReplyFn
) -> DataFrame:
    """Apply ``reply_fn`` to each block and its global pair totals, returning one reply block per block of each run."""

    def build_replies(table: pa.Table, totals: Iterator[np.ndarray]) -> pa.Table:
        codec = BlockCodec()
        replies = [[] for _ in range(len(table))]
        for block, block_totals in join_block_totals(
            codec.in_order(table["blocks"].to_pylist()), totals
        ):
            replies[block.run].append(
                codec.write(reply_fn(table, block, block_totals, codec))
            )
        return pa.table(
            {"node": table["node"], "part": table["part"], "blocks": replies}
        )

    def build_root_replies(table: pa.Table) -> pa.Table:
        return build_replies(
            table, map(with_maxima, _merge_table_counts(table, counting))
        )

    def propagate_totals(table: pa.Table, parent_totals: pa.Table) -> pa.Table:
        read = BlockCodec().read
        return build_replies(
            table,
            (read(block, TOTAL_DTYPE) for block in parent_totals["blocks"][0].as_py()),
        )

    if num_nodes <= counting.fan_in:
        return (
            repartition_by_keys(runs, ["part"])
            .groupBy("part")
            .applyInArrow(build_root_replies, _RUN_SCHEMA)
        )
    runs, num_parents = _assign_parents(runs, num_nodes, counting)
    totals = _compute_replies(
        _merge_by_parent(runs, counting), num_parents, counting, _reply_with_totals
    )
    return cogroup_by_keys(
        runs, totals.withColumnRenamed("node", "parent"), _MERGE_KEY
    ).applyInArrow(propagate_totals, _RUN_SCHEMA)


def _assign_parents(
    runs: DataFrame, num_nodes: int, counting: SpillCounting
) -> tuple[DataFrame, int]:
    num_parents = math.ceil(num_nodes / counting.fan_in)
    return runs.withColumn("parent", pmod(xxhash64("node"), num_parents)), num_parents


def _merge_by_parent(runs: DataFrame, counting: SpillCounting) -> DataFrame:
    def merge_runs(table: pa.Table) -> pa.Table:
        block_size = counting.block_records
        write = BlockCodec().write
        chunks = _merge_table_counts(table, counting)
        merged = [
            write(counts[start : start + block_size])
            for counts in chunks
            for start in range(0, len(counts), block_size)
        ]
        return pa.table(
            {"node": table["parent"][:1], "part": table["part"][:1], "blocks": [merged]}
        )

    runs_by_parent = repartition_by_keys(
        runs.select(*_MERGE_KEY, "blocks"), _MERGE_KEY
    ).groupBy(*_MERGE_KEY)
    return checkpoint_and_free_shuffle(
        runs_by_parent.applyInArrow(merge_runs, _RUN_SCHEMA)
    )


def _merge_table_counts(
    table: pa.Table, counting: SpillCounting
) -> Iterator[np.ndarray]:
    return merge_counts(
        BlockCodec().in_order(table["blocks"].to_pylist()), counting.block_records
    )


def _reply_with_totals(
    table: pa.Table, block: Block, totals: np.ndarray, blocks: BlockCodec
) -> np.ndarray:
    return totals


def _reply_with_contributions(
    table: pa.Table, block: Block, totals: np.ndarray, blocks: BlockCodec
) -> np.ndarray:
    postings = blocks.read(
        table["postings"][block.run][block.number].as_py(), POSTING_DTYPE
    )
    return compute_contributions(block.records, totals, postings)


def _sum_up(table: pa.Table) -> pa.Table:
    read = BlockCodec().read
    contributions = [
        read(block, CONTRIBUTION_DTYPE)
        for run in table["blocks"].to_pylist()
        for block in run
    ]
    columns = (
        np.concatenate([chunk[name] for chunk in contributions])
        for name in ("n_best", "count_sum")
    )
    rows, n_best, count_sum = sum_by_row(
        np.concatenate([np.cumsum(chunk["step"]) for chunk in contributions]), *columns
    )
    node = pa.repeat(table["node"][0], len(rows))
    return pa.table(
        {
            "node": node,
            "row": rows.astype(np.int32),
            "n_best": n_best,
            "count_sum": count_sum,
        }
    )
