"""Exact top-k search by inner product, as a Voronoi kNN join (Lu et al., 2012).

1. Pivots fitted on a bounded sample partition the candidates into cells, and neighbouring cells form groups.
   Per-cell statistics give an upper bound on any query's score in that cell.
2. Each query first searches the group of its best pivot. Its k-th score there is a lower bound (``floor``) for
   its results.
3. The query is then replicated only to groups containing a cell whose upper bound reaches that lower bound.
4. Each group is searched in tiles of bounded size. A query scans its best cell first, tightens its lower bound
   after every cell, and prunes cells whose upper bound is below it.

The sample and the bounds affect only performance, never the result. Pruning is ineffective on unclustered
vectors: every query must then search every group, and the join degrades to a blocked scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomsweep.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_ids,
    to_padded_matrix,
)
from roomsweep.llm.frames import sample_by_hash, checkpoint_and_free_shuffle
from roomsweep.llm.voronoi import (
    NO_SCORE,
    CellIndex,
    compute_exact_scores,
    fit_pivots,
    top_k_mask,
    assign_to_cells,
)
from roomsweep.operators.skew import cogroup_by_keys
from roomsweep.session import broadcast_value

_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_BLOCK_ROWS = 256
_BLOCK_SCORES = 1 << 21


@dataclass(frozen=True)
class VoronoiJoinConfig:
    """Sampling and tile size settings for the Voronoi kNN join.

    The join fits up to sqrt(n) pivots on ``samples_per_pivot`` vectors each, with the sample capped at
    ``sample_numbers`` vector components. Only that sample and one summary row per pivot are collected to the driver.
    A tile holds up to about ``tile_queries`` queries and ``tile_candidates`` candidates.
    """

    sample_numbers: int = 1 << 24
    samples_per_pivot: int = 16
    tile_queries: int = 8192
    tile_candidates: int = 32_768


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or a component is null or not finite."""
    vector = vector.cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    limit = lit(math.nextafter(2.0**63, 0))
    return when(
        is_finite,
        transform(vector, lambda x: floor(greatest(-limit, least(x * scale, limit)))),
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: VoronoiJoinConfig = VoronoiJoinConfig(),
    pairs_scored: Accumulator[int] | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to k best candidates per query.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by the
    smaller id, and a query never matches the candidate with the same id. Rows with a null id, vector or component
    are dropped. Duplicate ids keep their smallest vector. Shorter vectors are zero-padded. The result is empty if
    either input is. ``pairs_scored`` accumulates the number of pairs scored after pruning.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries, candidates = checkpoint_and_free_shuffle(
        _clean_vectors(queries)
    ), checkpoint_and_free_shuffle(
        _limit_duplicate_vectors(_clean_vectors(candidates), k + 1)
    )
    (query_count, query_width), (candidate_count, width) = _get_count_and_width(
        queries
    ), _get_count_and_width(candidates)
    if not query_count or not candidate_count:
        return _rank_top_k(spark.createDataFrame([], _SCORE_SCHEMA), k)

    width = max(width, query_width, 1)
    candidates, cell_index = _assign_cells(candidates, candidate_count, width, config)

    def assign_home_groups(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            cell_index.value.home_groups(to_padded_matrix(batch["vector"], width), k)
        ]

    def find_extra_groups(batch: pa.RecordBatch) -> list[pa.Array]:
        group_mask = cell_index.value.needed_groups(
            to_padded_matrix(batch["vector"], width), batch["floor"].to_numpy()
        )
        group_mask[np.arange(len(batch)), batch["group"].to_numpy()] = False
        return [
            to_list_array(
                np.nonzero(group_mask)[1], lengths_to_offsets(group_mask.sum(axis=1))
            )
        ]

    def score_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        matches, num_pairs = _search_tile(
            tile_queries, tile_candidates, cell_index.value, k
        )
        if pairs_scored is not None:
            pairs_scored.add(num_pairs)
        return matches

    def search_groups(routed_queries: DataFrame) -> DataFrame:
        tiles = cogroup_by_keys(
            *_assign_tiles(routed_queries, candidates, config),
            ["group", "row", "column"],
        )
        return tiles.applyInArrow(score_tile, _SCORE_SCHEMA)

    queries = checkpoint_and_free_shuffle(
        _add_computed_columns(queries, assign_home_groups, "group bigint")
    )
    initial_matches = checkpoint_and_free_shuffle(
        _rank_top_k(
            search_groups(
                queries.withColumns({"groups": array("group"), "floor": lit(NO_SCORE)})
            ),
            k,
        )
    )
    lower_bounds = (
        initial_matches.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )
    extra_matches = search_groups(
        checkpoint_and_free_shuffle(
            _add_computed_columns(
                bounded_queries, find_extra_groups, "groups array<bigint>"
            )
        )
    )
    return _rank_top_k(initial_matches.drop("rank").union(extra_matches), k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids for each distinct vector.

    Identical vectors tie for every query, so only their smallest ids can be results. Each task also applies the
    limit before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("vec_id")
    )
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= max_copies)
        .drop("place")
    )


def _get_count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return tuple(vectors.agg(F.count("*"), F.max(size("vector"))).first())


def _assign_cells(
    candidates: DataFrame, count: int, width: int, config: VoronoiJoinConfig
) -> tuple[DataFrame, Broadcast[CellIndex]]:
    """Return the candidates with ``cell`` and ``group`` columns added, and the broadcast cell index."""
    spark = candidates.sparkSession
    num_pivots = max(
        1,
        min(
            math.isqrt(count),
            config.sample_numbers // (config.samples_per_pivot * width),
        ),
    )
    sample = sample_by_hash(
        candidates, "vec_id", count, num_pivots * config.samples_per_pivot
    ).toArrow()
    pivots = fit_pivots(
        to_padded_matrix(sample["vector"], width).astype(float), num_pivots
    )

    def assign_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        points = to_padded_matrix(batch["vector"], width).astype(float)
        return [*assign_to_cells(points, pivots), np.linalg.norm(points, axis=1)]

    assigned = checkpoint_and_free_shuffle(
        _add_computed_columns(
            candidates, assign_batch, "cell bigint, distance double, norm double"
        )
    )
    cell_stats = assigned.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.max("distance").alias("radius"),
        F.max("norm").alias("norm"),
    )
    group_size = min(
        config.tile_candidates, math.ceil(count / spark.sparkContext.defaultParallelism)
    )
    cell_index = CellIndex.of(pivots, cell_stats.toArrow().sort_by("cell"), group_size)
    cell_groups = spark.createDataFrame(
        pa.table(
            {"cell": cell_index.numbers, "group": offsets_to_row_ids(cell_index.starts)}
        )
    )
    return assigned.drop("distance", "norm").join(
        broadcast(cell_groups), "cell"
    ), broadcast_value(spark, cell_index)


def _assign_tiles(
    queries: DataFrame, candidates: DataFrame, config: VoronoiJoinConfig
) -> list[DataFrame]:
    """Hash each group's queries to tile rows and its candidates to tile columns, so skewed cells span many tiles.

    Candidates in groups without queries are not shuffled. The tile counts are safe to broadcast because there are
    no more groups than pivots.
    """
    exploded_queries = queries.select(
        "vec_id", "vector", "floor", explode("groups").alias("group")
    )
    row_counts = exploded_queries.groupBy("group").agg(
        ceil(F.count("*") / config.tile_queries).alias("row")
    )
    column_counts = candidates.groupBy("group").agg(
        ceil(F.count("*") / config.tile_candidates).alias("column")
    )
    tile_counts = broadcast(row_counts.join(column_counts, "group"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(tile_counts, "group").withColumn(
            salt_col, pmod(xxhash64("vec_id"), salt_col)
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    return [
        salt_and_replicate(exploded_queries, "row", "column"),
        salt_and_replicate(candidates, "column", "row"),
    ]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, cell_index: CellIndex, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top-k matches in the tile that reach its ``floor``, and the number of pairs scored."""
    matches = [np.zeros((3, 0), np.int64)]
    num_pairs = 0
    width = cell_index.pivots.shape[1]
    candidates = candidates.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_padded_matrix(queries["vector"], width)
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_vectors = to_padded_matrix(candidates["vector"], width)
    cell_ids, cell_sizes = np.unique(candidates["cell"].to_numpy(), return_counts=True)
    upper_bounds = cell_index.upper_bounds(
        query_vectors, cell_index.places_of(cell_ids)
    )
    offsets = lengths_to_offsets(cell_sizes)
    # Running top-k scores per query in ascending order, initialised to the query's lower bound.
    top_scores = np.repeat(
        queries["floor"].to_numpy()[:, None], min(k, len(candidate_ids) + 1), axis=1
    )

    for cell, rows in _visits(upper_bounds):
        cell_slice, rows = (
            slice(offsets[cell], offsets[cell + 1]),
            rows[upper_bounds[rows, cell] >= top_scores[rows, 0]],
        )
        block_size = max(1, _BLOCK_SCORES // cell_sizes[cell])
        for block in (
            rows[start : start + block_size]
            for start in range(0, len(rows), block_size)
        ):
            scores = compute_exact_scores(
                query_vectors[block], candidate_vectors[cell_slice]
            )
            scores[query_ids[block, None] == candidate_ids[cell_slice]] = NO_SCORE
            num_pairs = num_pairs + scores.size
            meets_threshold = scores.max(axis=1) >= top_scores[block, 0]
            block = block[meets_threshold]
            scores = scores[meets_threshold]
            hit_rows, hit_columns = np.nonzero(top_k_mask(scores, k))
            new_scores = scores[hit_rows, hit_columns].reshape(
                len(block), min(k, cell_sizes[cell])
            )
            top_scores[block] = np.sort(np.hstack([top_scores[block], new_scores]))[
                :, new_scores.shape[1] :
            ]
            hits = np.array(
                [
                    block[hit_rows],
                    candidate_ids[cell_slice][hit_columns],
                    new_scores.ravel(),
                ]
            )
            matches.append(hits[:, hits[2] >= top_scores[hits[0], 0]])

    rows, hit_ids, scores = np.concatenate(matches, axis=1)
    keep_mask = (scores >= top_scores[rows, 0]) & (scores > NO_SCORE)
    return (
        pa.table(
            {
                "query_id": query_ids[rows[keep_mask]],
                "vec_id": hit_ids[keep_mask],
                "score": scores[keep_mask],
            }
        ),
        num_pairs,
    )


def _visits(upper_bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(cell, query indices)``: each query's best cell first, then the rest by descending mean upper bound."""
    if upper_bounds.size:
        best_cells = upper_bounds.argmax(axis=1)
        cell_order = np.argsort(-upper_bounds.mean(axis=0)).tolist()
        yield from ((cell, np.flatnonzero(best_cells == cell)) for cell in cell_order)
        yield from ((cell, np.flatnonzero(best_cells != cell)) for cell in cell_order)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _add_computed_columns(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Iterable], fields_ddl: str
) -> DataFrame:
    """Append the columns declared in ``fields_ddl`` by calling ``compute`` on one block of rows at a time."""
    schema = StructType([*df.schema, *StructType.fromDDL(fields_ddl)])
    column_names = schema.names

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[start : start + _BLOCK_ROWS]
            for batch in batches
            for start in range(0, len(batch), _BLOCK_ROWS)
        ):
            yield pa.record_batch([*block.columns, *compute(block)], column_names)

    return df.mapInArrow(append_columns, schema)
