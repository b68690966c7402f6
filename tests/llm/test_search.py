import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from roomsweep.llm.search import VoronoiJoinConfig, quantise, top_k_inner_products
from roomsweep.llm.voronoi import CellIndex, compute_exact_scores
from tests.llm.corpora import sort_rows, with_extra_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def generate_clustered_vectors(rng, count):
    return rng.integers(-200, 200, (12, 8))[
        rng.integers(12, size=count)
    ] + rng.integers(-5, 5, (count, 8))


@pytest.mark.parametrize("shape", ["clusters", "ties", "one vector dominates"])
def test_top_k_matches_brute_force(spark, shape):
    rng = np.random.default_rng(22)
    matrix = (
        rng.integers(-1, 2, (700, 4))
        if shape == "ties"
        else generate_clustered_vectors(rng, 700)
    )
    if shape == "one vector dominates":
        matrix[::2] = matrix[0]
    rows = list(zip(rng.permutation(700).tolist(), matrix.tolist()))
    input_dfs = (
        spark.createDataFrame(subset, VECTOR_SCHEMA).coalesce(2)
        for subset in (rows[:300], rows)
    )
    actual = top_k_inner_products(
        *input_dfs, 5, VoronoiJoinConfig(tile_queries=40, tile_candidates=100)
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_top_k(rows[:300], rows, 5))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [3, -4, 5]),
        (4, [2**31, 1]),
        (5, [2**31 - 1, 1]),
        (6, [-7]),
    ]
    ignored_rows = [valid_rows[2], (6, [9]), (7, None), (8, [1, None]), (None, [1, 1])]
    vectors_df = with_extra_columns(
        spark.createDataFrame(valid_rows + ignored_rows, VECTOR_SCHEMA), "cell", "score"
    )
    actual = top_k_inner_products(vectors_df, vectors_df, 8).collect()
    assert sort_rows(actual) == sort_rows(reference_top_k(valid_rows, valid_rows, 8))
    assert top_k_inner_products(vectors_df.limit(0), vectors_df, 1).count() == 0
    assert top_k_inner_products(vectors_df, vectors_df.limit(0), 1).count() == 0


def test_score_bounds_prune_distant_groups():
    pivots = np.array([[100.0, 0], [0, 100], [-100, 0]])
    summary = pa.table(
        {"cell": [0, 1, 2], "size": [2] * 3, "radius": [6.0] * 3, "norm": [101.0] * 3}
    )
    cell_index = CellIndex.of(pivots, summary, 2)
    queries = np.array([[10, 0], [7, 7], [0, -10]])
    candidate_groups = cell_index.needed_groups(queries, np.array([900, 700, 100]))
    assert [sorted(cell_index.numbers[groups]) for groups in candidate_groups] == [
        [0],
        [0, 1],
        [],
    ]
    assert cell_index.numbers[cell_index.home_groups(queries[:1], 1)].tolist() == [0]


def test_search_on_clustered_vectors_is_exact_and_prunes_most_pairs(spark):
    rng, count = np.random.default_rng(39), 40_000
    points = rng.normal(size=(100, 64))[rng.integers(100, size=count)] + rng.normal(
        scale=0.3, size=(count, 64)
    )
    matrix = np.floor(
        256 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(np.int64)
    vector_array = pa.FixedSizeListArray.from_arrays(matrix.ravel(), 64).cast(
        pa.list_(pa.int64())
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(count), "vector": vector_array})
    )
    pairs_scored = spark.sparkContext.accumulator(0)
    actual = top_k_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, pairs_scored=pairs_scored
    ).collect()

    expected = []
    for query_id in range(0, count, 50):
        scores = matrix @ matrix[query_id]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6].tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    assert sort_rows(actual) == sort_rows(expected)
    assert 0 < pairs_scored.value < 0.03 * count * (count // 50)


def test_scores_saturate_on_int64_overflow():
    large_vectors = np.array([[2**62, 2**62], [-(2**62), 0], [1, -1]])
    assert compute_exact_scores(large_vectors[:1], large_vectors).tolist() == [
        [2**63 - 1, 1 - 2**63, 0]
    ]


def test_quantise(spark):
    rows = [
        ([0.999, -0.001, 0.0],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([1e300],),
    ]
    actual = (
        spark.createDataFrame(rows, "x array<double>")
        .select(quantise(col("x"), 256))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [255, -1, 0],
        [],
        None,
        None,
        None,
        None,
        [2**63 - 1024],
    ]
