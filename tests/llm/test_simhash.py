import random

import numpy as np
import pytest
import xxhash

from roomsweep.llm.components import find_connected_components
from roomsweep.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from roomsweep.llm.vantage import HALF_MASKS, ShardTree, find_close_pairs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    split_lowercase_words,
    generate_text,
    with_extra_columns,
)


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(points):
    """Return the smallest index in each point's connected component."""
    adjacency = np.bitwise_count(points[:, None] ^ points) <= 3
    labels = np.arange(len(points))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(points)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels


def generate_points(seed):
    """Generate random 64-bit points, chains of points a few bit flips apart, and one dense cluster."""
    rng = random.Random(seed)

    def flip_random_bits(point, bits, count):
        return point ^ sum(1 << bit for bit in rng.sample(bits, count))

    points = [rng.getrandbits(64) for _ in range(900)]
    for _ in range(1200):
        points.append(
            flip_random_bits(rng.choice(points[-40:]), range(64), rng.randint(1, 5))
        )
    points += [
        flip_random_bits(points[0], range(0, 64, 5), rng.randint(0, 6))
        for _ in range(600)
    ]
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_sharded_tree_search_matches_brute_force(radius):
    points, actual = generate_points(radius), set()
    for half_mask in HALF_MASKS:
        shards = [
            shard
            for _, shard in ShardTree.fit(points[::10], half_mask, radius, 80).route(
                points
            )
        ]
        assert len(shards) > 3 and max(map(len, shards)) < len(points) / 2
        for shard in shards:
            actual |= {
                tuple(pair)
                for block in find_close_pairs(shard, half_mask, radius)
                for pair in shard[block].tolist()
            }
    expected = np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    assert actual == set(map(tuple, points[expected].tolist()))


def test_edges_from_many_shards_produce_exact_connected_components(spark):
    points = np.sort(generate_points(9).view(np.int64))
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points.tolist()], "fingerprint bigint"
    )
    roots = dict(
        find_connected_components(
            find_spanning_edges(fingerprints_df, SimHashConfig(shard_points=100))
        ).collect()
    )
    expected = points[reference_components(points.view(np.uint64))]
    assert [roots.get(point, point) for point in points.tolist()] == expected.tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 600) for _ in range(12)),
        generate_text(rng, 140_000),
    ]
    texts += [
        text + generate_text(rng, rng.randrange(12)) for text in texts[-6:-1] * 6
    ] + [texts[-2].upper(), "two words"]
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    expected = list(
        zip(
            range(len(texts)),
            fingerprints.view(np.int64).tolist(),
            reference_components(fingerprints).tolist(),
        )
    )
    assert sum(doc_id != component for doc_id, _, component in expected) > 15
    actual = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (
        generate_text(random.Random(seed), 200) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_d),
    ]
    rows += [(9, ""), (8, None)]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "fingerprint", "_key", "first"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (None, text_d), (8, None)]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
