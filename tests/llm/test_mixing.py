import random
from collections import Counter, defaultdict

import pytest

from roomsweep.llm.mixing import (
    MixConfig,
    count_copies,
    cyclic_weights,
    mix_sources,
    named_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    with_extra_columns,
    split_words,
)

MIX = MixConfig(cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = ["hot"] * 6 + ["B", "a", "é", "", "z", None]
    texts = [*EDGE_CASE_TEXTS, *("w " * rng.randrange(1, 60) for _ in range(900))]
    return [(i, text, None, rng.choice(sources)) for i, text in enumerate(texts)] + [
        (-1, None, None, "wordless")
    ]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sources_reach_their_capped_targets(spark, rows):
    actual = count_copies(make_documents_df(spark, rows), MIX).collect()
    assert {row.doc_id: row.size for row in actual} == {
        row[0]: len(split_words(row[1])) for row in rows
    }
    by_source = defaultdict(list)
    for row in actual:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copies = {row.copies for row in source_rows}
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1


def test_mix_matches_copy_counts_regardless_of_partitioning(spark, rows, limit_groups):
    copy_counts = count_copies(make_documents_df(spark, rows), MIX).collect()
    limit_groups(3)
    docs_df = with_extra_columns(
        make_documents_df(spark, rows[::-1], 5), "size", "draw", "_copies", "target"
    )
    mixed_df = mix_sources(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in copy_counts}
    )


def test_named_weights_respect_epoch_cap_and_seed(spark):
    rows = [
        (i, "a b", None, source)
        for i in range(40)
        for source in ("web", "code", "unlisted", None)
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "a b", None, "code")])
    weight_fn = named_weights({"web": 3, "code": 1})
    capped_rows = count_copies(
        docs_df, MixConfig(weight_fn, budget_share=100, max_epochs=3)
    ).collect()
    assert {(row.source, row.copies) for row in capped_rows} == {
        ("web", 3),
        ("code", 3),
        ("unlisted", 0),
        (None, 0),
    }
    sample_a, sample_b = (
        sort_rows(mix_sources(docs_df, MixConfig(weight_fn, 0.2, seed=seed)).collect())
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 32 and sample_a != sample_b


def test_empty_input_returns_no_rows(spark):
    assert count_copies(make_documents_df(spark, []), MIX).count() == 0


def test_duplicate_rows_share_copy_count_and_long_text_is_not_truncated(spark):
    rows = [(i, "a b", None, "web") for i in range(20)] * 3 + [
        (99, "word\n" * 1_000_000, None, "books")
    ]
    actual = count_copies(
        make_documents_df(spark, rows),
        MixConfig(named_weights({"web": 6, "books": 100_000}), 1),
    ).collect()
    assert {row.source: row.source_size for row in actual} == {
        "web": 120,
        "books": 1_000_000,
    }
    assert (
        len({(row.doc_id, row.copies) for row in actual}) == 21
        and sum(row.taken for row in actual) == 1_000_060
    )
