import math
import random
from collections import Counter

import numpy as np
import pytest

from roomsweep.llm.bloom import LogFrequencyFilter
from roomsweep.llm.ngram_model import FILTER, VOCABULARY, train_ngram_model
from roomsweep.llm.parcels import FAN_OUT_SETTING
from roomsweep.llm.scoring import SmoothingConfig, score_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    split_lowercase_words,
    generate_text,
    with_extra_columns,
)

END_TOKEN = None


def reference_scores(train_texts, texts, order):
    """Score texts using a full n-gram table, with each count quantised to the midpoint of its power-of-two bucket."""
    counts, smoothing = Counter(), SmoothingConfig()
    for text in train_texts:
        tokens = [END_TOKEN, *split_lowercase_words(text), END_TOKEN]
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[start:end]) for start in range(max(0, end - order), end)
            )
    quantised_counts = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )
    unigrams = [ngram for ngram in counts if len(ngram) == 1]
    exact_mass, quantised_mass = (
        sum(table[ngram] + 0.1 for ngram in unigrams) + 0.1
        for table in (counts, quantised_counts)
    )

    for text in texts:
        tokens, unigram_score, score = (
            [END_TOKEN, *split_lowercase_words(text), END_TOKEN],
            0.0,
            0.0,
        )
        for end in range(2, len(tokens) + 1):
            unigram_score += math.log10((counts[tokens[end - 1],] + 0.1) / exact_mass)
            probability = (quantised_counts[tokens[end - 1],] + 0.1) / quantised_mass
            for ngram in (
                tuple(tokens[end - n : end]) for n in range(2, min(order, end) + 1)
            ):
                if context_count := quantised_counts[ngram[:-1]]:
                    weight = (
                        smoothing.max_weight
                        * context_count
                        / (context_count + smoothing.half_count)
                    )
                    probability = (
                        weight * quantised_counts[ngram] / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        yield len(tokens) - 1, sum(
            (token,) in counts for token in tokens[1:]
        ), unigram_score, score


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(12)
    bloom_filter = LogFrequencyFilter()
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    levels = np.append(
        bloom_filter.quantise(rng.zipf(2, 50_000)), np.zeros(50_000, int)
    )
    blocks = bloom_filter.build(keys, levels)
    estimates = bloom_filter.probe(
        blocks, np.zeros(len(keys), int), np.full(len(keys), len(blocks)), keys
    )
    assert (
        (estimates >= levels).all()
        and (estimates > levels).mean() < 0.015
        and (estimates > levels + 1).mean() < 0.001
    )
    assert bloom_filter.quantise(np.array([0, 1, 2, 3, 4, 7, 8])).tolist() == [
        0,
        1,
        2,
        2,
        3,
        3,
        4,
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_with_large_filter(spark, order):
    rng = random.Random(13)
    train_texts = [
        *EDGE_CASE_TEXTS[:9],
        *(generate_text(rng, rng.randrange(200)) for _ in range(40)),
        "one",
        "one",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[9:15],
        generate_text(rng, 100),
        generate_text(rng, 100, "bb"),
    ]
    model = train_ngram_model(
        make_documents_df(spark, enumerate(train_texts)),
        order,
        LogFrequencyFilter(2, 2000, 10),
    )
    actual = (
        score_texts(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.summary.tokens == sum(
        len(split_lowercase_words(text)) + 1 for text in train_texts
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(row) for row in reference_scores(train_texts, texts, order)
    ]


def test_scores_depend_on_word_order_and_match_without_broadcast(spark):
    rng = random.Random(14)

    def generate_random_walk(length):
        """Generate words from a Markov chain in which each word has only three possible successors."""
        state = rng.randrange(50)
        return [
            f"w{(state := (7 * state + rng.randrange(3)) % 50)}" for _ in range(length)
        ]

    model = train_ngram_model(
        make_documents_df(
            spark, [(n, " ".join(generate_random_walk(300))) for n in range(60)]
        )
    )
    words = generate_random_walk(300)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(rng.sample(words, 300))),
        (3, " ".join(generate_random_walk(600_000))),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, [*rows, rows[0], (None, "w1"), (4, None)]),
        "score",
        "slice",
    )
    broadcast_scores = sort_rows(score_texts(docs_df, model).collect())
    assert (
        sort_rows(score_texts(docs_df, model, max_broadcast_bytes=0).collect())
        == broadcast_scores
    )
    (
        (*_, unigram_score, ordered_score),
        _,
        (*_, shuffled_unigram_score, shuffled_score),
    ) = broadcast_scores[:3]
    assert (
        unigram_score == pytest.approx(shuffled_unigram_score)
        and shuffled_score < unigram_score < ordered_score - 100
    )


@pytest.mark.parametrize(
    ("bits_per_entry", "larger"), [(12, VOCABULARY), (200, FILTER)]
)
def test_multi_hop_lookup_of_either_model_part_matches_broadcast(
    spark, bits_per_entry, larger
):
    session = spark.newSession()
    rng = random.Random(44)
    session.conf.set(FAN_OUT_SETTING, 6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rows = list(enumerate(generate_text(rng, 60) for _ in range(60)))
    bloom_filter = LogFrequencyFilter(2, bits_per_entry)
    direct_model, multi_hop_model = (
        train_ngram_model(make_documents_df(train_session, rows[:50]), 2, bloom_filter)
        for train_session in (spark, session)
    )
    part_sizes = multi_hop_model.summary.part_bytes
    assert (
        multi_hop_model.summary == direct_model.summary
        and max(part_sizes, key=part_sizes.get) == larger
    )
    actual = score_texts(
        make_documents_df(session, rows),
        multi_hop_model,
        max_broadcast_bytes=min(part_sizes.values()),
    ).collect()
    assert sort_rows(actual) == sort_rows(
        score_texts(make_documents_df(spark, rows), direct_model).collect()
    )


def test_empty_training_and_scoring_inputs(spark):
    model = train_ngram_model(make_documents_df(spark, []))
    for max_broadcast_bytes in (-1, 1000):
        assert score_texts(
            make_documents_df(spark, [(1, "a b")]),
            model,
            SmoothingConfig(),
            max_broadcast_bytes,
        ).collect() == [(1, 3, 0, 0, 0)]
        assert (
            score_texts(
                make_documents_df(spark, []),
                model,
                SmoothingConfig(),
                max_broadcast_bytes,
            ).count()
            == 0
        )
