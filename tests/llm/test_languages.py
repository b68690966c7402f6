import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roomsweep.llm.languages import (
    MixtureInferenceConfig,
    identify_languages,
    infer_mixture,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(19)
    rows = [
        (doc_id, generate_text(rng, 100, lang), lang)
        for doc_id in range(30)
        for lang in SYLLABLES
    ]
    return train_language_model(
        make_documents_df(
            spark, [*rows, rows[0], (1, "unlabelled", None), (None, None, "aa")]
        )
    )


def identify(spark, model, texts):
    docs_df = make_documents_df(
        spark, [(doc_id, text, "misleading") for doc_id, text in enumerate(texts)]
    )
    return (
        identify_languages(with_extra_columns(docs_df, "score", "languages"), model)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_held_out_monolingual_texts(spark, model):
    rng = random.Random(20)
    cases = [
        (lang, generate_text(rng, n_words, lang))
        for lang in SYLLABLES
        for n_words in [4, 20, 300] * 10
    ]
    cases += [
        ("bb", generate_text(rng, 30, "bb").upper()),
        ("aa", generate_text(rng, 500) + " schüßung"),
    ]
    actual = identify(spark, model, [text for _, text in cases])
    assert [(row.lang_pred, row.languages) for row in actual] == [
        (lang, [(lang, 1.0)]) for lang, _ in cases
    ]
    assert min(row.score for row in actual) > 0.95


def test_estimates_language_shares_over_full_multilingual_texts(spark, model):
    rng = random.Random(21)
    mixtures = [
        {"aa": 30, "bb": 70},
        {"aa": 40, "bb": 60, "cc": 100},
        {"aa": 100_000, "cc": 200_000},
    ]
    texts = [
        "".join(generate_text(rng, n_words, lang) for lang, n_words in mixture.items())
        for mixture in mixtures
    ]
    for row, mixture in zip(identify(spark, model, texts), mixtures):
        shares = {
            lang: n_words / sum(mixture.values()) for lang, n_words in mixture.items()
        }
        assert dict(row.languages) == pytest.approx(shares, abs=0.04)
        assert row.lang_pred == row.languages[0].lang == max(shares, key=shares.get)
        assert row.score == pytest.approx(row.languages[0].share, abs=0.01)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "中文", "½ ² 😀 ́"]
    for row, text in zip(identify(spark, model, texts), texts):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_unknown_scripts_and_gibberish_score_low(spark, model):
    texts = [
        "Это предложение написано по-русски",
        "这句话是用中文写的",
        "qzxv jjkq wwqz",
        "x",
    ]
    assert max(row.score for row in identify(spark, model, texts)) < 0.2


def test_language_ties_break_alphabetically_with_half_confidence(spark):
    text = generate_text(random.Random(47), 200)
    tied_model = train_language_model(
        make_documents_df(spark, [(1, text, "second"), (2, text, "first")])
    )
    [row] = identify(spark, tied_model, [text])
    assert (row.lang_pred, row.score) == ("first", pytest.approx(0.5, abs=0.01))


def reference_mixture(counts, text, config):
    """Search all language subsets using unhashed n-grams; return the shares with the best penalised likelihood."""
    vocab = set().union(*counts.values())
    rows = [np.full(len(counts), 1 / len(counts))]
    tables = [
        (table, table.total() + 0.5 * (len(vocab) + 1)) for table in counts.values()
    ]
    for ngrams in map(ngrams_of, text.split()):
        probs = [
            [(table[ngram] + 0.5) / total for ngram in ngrams if ngram in vocab]
            for table, total in tables
        ]
        log_likelihoods = np.log(probs).sum(axis=1) / 3
        rows.append(
            np.maximum(np.exp(log_likelihoods - log_likelihoods.max()), config.floor)
        )
    penalty = config.penalty + np.log(len(rows)) + config.word_penalty * len(rows)
    fits = []
    for subset in (
        subset for size in (1, 2, 3) for subset in combinations(range(3), size)
    ):
        likelihoods = np.array(rows)[:, subset]
        shares = np.full(len(subset), 1 / len(subset))
        for _ in range(200):
            shares = (likelihoods * shares / (likelihoods @ shares)[:, None]).mean(
                axis=0
            )
        names = [list(counts)[lang_index] for lang_index in subset]
        fits.append(
            (
                np.log(likelihoods @ shares).sum() - penalty * len(subset),
                dict(zip(names, shares)),
            )
        )
    return max(fits, key=lambda fit: fit[0])[1]


def ngrams_of(word):
    data = f" {word.strip(',.')} ".encode()
    return [
        data[start : start + size]
        for size in (2, 3, 4)
        for start in range(len(data) - size + 1)
    ]


def test_matches_exhaustive_search_over_language_subsets(spark):
    rng = random.Random(48)
    rows = [(0, generate_text(rng, 1500, lang), lang) for lang in SYLLABLES]
    counts = {
        lang: Counter(ngram for word in text.split() for ngram in ngrams_of(word))
        for _, text, lang in rows
    }
    texts = [
        "".join(
            generate_text(rng, rng.choice([0, 1, 12, 60]), lang) for lang in SYLLABLES
        )
        + "the"
        for _ in range(40)
    ]
    actual = identify(
        spark,
        train_language_model(make_documents_df(spark, rows), bucket_bits=20),
        texts,
    )
    expected = (
        pytest.approx(
            reference_mixture(counts, text, MixtureInferenceConfig()), abs=0.01
        )
        for text in texts
    )
    assert [dict(row.languages) for row in actual] == list(expected)


def test_penalty_controls_second_language_selection():
    likelihoods = np.array([[1, 1e-4, 1e-4]] * 95 + [[1e-4, 1e-4, 1]] * 5)
    selected, shares = infer_mixture(likelihoods, MixtureInferenceConfig())
    assert selected.tolist() == [0, 2] and shares == pytest.approx(
        [0.95, 0.05], abs=1e-3
    )
    assert infer_mixture(likelihoods, MixtureInferenceConfig(penalty=50))[
        0
    ].tolist() == [0]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_documents_df(spark, []))
    assert [row.lang_pred for row in identify(spark, empty_model, ["words", None])] == [
        "und",
        "und",
    ]
    assert identify(spark, model, []) == []
