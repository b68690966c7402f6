"""The insults and threats here are nonsense words, made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest

from roomsweep.llm.chains import (
    NO_FOLD,
    ChainTrainingConfig,
    SparseBinaryMatrix,
    fit_chain,
    predict_chain,
)
from roomsweep.llm.evidence import select_features
from roomsweep.llm.toxicity import SampleLimits, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

INSULTS = ["blorf", "Gnarp!", "zibble", "QUONK"]
THREATS = ["smiteth", "vexify,", "thwomp"]
CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def to_presence(dense):
    return SparseBinaryMatrix(*np.nonzero(dense), len(dense))


def reference_feature_selections(dense, labels, folds, config):
    """Select features for each (category, fold) by running a G-test on each feature's contingency table."""
    selections = {}
    for category, fold in product(
        range(labels.shape[1]), [NO_FOLD, *range(config.folds)]
    ):
        targets, selected = np.where(folds == fold, np.nan, labels[:, category]), []
        for feature, present in enumerate(dense.T):
            observed = np.array(
                [
                    [
                        np.sum((present == value) & (targets == label))
                        for label in (1, 0)
                    ]
                    for value in (1, 0)
                ]
            )
            expected = (
                np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
            )
            statistic = 2 * np.sum(
                observed[observed > 0]
                * np.log(observed[observed > 0] / expected[observed > 0])
            )
            if observed[0, 0] > expected[0, 0] and statistic >= config.min_evidence:
                selected.append(feature)
        selections[category, fold] = np.array(selected, np.int64)
    return selections


def fit_model(dense, labels, folds, config):
    return fit_chain(
        to_presence(dense),
        labels,
        folds,
        reference_feature_selections(dense, labels, folds, config),
        config,
    )


def generate_noisy_examples():
    rng = np.random.default_rng(40)
    dense = rng.random((600, 30)) < 0.15
    margins = dense @ (4.0 * (rng.random((30, 3)) < 0.15)) - 3
    labels = (rng.logistic(size=margins.shape) < np.cumsum(margins, axis=1)).astype(
        float
    )
    return (
        dense,
        np.where(rng.random(labels.shape) < 0.1, np.nan, labels),
        rng.integers(3, size=600),
    )


def test_feature_selection_matches_reference_g_test_for_every_fold(spark):
    (dense, labels, folds), config = generate_noisy_examples(), ChainTrainingConfig(
        folds=3, min_evidence=4
    )
    rows = zip(
        folds.tolist(), labels.tolist(), (np.flatnonzero(row).tolist() for row in dense)
    )
    examples_df = spark.createDataFrame(
        rows, "fold int, labels array<double>, features array<bigint>"
    )
    selections = reference_feature_selections(dense, labels, folds, config).items()
    expected = [
        (feature, *classifier_key, int(dense[:, feature].sum()))
        for classifier_key, selected in selections
        for feature in selected.tolist()
    ]
    assert sorted(
        map(tuple, select_features(examples_df, 3, config).collect())
    ) == sorted(expected)


def test_chain_matches_dense_coordinate_descent_reference():
    (dense, labels, folds), config = generate_noisy_examples(), ChainTrainingConfig(
        folds=3, min_evidence=4, l2=0.5, iterations=1500
    )
    selections = reference_feature_selections(dense, labels, folds, config)

    def build_design_matrix(classifier_key, upstream_scores):
        return np.column_stack(
            [
                dense[:, selections[classifier_key]],
                upstream_scores[:, : classifier_key[0]],
                np.ones(len(dense)),
            ]
        )

    def fit_classifier(classifier_key, upstream_scores):
        train_mask = ~np.isnan(labels[:, classifier_key[0]]) & (
            folds != classifier_key[1]
        )
        x = build_design_matrix(classifier_key, upstream_scores)[train_mask]
        y = labels[train_mask, classifier_key[0]]
        prior = np.append(
            np.zeros(x.shape[1] - 1), np.log((y.sum() + 0.1) / (len(y) - y.sum() + 0.9))
        )
        weights = prior.copy()
        for j in [*range(len(weights))] * 300:
            is_word = j < len(selections[classifier_key])
            gradient = x[:, j] @ (1 / (1 + np.exp(-x @ weights)) - y) + config.l2 * (
                weights[j] - prior[j]
            )
            new_weight = weights[j] - (gradient + config.l1 * is_word) / (
                x[:, j] @ x[:, j] / 4 + config.l2
            )
            weights[j] = max(new_weight, 0) if is_word else new_weight
        return lambda upstream_scores: 1 / (
            1 + np.exp(-build_design_matrix(classifier_key, upstream_scores) @ weights)
        )

    out_of_fold, expected = np.zeros((2, *labels.shape))
    for category in range(3):
        expected[:, category] = fit_classifier((category, NO_FOLD), out_of_fold)(
            expected
        )
        for fold in range(3):
            out_of_fold[folds == fold, category] = fit_classifier(
                (category, fold), out_of_fold
            )(out_of_fold)[folds == fold]
    assert predict_chain(
        fit_model(dense, labels, folds, config), to_presence(dense)
    ) == pytest.approx(expected, abs=2e-3)


def test_rare_insults_are_learned_among_over_100_000_more_frequent_features(spark):
    rng = random.Random(41)
    # Each of these words appears in three texts, at most one of which is toxic.
    words = [
        f"{number:x}w{number:x}" for number in rng.sample(range(109_000), 109_000)
    ] * 3
    insults = ["".join(rng.choices("ghijklmnopqrstuv", k=9)) for _ in range(40)]
    texts = [
        " ".join(words[i::4000] + insults[i // 2 : i // 2 + 1]) for i in range(4000)
    ]
    labels_df = spark.range(4000).selectExpr("id AS doc_id", "int(id < 80) AS toxic")
    model = train_toxicity_model(
        make_documents_df(spark, enumerate(texts)), labels_df, ["toxic"]
    )
    held_out_texts = [
        " ".join(rng.sample(words, 80) + insults[i : i + 1]) for i in range(80)
    ]
    actual = (
        score_toxicity(make_documents_df(spark, enumerate(held_out_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxic for row in actual] == [True] * 40 + [False] * 40


def test_memory_limit_downsamples_rows_and_keeps_predictive_feature(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(n, f"w{n} " + "blorf" * (n % 4 == 0)) for n in range(800)]
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    matrix_sizes = []

    def fit_chain_spy(matrix, *args):
        matrix_sizes.append((matrix.count, len(matrix.features)))
        return fit_chain(matrix, *args)

    monkeypatch.setattr("roomsweep.llm.toxicity.fit_chain", fit_chain_spy)
    model = train_toxicity_model(
        docs_df, labels_df, ["toxic"], SampleLimits(entries=400)
    )
    assert (
        300 < matrix_sizes[0][0] < 800
        and matrix_sizes[0][1] <= 400
        and score_toxicity(docs_df, model).filter("toxic").count() == 200
    )


def test_downstream_classifier_learns_from_upstream_predictions():
    """The second category has too few labels to select any of the 40 features, but is identical to the first."""
    rng = np.random.default_rng(16)
    dense = rng.random((2000, 40)) < 0.01
    ground_truth = dense.any(axis=1)
    labels = np.column_stack(
        [ground_truth, np.where(np.arange(2000) < 30, ground_truth, np.nan)]
    )
    folds = np.arange(2000) % 5
    matrix = to_presence(dense)
    chained_scores = predict_chain(
        fit_model(dense, labels, folds, ChainTrainingConfig()), matrix
    )[:, 1]
    standalone_scores = predict_chain(
        fit_model(dense, labels[:, 1:], folds, ChainTrainingConfig()), matrix
    )[:, 0]
    assert ((chained_scores > 0.5) == ground_truth).mean() > 0.99 and (
        (standalone_scores > 0.5) == ground_truth
    ).mean() < 0.8


def test_overfitted_upstream_classifier_gets_low_weight():
    """Each row has a unique feature and a random label, so out-of-fold predictions expose the overfitting."""
    ground_truth = np.random.default_rng(17).random(400) < 0.5
    labels = np.column_stack([ground_truth, ground_truth]).astype(float)
    matrix = to_presence(np.eye(400))
    config = ChainTrainingConfig(min_evidence=0)
    upstream, downstream = fit_model(np.eye(400), labels, np.arange(400) % 5, config)
    assert ((predict_chain([upstream], matrix)[:, 0] > 0.5) == ground_truth).all()
    assert downstream.weights[-2] < 0.5


def test_held_out_accuracy_with_bounded_training_sample(spark):
    rng, rows, ground_truth = random.Random(18), [], {}
    for doc_id in range(1500):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.1
        words = generate_text(rng, rng.choice([5, 50, 400])).split()
        words += rng.sample(INSULTS, 2 * has_insult) + rng.sample(THREATS, has_threat)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        ground_truth[doc_id] = has_insult, has_threat, has_insult or has_threat
    labels = [(doc_id, *map(int, ground_truth[doc_id])) for doc_id in range(1100)]
    labels += [labels[0], (1, None, None, None), (None, 1, 1, 1), (5000, 1, None, 1)]
    edge_case_rows = [(-1, text) for text in EDGE_CASE_TEXTS] + [
        rows[0],
        (None, "fine"),
        (-2, generate_text(rng, 300_000) + " blorf zibble"),
    ]
    ground_truth |= {-1: (False,) * 3, None: (False,) * 3, -2: (True, False, True)}

    docs_df = with_extra_columns(
        make_documents_df(spark, rows + edge_case_rows), "labels", "features", "toxic"
    )
    limits = SampleLimits(rows=1000, entries=150_000)
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), CATEGORIES, limits
    )
    actual = (
        score_toxicity(docs_df, model)
        .select("doc_id", *CATEGORIES, "toxic_score")
        .collect()
    )
    assert len(actual) == len(rows + edge_case_rows) and all(
        0 <= row.toxic_score <= 1 for row in actual
    )
    misclassified_ids = [
        row.doc_id
        for row in actual
        if row.doc_id not in range(1100) and row[1:4] != ground_truth[row.doc_id]
    ]
    assert len(misclassified_ids) <= 4 and set(misclassified_ids) <= set(range(1500))


def test_model_trained_without_labels_flags_nothing(spark):
    docs_df = make_documents_df(spark, [(1, "blorf"), (2, None)])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES
    )
    assert [row.toxic for row in score_toxicity(docs_df, model).collect()] == [
        False,
        False,
    ]
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0
