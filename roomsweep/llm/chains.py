"""Classifier chains (Read et al., 2011) of sparse logistic models, fitted in memory on a bounded sample.

Each category has a linear model whose inputs are the features and the predicted probabilities of the preceding
categories. Training uses out-of-fold probabilities, so later models learn how reliable those predictions are on
unseen texts rather than on texts that the earlier models have memorised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from roomsweep.llm.arrays import find_sorted

NO_FOLD = -1

# Sorted feature ids for each model, keyed by (category, held-out fold). ``NO_FOLD`` means no fold is held out.
FeatureSelections = Mapping[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse binary matrix with ``count`` rows, stored in coordinate (COO) format."""

    rows: np.ndarray
    features: np.ndarray
    count: int

    def only(self, features: np.ndarray) -> SparseBinaryMatrix:
        """Select the columns in the sorted ``features`` array and reindex them from 0."""
        is_selected = np.isin(self.features, features, kind="table")
        return SparseBinaryMatrix(
            self.rows[is_selected],
            find_sorted(features, self.features[is_selected])[1],
            self.count,
        )


@dataclass(frozen=True)
class LogisticModel:
    """Logistic model for one category, with one weight per feature, then one per preceding category, then the bias."""

    features: np.ndarray
    weights: np.ndarray

    def predict(
        self, matrix: SparseBinaryMatrix, previous_probs: np.ndarray
    ) -> np.ndarray:
        return _predict_probabilities(
            matrix.only(self.features), _add_bias_column(previous_probs), self.weights
        )


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Hyperparameters for training a classifier chain.

    Each model uses all features that are more frequent in its category and have a likelihood ratio statistic of
    at least ``min_evidence``. Feature weights are regularised by ``l1`` and ``l2`` and constrained to be
    non-negative, so harmless text cannot outweigh an insult.
    """

    folds: int = 5
    min_evidence: float = 12.0
    l1: float = 0.1
    l2: float = 0.01
    iterations: int = 200


def fit_chain(
    matrix: SparseBinaryMatrix,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    selected_features: FeatureSelections,
    config: ChainTrainingConfig,
) -> list[LogisticModel]:
    """Fit one model per column of ``labels`` (0, 1, or NaN if unlabelled). ``fold_ids`` gives each row's fold."""
    models, oof_probs = [], np.zeros(labels.shape)
    for category, targets in enumerate(labels.T):
        previous_probs = oof_probs[:, :category]
        models.append(
            _fit_logistic_model(
                matrix,
                selected_features[category, NO_FOLD],
                previous_probs,
                targets,
                config,
            )
        )
        for fold in range(config.folds if category + 1 < labels.shape[1] else 0):
            held_out = fold_ids == fold
            fold_model = _fit_logistic_model(
                matrix,
                selected_features[category, fold],
                previous_probs,
                np.where(held_out, np.nan, targets),
                config,
            )
            oof_probs[held_out, category] = fold_model.predict(matrix, previous_probs)[
                held_out
            ]
    return models


def predict_chain(
    models: Sequence[LogisticModel], matrix: SparseBinaryMatrix
) -> np.ndarray:
    """Predict the probability of each category for each row."""
    probabilities = np.zeros((matrix.count, len(models)))
    for category, model in enumerate(models):
        probabilities[:, category] = model.predict(matrix, probabilities[:, :category])
    return probabilities


def _fit_logistic_model(
    matrix: SparseBinaryMatrix,
    features: np.ndarray,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    config: ChainTrainingConfig,
) -> LogisticModel:
    """Fit a logistic model to the labelled rows using accelerated projected gradient descent."""
    matrix, dense, is_labelled = (
        matrix.only(features),
        _add_bias_column(previous_probs),
        ~np.isnan(targets),
    )

    def multiply_transpose(values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(matrix.features, values[matrix.rows], len(features)),
            values @ dense,
        )

    # The row sums of X'X / 4 are an upper bound on the curvature, which gives a safe step size for each weight.
    row_totals = np.bincount(matrix.rows, minlength=matrix.count) + dense.sum(axis=1)
    step_sizes = 1 / (multiply_transpose(is_labelled * row_totals) / 4 + config.l2)
    is_sparse = np.arange(len(step_sizes)) < len(features)
    # Regularise the bias towards the category's log odds, smoothed to favour the negative class if there are no labels.
    prior = np.zeros(len(step_sizes))
    prior[-1] = np.log((np.sum(targets == 1) + 0.1) / (np.sum(targets == 0) + 0.9))
    weights = lookahead = prior
    for iteration in range(config.iterations):
        errors = np.where(
            is_labelled, _predict_probabilities(matrix, dense, lookahead) - targets, 0
        )
        new_weights = lookahead - step_sizes * (
            multiply_transpose(errors)
            + config.l2 * (lookahead - prior)
            + config.l1 * is_sparse
        )
        new_weights[is_sparse & (new_weights < 0)] = 0
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    is_active = ~is_sparse | (weights > 0)
    return LogisticModel(features[is_active[is_sparse]], weights[is_active])


def _predict_probabilities(
    matrix: SparseBinaryMatrix, dense: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    margins = (
        np.bincount(matrix.rows, weights[matrix.features], matrix.count)
        + dense @ weights[-dense.shape[1] :]
    )
    return (1 + np.tanh(margins / 2)) / 2


def _add_bias_column(previous_probs: np.ndarray) -> np.ndarray:
    return np.column_stack([previous_probs, np.ones(len(previous_probs))])
