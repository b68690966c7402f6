"""Multi-label toxicity classification with a classifier chain.

A text's features are its words, lowercased and stripped of punctuation, plus their prefixes and raw suffixes.
Features are binary, so a few abusive words carry the same weight regardless of text length.
Spark draws a bounded sample of the labelled rows, runs feature selection over every feature in it, and later
scores all texts in a single scan.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, first, lit, pmod, xxhash64

from roomsweep.llm.arrays import (
    change_mask,
    find_sorted,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_ids,
)
from roomsweep.llm.chains import (
    ChainTrainingConfig,
    LogisticModel,
    SparseBinaryMatrix,
    FeatureSelections,
    fit_chain,
    predict_chain,
)
from roomsweep.llm.evidence import select_features
from roomsweep.llm.frames import (
    sample_by_hash,
    checkpoint_and_free_shuffle,
    with_struct_fields,
)
from roomsweep.llm.words import TokenizedTexts, hash_strings, map_text_batches
from roomsweep.operators.skew import broadcast_if_small

_STEM_CHARACTERS = 4
_ENDING_CHARACTERS = 2


@dataclass(frozen=True)
class SampleLimits:
    """Limits the training sample to at most ``rows`` labelled rows. The number of features is never capped.

    If the selected features occur more than ``entries`` times in these rows, the rows are downsampled further.
    """

    rows: int = 20_000
    entries: int = 12_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one logistic model per category, over the sorted feature hashes in ``vocabulary``."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[LogisticModel, ...]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits = SampleLimits(),
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ToxicityModel:
    """Fit a classifier chain over ``categories``, in order. Each is a 0/1 column of ``labels``, keyed by ``doc_id``.

    A null label is treated as unknown, and the row is still used for the other categories. Duplicate labels resolve
    to their maximum, and documents are deduplicated by ``doc_id``. Identical texts are assigned to the same fold.
    A category without positive examples is never predicted.
    """
    label_array = F.array(
        *(coalesce(F.max(col(name).cast("double")), lit(np.nan)) for name in categories)
    )
    valid_labels = labels.dropna(subset="doc_id").dropna("all", subset=list(categories))
    valid_labels = checkpoint_and_free_shuffle(
        valid_labels.groupBy("doc_id").agg(label_array.alias("labels"))
    )
    sampled_labels = broadcast_if_small(
        sample_by_hash(valid_labels, "doc_id", valid_labels.count(), limits.rows),
        limits.rows,
    )
    examples = checkpoint_and_free_shuffle(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), first("labels").alias("labels"))
        .select(
            "doc_id",
            "labels",
            pmod(xxhash64("text"), config.folds).alias("fold"),
            map_text_batches(_extract_features, "features array<bigint>", col("text"))[
                "features"
            ].alias("features"),
        )
    )
    examples, selected_features = _limit_training_sample(
        examples, len(categories), limits.entries, config
    )
    vocabulary = np.sort(
        selected_features.select("feature").distinct().toArrow()["feature"].to_numpy()
    )
    sample = _collect_sample(examples, vocabulary)
    features, offsets = flatten_lists(sample["features"])
    matrix = SparseBinaryMatrix(
        offsets_to_row_ids(offsets).astype(np.int32), features, len(sample)
    )
    targets = flatten_lists(sample["labels"])[0].reshape(-1, len(categories))
    classifiers = fit_chain(
        matrix,
        targets,
        sample["fold"].to_numpy(),
        _build_feature_selections(selected_features, vocabulary),
        config,
    )

    used_features = np.unique(np.concatenate([clf.features for clf in classifiers]))
    classifiers = tuple(
        replace(clf, features=np.searchsorted(used_features, clf.features))
        for clf in classifiers
    )
    return ToxicityModel(tuple(categories), vocabulary[used_features], classifiers)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` column per category, and a ``<category>`` flag for scores at or above ``threshold``.

    Null and empty texts have no features, get the model's lowest scores, and are never flagged. Rows are scored
    independently, using tens of bytes of memory per byte of text. Empty input gives empty output.
    """

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedTexts.of(texts)
        scores = predict_chain(
            model.links,
            _build_presence_matrix(words, _hash_word_features(words), model.vocabulary),
        )
        flags = (scores >= threshold) & (np.diff(words.offsets) > 0)[:, None]
        columns = {}
        for i, name in enumerate(model.categories):
            columns |= {name: flags[:, i], f"{name}_score": scores[:, i]}
        return columns

    fields_ddl = ", ".join(
        f"`{name}` boolean, `{name}_score` double" for name in model.categories
    )
    return with_struct_fields(docs, map_text_batches(predict, fields_ddl, col("text")))


def _limit_training_sample(
    examples: DataFrame,
    num_categories: int,
    max_entries: int,
    config: ChainTrainingConfig,
) -> tuple[DataFrame, DataFrame]:
    """Downsample until the selected features occur at most ``max_entries`` times; return the sample and features."""
    fraction = 1.0
    while True:
        sample = examples.filter(
            pmod(xxhash64("doc_id", lit(1)), 2**53) < int(fraction * 2**53)
        )
        selected_features = checkpoint_and_free_shuffle(
            select_features(sample, num_categories, config)
        )
        num_entries = (
            selected_features.select("feature", "examples")
            .distinct()
            .agg(F.sum("examples"))
            .first()[0]
            or 0
        )
        if num_entries <= max_entries:
            return sample, selected_features
        fraction *= min(0.9, max(0.5, max_entries / num_entries))


def _build_feature_selections(
    selected_features: DataFrame, vocabulary: np.ndarray
) -> FeatureSelections:
    features, categories, folds = (
        column.to_numpy()
        for column in selected_features.drop("examples").toArrow().columns
    )
    selections = defaultdict(lambda: np.zeros(0, np.int64))
    for category, fold in set(zip(categories.tolist(), folds.tolist())):
        fold_features = features[(categories == category) & (folds == fold)]
        selections[category, fold] = np.searchsorted(vocabulary, np.sort(fold_features))
    return selections


def _collect_sample(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Collect the examples with features mapped to ``vocabulary`` indices, dropping out-of-vocabulary features."""

    def index_features(feature_lists: pa.Array) -> pa.Array:
        features, offsets = flatten_lists(feature_lists)
        in_vocabulary, indices = find_sorted(vocabulary, features)
        return to_list_array(
            indices.astype(np.int32), lengths_to_offsets(in_vocabulary)[offsets]
        )

    return (
        examples.withColumn(
            "features", arrow_udf(index_features, "array<int>")("features")
        )
        .toArrow()
        .sort_by("doc_id")
    )


def _extract_features(texts: pa.Array) -> dict[str, pa.Array]:
    words = TokenizedTexts.of(texts)
    features = _hash_word_features(words)
    vocabulary = np.unique(features)
    matrix = _build_presence_matrix(words, features, vocabulary)
    offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=matrix.count))
    return {"features": to_list_array(vocabulary[matrix.features], offsets)}


def _hash_word_features(words: TokenizedTexts) -> np.ndarray:
    """Hash the normalised form, prefix and suffix of each distinct word, returning one row per feature type."""
    normalised = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    prefixes = pc.utf8_slice_codeunits(normalised, 0, _STEM_CHARACTERS)
    suffixes = pc.utf8_slice_codeunits(words.vocabulary, -_ENDING_CHARACTERS)
    dict_arrays = (
        column.dictionary_encode() for column in (normalised, prefixes, suffixes)
    )
    hashes = np.array(
        [
            hash_strings(array.dictionary)[array.indices.to_numpy()]
            for array in dict_arrays
        ]
    )
    return hashes.view(np.int64) ^ np.arange(len(hashes))[:, None]


def _build_presence_matrix(
    words: TokenizedTexts, features: np.ndarray, vocabulary: np.ndarray
) -> SparseBinaryMatrix:
    """Build a sparse binary matrix marking which ``vocabulary`` features occur in each text."""
    in_vocabulary, indices = find_sorted(vocabulary, features.ravel())
    feature_ids = np.full(features.size, -1)
    feature_ids[in_vocabulary] = indices
    row_ids = offsets_to_row_ids(words.offsets)
    num_columns = max(1, len(vocabulary))
    ids_by_type = (ids[words.ids] for ids in feature_ids.reshape(features.shape))
    flat_indices = np.sort(
        np.concatenate(
            [row_ids[ids >= 0] * num_columns + ids[ids >= 0] for ids in ids_by_type]
        )
    )
    return SparseBinaryMatrix(
        *np.divmod(flat_indices[change_mask(flat_indices)], num_columns),
        len(words.offsets) - 1,
    )
