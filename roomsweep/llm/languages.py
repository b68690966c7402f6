"""Language identification using a mixture model over languages (Lui, Lau and Baldwin, 2014).

Each word is modelled as drawn from one of the text's languages, with a likelihood computed from its byte
n-grams. Expectation-maximisation estimates the language proportions of each text. Starting from the best single
language, others are added greedily in descending order of proportion while the refitted log likelihood improves
by more than a penalty. Training counts the n-grams of all training texts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roomsweep.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_ids,
)
from roomsweep.llm.frames import with_struct_fields
from roomsweep.llm.words import TokenizedTexts, map_text_batches, rebatch_by_text_size
from roomsweep.session import broadcast_value

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

_NGRAM_ORDERS = (2, 3, 4)
_PSEUDO_COUNT = 0.5
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language priors (fraction of training documents) and log probabilities of each n-gram hash bucket."""

    languages: tuple[str, ...]
    priors: np.ndarray
    log_probabilities: np.ndarray
    bucket_bits: int


@dataclass(frozen=True)
class MixtureInferenceConfig:
    """An additional language must improve the log likelihood of n words by ``penalty + log(n) + word_penalty * n``.

    A single word penalises a language by at most a factor of ``1 / floor``, which limits the impact of names and
    loanwords. Expectation-maximisation stops when every proportion changes by less than ``tolerance``.
    """

    penalty: float = 6.0
    word_penalty: float = 0.02
    floor: float = 1e-4
    tolerance: float = 1e-2


def train_language_model(docs: DataFrame, bucket_bits: int = 16) -> LanguageModel:
    """Train on the ``text`` of all rows with a non-null ``lang``. Duplicate rows are counted each time.

    Counts are collected to the driver at 16 bytes per language and bucket. Raises ``ValueError`` if they would
    exceed ``MAX_MODEL_BYTES``, which by default means more than 256 languages.
    """
    labelled = docs.select("lang", "text").dropna(subset="lang")
    max_languages = MAX_MODEL_BYTES // (16 << bucket_bits)
    language_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages; lower bucket_bits")
    languages = tuple(language_counts["lang"].to_pylist())
    doc_counts = language_counts["count"].to_numpy()

    cell_counts = (
        labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, languages, bucket_bits),
            "cell bigint, count double",
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << bucket_bits))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + _PSEUDO_COUNT * (seen.sum() + 1)
    # Give unseen n-grams the same probability in every language, so they do not favour the one with the least data.
    unseen_probability = _PSEUDO_COUNT / totals.max(initial=10 << bucket_bits)
    log_probabilities = np.log(
        np.where(seen, (counts + _PSEUDO_COUNT) / totals, unseen_probability)
    ).astype(np.float32)
    return LanguageModel(
        languages, doc_counts / max(1, doc_counts.sum()), log_probabilities, bucket_bits
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    config: MixtureInferenceConfig = MixtureInferenceConfig(),
) -> DataFrame:
    """Add the ``languages`` detected in each full text with their shares of its words, in descending order.

    ``lang_pred`` is the top language, with ties broken by name. ``score`` is the confidence in that prediction:
    the product of its share, its posterior against the unselected languages, and the fraction of words that some
    known language explains better than noise. Unknown scripts and gibberish therefore score low.

    Null texts and texts without letters get no languages, ``und`` and a score of 0, as do all texts if the model is
    empty. Only ``text`` is read, and rows are processed independently using tens of bytes of memory per input
    byte. Empty input produces empty output.
    """
    broadcast_model = broadcast_value(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        map_text_batches(
            lambda texts: _identify_batch(texts, broadcast_model.value, config),
            _RESULT_SCHEMA,
            col("text"),
        ),
    )


def infer_mixture(
    likelihoods: np.ndarray, config: MixtureInferenceConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected languages and their shares in descending order, given a word-by-language likelihood matrix."""
    log_likelihoods = np.log(likelihoods).sum(axis=0)
    selected = [int(log_likelihoods.argmax())]
    shares = np.ones(1)
    best_log_likelihood = log_likelihoods.max()
    penalty = (
        config.penalty
        + math.log(len(likelihoods))
        + config.word_penalty * len(likelihoods)
    )
    for language in np.argsort(
        -_estimate_proportions(likelihoods, config.tolerance), kind="stable"
    ).tolist():
        if language in selected:
            continue
        candidate_likelihoods = likelihoods[:, [*selected, language]]
        candidate_shares = _estimate_proportions(
            candidate_likelihoods, config.tolerance
        )
        candidate_log_likelihood = np.log(
            candidate_likelihoods @ candidate_shares
        ).sum()
        if candidate_log_likelihood - penalty <= best_log_likelihood:
            break
        selected = [*selected, language]
        shares = candidate_shares
        best_log_likelihood = candidate_log_likelihood
    order = np.argsort(-shares, kind="stable")
    return np.array(selected)[order], shares[order]


def _estimate_proportions(likelihoods: np.ndarray, tolerance: float) -> np.ndarray:
    """Estimate language shares by expectation-maximisation, updating each to its mean posterior over the words."""
    num_words, num_languages = likelihoods.shape
    shares = np.full(num_languages, 1 / num_languages)
    max_change = 1.0
    while max_change >= tolerance:
        previous_shares = shares
        shares = (
            shares * (np.reciprocal(likelihoods @ shares) @ likelihoods) / num_words
        )
        max_change = abs(shares - previous_shares).max()
    return shares


def _identify_batch(
    texts: pa.Array, model: LanguageModel, config: MixtureInferenceConfig
) -> dict:
    words = _extract_normalized_words(texts)
    likelihoods, non_noise_probs = _compute_word_likelihoods(
        words.vocabulary, model, config.floor
    )
    mixtures, scores = [], np.zeros(len(texts))
    for row, word_ids in enumerate(np.split(words.ids, words.offsets[1:-1])):
        if not len(word_ids) or not model.languages:
            mixtures.append((np.zeros(0, int), np.zeros(0)))
        else:
            # Treat the priors as one extra word, which can determine the result for very short texts.
            text_likelihoods = np.vstack(
                [model.priors, likelihoods.take(word_ids, axis=0)]
            )
            mixtures.append(infer_mixture(text_likelihoods, config))
            scores[row] = (
                _confidence_score(text_likelihoods, *mixtures[-1])
                * non_noise_probs.take(word_ids).mean()
            )

    names = pa.array([*model.languages, UNDETERMINED])
    selected, shares = (np.concatenate(column) for column in zip(*mixtures))
    entries = pa.StructArray.from_arrays(
        [names.take(selected), shares], ["lang", "share"]
    )
    return {
        "lang_pred": names.take(
            [
                language_ids[0] if len(language_ids) else len(model.languages)
                for language_ids, _ in mixtures
            ]
        ),
        "score": np.minimum(scores, 1),
        "languages": to_list_array(
            entries,
            lengths_to_offsets([len(language_ids) for language_ids, _ in mixtures]),
        ),
    }


def _confidence_score(
    likelihoods: np.ndarray, selected: np.ndarray, shares: np.ndarray
) -> float:
    """Return the primary language's share multiplied by its posterior against the unselected languages."""
    log_likelihoods = np.log(likelihoods).sum(axis=0)
    log_likelihoods[selected[1:]] = -np.inf
    return shares[0] * np.exp(
        log_likelihoods[selected[0]] - np.logaddexp.reduce(log_likelihoods)
    )


def _compute_word_likelihoods(
    vocabulary: pa.Array, model: LanguageModel, floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return word-by-language likelihoods relative to each word's best language, and that language's posterior against noise."""
    log_likelihoods = np.zeros((len(vocabulary), len(model.languages)))
    noise_log_likelihoods = np.zeros(len(vocabulary))
    for word_ids, buckets in _hash_ngrams(vocabulary, model.bucket_bits):
        noise_log_likelihoods -= (
            np.bincount(word_ids, minlength=len(vocabulary))
            * model.bucket_bits
            * math.log(2)
        )
        for language, bucket_log_probs in enumerate(model.log_probabilities):
            log_likelihoods[:, language] += np.bincount(
                word_ids, bucket_log_probs[buckets], len(vocabulary)
            )
    # Each n-gram order covers the whole word, so average their log likelihoods instead of summing them.
    best = log_likelihoods.max(axis=1, initial=-np.inf)
    relative = np.exp((log_likelihoods - best[:, None]) / len(_NGRAM_ORDERS))
    return np.maximum(relative, floor), np.maximum(
        (1 + np.tanh((best - noise_log_likelihoods) / len(_NGRAM_ORDERS) / 2)) / 2,
        floor,
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], languages: tuple[str, ...], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per ``cell``, the flattened (language, bucket) index."""
    counts = np.zeros((len(languages), 1 << bucket_bits))
    for batch in rebatch_by_text_size(batch.sort_by("lang") for batch in batches):
        for language in batch["lang"].unique():
            words = _extract_normalized_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(
                words.ids, minlength=len(words.vocabulary)
            ).astype(float)
            for word_ids, buckets in _hash_ngrams(words.vocabulary, bucket_bits):
                counts[languages.index(language.as_py())] += np.bincount(
                    buckets, word_counts[word_ids], 1 << bucket_bits
                )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Extract the words that contain a letter, lowercased and stripped of leading and trailing punctuation and digits."""
    words = TokenizedTexts.of(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.ids]
    normalized = pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, string.punctuation + string.digits)
    )
    return TokenizedTexts(
        normalized, words.ids[has_letter], lengths_to_offsets(has_letter)[words.offsets]
    )


def _hash_ngrams(
    vocabulary: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the word id and hash bucket of every byte n-gram in the space-padded words."""
    empty, space = pa.array(["", " "], vocabulary.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(empty, vocabulary, empty, space)
    )
    word_ids = offsets_to_row_ids(offsets)
    ngrams = data.astype(np.uint64) + 1
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        ngrams = ngrams[:-1] << 8 | data[order - 1 :]
        if order in _NGRAM_ORDERS:
            valid_starts = np.flatnonzero(
                word_ids[: len(ngrams)] == word_ids[order - 1 :]
            )
            yield word_ids[valid_starts], (
                ngrams[valid_starts] * GOLDEN_GAMMA >> (64 - bucket_bits)
            ).view(np.int64)
