"""Quality filters based on word statistics and compression ratio bands.

Prose of a given length has a predictable compression ratio. Text far below that band is repetitive, and text
above it is noise such as encoded binary data. A whole-text ratio can hide a mix of both, so fixed-size chunks
are also checked against the band for the chunk length.

The default bands accept any kind of prose. ``fit_bands`` narrows them to the distribution of a specific corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, octet_length

from roomsweep.llm.arrays import lengths_to_offsets, offsets_to_row_ids, row_sums
from roomsweep.llm.frames import with_struct_fields
from roomsweep.llm.words import TokenizedTexts, to_utf8_bytes, map_text_batches

SYMBOLS = b"#*$%&|<>"

Bands = tuple[tuple[float, float, float], ...]

# (length in bytes, min ratio, max ratio) for prose compressed at zstandard level 3.
# The frame header makes very short texts grow when compressed, so they effectively have no upper bound.
PROSE_BANDS = (
    (64, 0.45, 10.0),
    (256, 0.35, 1.05),
    (512, 0.31, 0.90),
    (1024, 0.28, 0.785),
    (4096, 0.22, 0.70),
    (65536, 0.15, 0.66),
    (1048576, 0.10, 0.64),
)

# Two buckets per doubling of length, up to the 2 GB maximum text size.
_NUM_LENGTH_BUCKETS = 63

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reason string, compression_ratio double, n_chunks bigint, n_odd_chunks bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Bounds between rows of ``bands`` are interpolated linearly in log length.

    Whole texts must also fall within ``fitted_bands``, if set.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    bands: Bands = PROSE_BANDS
    fitted_bands: Bands = ()
    compression_level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio allowed at each length."""
        return _interpolate_limits(self.bands, lengths)

    def text_band(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ratio bounds for whole texts: the intersection of the fixed and fitted bands."""
        fixed = self.band(lengths)
        fitted = _interpolate_limits(self.fitted_bands or self.bands, lengths)
        return np.maximum(fixed[0], fitted[0]), np.minimum(fixed[1], fitted[1])


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 3.0,
    min_distinct_lengths: int = 40,
) -> QualityRules:
    """Return ``rules`` with bands fitted to ``docs``, extending ``iqr_multiplier`` IQRs beyond the quartiles.

    Texts are bucketed by length, with two buckets per doubling. Each distinct length has equal weight within its
    bucket, so a large cluster of duplicates or near-duplicates barely shifts the quartiles. Buckets with fewer
    than ``min_distinct_lengths`` distinct lengths are not narrowed, so small or empty input has no effect. Only
    a histogram is collected to the driver.
    """

    def compute_compressed_sizes(texts: pa.Array) -> dict[str, np.ndarray]:
        compress = zstandard.ZstdCompressor(level=rules.compression_level).compress
        return {
            "size": np.array([len(compress(text)) for text in to_utf8_bytes(texts)])
        }

    compressed_size = map_text_batches(
        compute_compressed_sizes, "size bigint", col("text")
    )["size"]
    length = octet_length("text")
    histogram = (
        docs.filter(length > 0)
        .select(
            length.alias("length"), F.round(compressed_size / length, 3).alias("ratio")
        )
        .groupBy("length", "ratio")
        .count()
        .withColumn(
            "weight", col("count") / F.sum("count").over(Window.partitionBy("length"))
        )
        .groupBy(F.round(2 * log2("length")).alias("class"), "ratio")
        .agg(F.sum(col("weight").cast("decimal(20, 12)")).cast("double"))
        .toArrow()
    )
    buckets, ratios, weights = (column.to_numpy() for column in histogram.columns)
    fitted = []
    for bucket in range(_NUM_LENGTH_BUCKETS):
        in_bucket = buckets == bucket
        bucket_length = 2 ** (bucket / 2)
        bounds = rules.band(bucket_length)
        if round(weights[in_bucket].sum()) >= min_distinct_lengths:
            q1, q3 = np.quantile(
                ratios[in_bucket],
                [0.25, 0.75],
                weights=weights[in_bucket],
                method="inverted_cdf",
            )
            # Floor the IQR at the random variation expected even among texts from a single source.
            iqr = max(q3 - q1, 0.01, 0.5 / bucket_length**0.5)
            bounds = q1 - iqr_multiplier * iqr, q3 + iqr_multiplier * iqr
        fitted.append((bucket_length, *map(float, bounds)))
    return replace(rules, fitted_bands=tuple(fitted))


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail result for each document, without a shuffle.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a window of ``window_words`` words that occurs more than once in the text;
    * ``base_failed``: whether the text has too few words or too many repeated words;
    * ``compression_ratio``, ``n_chunks`` and ``n_odd_chunks`` (chunks outside their band);
    * ``kept`` and, for rejected rows, the first failed check as ``reason``: ``too_short``, ``repeated_words``,
      ``repetitive``, ``incompressible`` or ``odd_chunks``.

    Null text is treated as empty, so it is too short and has a null ratio. Rows are evaluated independently,
    including duplicates, and empty input returns an empty DataFrame. Ratio bounds are inclusive. Each text needs
    about 20 bytes of memory per input byte.
    """
    return with_struct_fields(docs, _quality_metrics_column(rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    return docs.filter(_quality_metrics_column(rules)["kept"])


def _interpolate_limits(
    bands: Bands, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    knots, min_ratios, max_ratios = np.array(bands).T
    log_lengths = np.log(np.maximum(lengths, 1))
    knots = np.log(knots)
    return np.interp(log_lengths, knots, min_ratios), np.interp(
        log_lengths, knots, max_ratios
    )


def _quality_metrics_column(rules: QualityRules) -> Column:
    return map_text_batches(
        lambda texts: _compute_quality_metrics(texts, rules),
        _METRICS_SCHEMA,
        col("text"),
    )


def _compute_quality_metrics(texts: pa.Array, rules: QualityRules) -> dict:
    words = TokenizedTexts.of(texts)
    utf8_texts = to_utf8_bytes(texts)
    n_words = np.diff(words.offsets)
    n_repeat_words = row_sums(
        _repeated_window_mask(words, rules.window_words), words.offsets
    )
    ratios, chunk_ratios, chunk_offsets = _compression_ratios(utf8_texts, rules)
    min_ratios, max_ratios = rules.text_band(
        np.array([len(text) for text in utf8_texts])
    )
    min_chunk_ratio, max_chunk_ratio = rules.band(rules.chunk_bytes)
    n_chunks = np.diff(chunk_offsets)
    n_odd_chunks = row_sums(
        (chunk_ratios < min_chunk_ratio) | (chunk_ratios > max_chunk_ratio),
        chunk_offsets,
    )

    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": n_odd_chunks > rules.max_odd_chunk_share * n_chunks,
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    return {
        "n_words": n_words,
        "word_chars": row_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in utf8_texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in utf8_texts]),
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": reasons == "",
        "reason": pa.array(reasons, mask=reasons == ""),
        "compression_ratio": pa.array(ratios, mask=np.isnan(ratios)),
        "n_chunks": n_chunks,
        "n_odd_chunks": n_odd_chunks,
    }


def _compression_ratios(
    texts: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-text ratios, the per-chunk ratios and each text's offset into the chunk ratios.

    Texts no longer than one chunk have no chunks. The last chunk overlaps the previous one as needed to be full size.
    """
    compress = zstandard.ZstdCompressor(level=rules.compression_level).compress
    chunk_size = rules.chunk_bytes
    ratios, chunk_ratios, chunk_counts = [], [], []
    for text in texts:
        starts = (
            [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
            if len(text) > chunk_size
            else []
        )
        ratios.append(len(compress(text)) / len(text) if text else np.nan)
        chunk_ratios += [
            len(compress(text[start : start + chunk_size])) / chunk_size
            for start in starts
        ]
        chunk_counts.append(len(starts))
    return (
        np.array(ratios),
        np.array(chunk_ratios),
        lengths_to_offsets(np.array(chunk_counts)),
    )


def _repeated_window_mask(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Return a mask of words covered by a window that repeats within its text. Windows are compared word by word."""
    row_ids = offsets_to_row_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(row_ids)) + window_size <= words.offsets[row_ids + 1]
    )
    group_ids = row_ids[starts]
    for step in range(window_size):
        prefix_keys = group_ids * len(words.vocabulary) + words.ids[starts + step]
        _, group_ids, group_sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    mask = np.zeros(len(row_ids), bool)
    mask[starts[:, None] + np.arange(window_size)] = True
    return mask


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
