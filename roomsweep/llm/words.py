"""Whitespace tokenization of text batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roomsweep.llm.arrays import change_mask, lengths_to_offsets

# Processing takes tens of bytes of memory per byte of text, so batches are handled in slices of this size.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts. ``ids`` index into ``vocabulary``; text i starts at ``offsets[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text offsets. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), lengths_to_offsets(non_empty)[offsets]


def to_utf8_bytes(strings: pa.Array) -> list[bytes]:
    """Encode strings as UTF-8, treating nulls as empty strings."""
    return (
        strings.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column. Texts are never split."""
    for batch in batches:
        yield from (batch[rows] for rows in _slice_texts(batch["text"], target_bytes))


def map_text_batches(
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    text: Column,
) -> Column:
    """Apply ``func`` to ``text`` one slice at a time, returning a struct column with the given ``schema``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            pa.record_batch(func(texts[rows])).to_struct_array()
            for rows in _slice_texts(texts, SLICE_BYTES)
        )
        return pa.concat_arrays(list(chunks))

    return arrow_udf(process_batch, schema)(text)


def slice_by_size(lengths: pa.Array, target_size: int) -> list[slice]:
    """Return slices of consecutive rows whose ``lengths`` sum to about ``target_size``. Nulls count as 0."""
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(change_mask(starts // target_size)).tolist(),
        len(lengths),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def _slice_texts(texts: pa.Array, target_bytes: int) -> list[slice]:
    return slice_by_size(pc.binary_length(texts), target_bytes)
