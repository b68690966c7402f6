"""Tokenise very long texts in sections, so that working memory does not grow with text length."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from roomsweep.llm.arrays import flatten_bytes

SECTION_BYTES = 2 << 20

Tokens = tuple[np.ndarray, np.ndarray]


def encode_in_sections(
    encode: Callable[[np.ndarray, np.ndarray], Tokens],
    texts: pa.Array,
    boundary_pattern: re.Pattern,
) -> Tokens:
    """Apply ``encode`` to each section from ``split_into_sections`` and return the token ids and per-text offsets."""
    return concat_section_tokens(
        starmap(encode, split_into_sections(texts, boundary_pattern))
    )


def concat_section_tokens(sections: Iterable[Tokens]) -> Tokens:
    """Merge per-section token ids and offsets into those of the complete texts."""
    ids, section_offsets = zip(*sections)
    return np.concatenate(ids), sum(section_offsets)


def split_into_sections(
    texts: pa.Array, boundary_pattern: re.Pattern
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield consecutive byte ranges of the texts, each with offsets for all texts. Texts outside a range are empty.

    A text is split only at the end of a ``boundary_pattern`` match, so the pattern must match only where splitting
    does not change the tokens. A span without a match is never split.
    """
    data, offsets = flatten_bytes(texts)
    for start, end in pairwise(
        [0, *_find_split_points(data, offsets, boundary_pattern), len(data)]
    ):
        yield data[start:end], offsets.clip(start, end) - start


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, boundary_pattern: re.Pattern
) -> Iterator[int]:
    """Yield the byte offsets to split at. The last section may be 1.5x the target size to avoid a tiny remainder."""
    split_point = 0
    while len(data) - split_point > 1.5 * SECTION_BYTES:
        search_start = split_point + SECTION_BYTES
        text_end = int(offsets[np.searchsorted(offsets, search_start)])
        match = boundary_pattern.search(data.data, search_start, text_end)
        split_point = match.end() if match else text_end
        yield split_point
