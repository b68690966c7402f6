"""Vectorised byte-level pre-tokenization, which splits UTF-8 text into words.

A word is a run of letters, digits or other symbols, with an optional leading space. Whitespace also forms runs,
but its last character is split off when non-whitespace follows. Each contraction suffix is a separate word.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# English contraction suffixes that byte-level tokenizers split from the surrounding letters.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# One sample per character class: letter, digit, other symbol, whitespace. The class id is the index in this string.
_EXAMPLES = "a1!\n"
_WHITE, _UNSEEN = 3, 4


class WordSplitter:
    """Pre-tokenizer that caches character classes from ``tokenizers``, so both use the same Unicode version."""

    def __init__(self) -> None:
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._learn(np.arange(0x80))

    def word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, plus the end position. No word crosses ``bounds``, which includes both ends."""
        classes = self._byte_kinds(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        is_start = is_boundary.copy()
        is_whitespace = classes == _WHITE
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        while (is_continuation := data[last_whitespace] >> 6 == 2).any():
            last_whitespace -= is_continuation
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i in range(1, len(suffix)):
                matches = matches[~is_boundary[matches + i]]
                matches = matches[data[matches + i] == suffix[i]]
            is_start[matches + 1], is_start[matches + len(suffix)] = False, True
        return is_start

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(code_points)
        classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            self._kinds[code_point] = next(
                i
                for i, sample in enumerate(_EXAMPLES)
                if len(split(sample + chr(code_point))) == 1
            )

    def __reduce__(self) -> tuple:
        return type(self), ()
