"""Align two tokenisations of the same bytes for a batch of texts."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomsweep.llm.alignment.pieces import PieceCodec
from roomsweep.llm.arrays import (
    binary_column,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from roomsweep.llm.bpe import ByteLevelCodec
from roomsweep.llm.sections import Tokens, concat_section_tokens, split_into_sections

ID_BITS = 20
ALIGNMENT_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, groups string, n_groups bigint, n_links bigint"
)

# Separator after an id in the ``groups`` string: within a side, after side A, after side B, and at the end.
_SEPARATORS = (",", "|", ";", "")


class Aligner:
    """Aligns a byte-level BPE model ``a`` with a SentencePiece model ``b``. Texts get a leading space for both."""

    def __init__(self, a: ByteLevelCodec, b: PieceCodec) -> None:
        self.a = a
        self.b = b
        vocab_size = max(len(a.spelling.lengths), len(b.spelling.lengths))
        if vocab_size > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids")
        self._labels = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(vocab_size)
                for separator in _SEPARATORS
            ]
        )
        self._seam = re.compile(b"(?=%b)%b" % (a.seam.pattern, b.seam.pattern))

    @classmethod
    def from_files(cls, a_path: str, b_path: str) -> Aligner:
        """Load a ``tokenizer.json`` and a SentencePiece model. Special tokens in a text are treated as plain text."""
        return cls(
            ByteLevelCodec.from_file(a_path, plain_specials=True),
            PieceCodec.from_file(b_path),
        )

    def align(self, texts: pa.Array) -> list[Alignment]:
        """Return one alignment per section of the texts. Splits are token boundaries on both sides, so no group spans one.

        A text gets no tokens if it is null or empty, or if any section fails to round-trip through either tokenizer.
        """
        texts = texts.cast(pa.binary()).fill_null(b"")
        codecs = (self.a, self.b)
        prefixed = pc.if_else(
            pc.equal(texts, b""), b"", pc.binary_replace_slice(texts, 0, 0, b" ")
        )
        encoded, is_lossless = deque(), np.ones(len(texts), bool)
        for section in starmap(
            binary_column, split_into_sections(prefixed, self._seam)
        ):
            encoded.append([codec.encode(section) for codec in codecs])
            for codec, tokens in zip(codecs, encoded[-1]):
                is_lossless &= pc.equal(
                    codec.spelling.joined(*tokens), section
                ).to_numpy(zero_copy_only=False)
        return [
            self._side_by_side(encoded.popleft(), is_lossless)
            for _ in range(len(encoded))
        ]

    def columns(
        self, sections: Sequence[Alignment]
    ) -> dict[str, pa.Array | np.ndarray]:
        """Build the ``ALIGNMENT_SCHEMA`` columns, with one row per text."""
        n_links = np.diff(sum(section.offsets for section in sections))
        groups = bytearray()
        offsets = 0
        remaining_links = n_links
        for section in sections:
            section_links = np.diff(section.offsets)
            remaining_links = remaining_links - section_links
            data, starts = self._written_groups(
                section.a, section.b, (section_links > 0) & (remaining_links == 0)
            )
            groups += data.data
            offsets += starts
        return {
            "a_ids": to_list_array(
                *concat_section_tokens(
                    (section.a.ids, section.a.offsets) for section in sections
                )
            ),
            "b_ids": to_list_array(
                *concat_section_tokens(
                    (section.b.ids, section.b.offsets) for section in sections
                )
            ),
            "groups": binary_column(np.frombuffer(groups, np.uint8), offsets).view(
                pa.string()
            ),
            "n_groups": sum(section.group_counts() for section in sections),
            "n_links": n_links,
        }

    def _side_by_side(
        self, encoded: Sequence[Tokens], is_lossless: np.ndarray
    ) -> Alignment:
        sides, byte_offsets = [], []
        for codec, (ids, offsets) in zip((self.a, self.b), encoded):
            sides.append(
                (
                    ids.compress(np.repeat(is_lossless, np.diff(offsets))),
                    lengths_to_offsets(np.diff(offsets) * is_lossless),
                )
            )
            byte_offsets.append(
                lengths_to_offsets(codec.spelling.lengths.take(sides[-1][0]))
            )
        text_offsets = byte_offsets[0][sides[0][1]]
        end_masks = np.zeros((2, text_offsets[-1] + 1), bool)
        for end_mask, token_offsets in zip(end_masks, byte_offsets):
            end_mask[token_offsets[1:]] = True
        boundaries = np.flatnonzero(end_masks[0] | end_masks[1])
        a, b = (
            TokenizedSide(*side, end_mask.take(boundaries))
            for side, end_mask in zip(sides, end_masks)
        )
        return Alignment(a, b, np.searchsorted(boundaries, text_offsets, "right"))

    def _written_groups(
        self, a: TokenizedSide, b: TokenizedSide, is_last_section: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Serialise the groups by interleaving the ids of both sides, each followed by its separator."""
        group_end_masks = b.ends.compress(a.ends), a.ends.compress(b.ends)
        sizes = np.column_stack(
            [np.diff(np.flatnonzero(mask), prepend=-1) for mask in group_end_masks]
        ).ravel()
        is_side_b = np.repeat(np.arange(len(sizes)) & 1 > 0, sizes)
        offsets = a.offsets + b.offsets
        label_indices = np.empty(offsets[-1], np.int32)
        label_indices[np.flatnonzero(~is_side_b)] = (
            a.ids * len(_SEPARATORS) + group_end_masks[0]
        )
        label_indices[np.flatnonzero(is_side_b)] = b.ids * len(
            _SEPARATORS
        ) + group_end_masks[1] * np.int32(2)
        label_indices[offsets[1:][is_last_section] - 1] += 1
        data, starts = flatten_bytes(self._labels.take(label_indices))
        return data, starts[offsets]


@dataclass(frozen=True)
class TokenizedSide:
    """One side's token ``ids``, per-text ``offsets`` into them, and an ``ends`` mask of the links that end a token."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    def linked_ids(self) -> np.ndarray:
        """Return this side's token id for each link."""
        return self.ids.take(np.cumsum(self.ends) - self.ends)


@dataclass(frozen=True)
class Alignment:
    """The *links* formed by splitting the bytes at both sides' token boundaries. Text i starts at link ``offsets[i]``."""

    a: TokenizedSide
    b: TokenizedSide
    offsets: np.ndarray

    def group_counts(self) -> np.ndarray:
        """Count the groups in each text, i.e. the links that end a token on both sides."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.a.ends & self.b.ends), self.offsets)
        )
