"""SentencePiece codec for batch-encoding texts."""

from __future__ import annotations

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from roomsweep.llm.arrays import binary_column, lengths_to_offsets, take_rows
from roomsweep.llm.sections import encode_in_sections
from roomsweep.llm.spelling import Spelling

# SentencePiece's whitespace marker.
_SPACE = "▁"

_WORD_END = re.compile(rb"[^ ](?= (?s:.))")
_NOWHERE = re.compile(rb"(?!)")


class PieceCodec:
    """Encoder for a serialised SentencePiece ``model``, which must add a prefix space to each text.

    If no piece contains a space after a non-space character, a word's encoding is independent of its context, so
    each batch is deduplicated by word before encoding. Otherwise whole texts are encoded. A text can be split at
    the end of any ``seam`` match without changing its tokens.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(self._processor.get_piece_size()))
        tokens = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(_SPACE, " ").encode()
            )
            for piece, is_byte in zip(
                self._processor.id_to_piece(ids), self._processor.is_byte(ids)
            )
        ]
        self.spelling = Spelling(tokens)
        self.by_word = not any(b" " in token.lstrip(b" ") for token in tokens)
        self.seam = _WORD_END if self.by_word else _NOWHERE
        if not tokens[self._processor.encode("a")[0]].startswith(b" "):
            raise ValueError(
                "The SentencePiece model must put a space before each text"
            )

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        """Load a codec from a local model file."""
        return cls(Path(path).read_bytes())

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Each text must already include its prefix space."""
        return encode_in_sections(self._encode_section, prefixed_texts, self.seam)

    def _encode_section(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_start = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_start[offsets] = True
        if self.by_word:
            # Keep a text's trailing space with the previous word, since the model emits no tokens for empty input.
            is_start[1:-1] |= is_space[1:] & ~is_space[:-1] & ~is_start[2:]
        word_offsets = np.flatnonzero(is_start)
        words = binary_column(data, word_offsets).dictionary_encode()
        unprefixed = (
            pc.binary_replace_slice(words.dictionary, 0, 1, b"")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = self._processor.encode(unprefixed, num_threads=1)
        id_offsets = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        ids, id_offsets = take_rows(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            id_offsets,
            words.indices,
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]
