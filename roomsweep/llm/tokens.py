"""Encode batches of texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roomsweep.llm.arrays import binary_column, flatten_bytes
from roomsweep.llm.words import TokenizedTexts, to_utf8_bytes

TOKEN_DTYPE = np.dtype("<u4")

# ASCII punctuation, excluding characters that can end a contraction or a special token.
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
# Words of Latin-1 letters, which are unchanged by Unicode normalisation in both upper and lower case.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level representation of each non-ASCII Latin-1 letter.
_BYTE_LEVEL_ENCODINGS = {
    code: ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(code))[0][0]
    for code in range(0xC0, 0x100)
}
_PROBE_TEXT = ' The  QUICK, brown\tfox\'s "Île"... ran 42km!?\r\n\nÜber café; end. '
_MAX_CACHED_WORDS = 400_000
_TEXTS_PER_CALL = 4096


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding. Null is treated as an empty text.

    A byte-level tokenizer that drops whitespace, lowercases and splits letters from punctuation encodes a word the
    same way in any context. In that case words are looked up in a bounded cache and only misses are tokenized, with
    plain words passed directly to the model. A probe text detects such tokenizers; all others encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition, self._cache = tokenizer_json, {}
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = pa.array([_PROBE_TEXT])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        encodings_match = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )
        # Calling the model directly bypasses added tokens, so none may be able to occur inside a plain word.
        self.by_word = encodings_match and not any(
            token.content.isalpha() for token in added_tokens
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            pa.array(self._tokenize(to_utf8_bytes(texts)), pa.large_binary())
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        prefixes = pc.ascii_rtrim(words.vocabulary, _PUNCTUATION)
        prefixes = pc.if_else(
            pc.match_substring_regex(prefixes, _PLAIN_WORD_PATTERN), prefixes, ""
        )
        prefix_ids = self._look_up(pc.utf8_lower(prefixes), self._tokenize_letters)
        suffix_ids = self._look_up(
            _strip_prefixes(words.vocabulary, prefixes), self._tokenize
        )
        encoded = pc.binary_join_element_wise(prefix_ids, suffix_ids, b"")
        ids, offsets = _flatten_token_ids(
            encoded.cast(pa.large_binary()).take(words.ids)
        )
        return ids, offsets[words.offsets]

    def _look_up(
        self, words: pa.Array, tokenize: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        dict_array = words.dictionary_encode()
        keys = to_utf8_bytes(dict_array.dictionary)
        values = list(map(self._cache.get, keys))
        cache_misses = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(cache_misses, tokenize([keys[i] for i in cache_misses])):
            values[i] = value
            # Frequent words tend to appear early, so stop inserting when the cache is full instead of evicting.
            if len(self._cache) < _MAX_CACHED_WORDS and len(keys[i]) <= 32:
                self._cache[keys[i]] = value
        return pa.array(values, pa.binary()).take(dict_array.indices)

    def _tokenize_letters(self, words: list[bytes]) -> list[bytes]:
        """Tokenize plain lowercase words directly with the model.

        They need no normalisation or pre-tokenization, which would cost twice as much as the model itself.
        """
        tokenized = map(
            self._tokenizer.model.tokenize,
            (word.decode().translate(_BYTE_LEVEL_ENCODINGS) for word in words),
        )
        return [
            np.array([token.id for token in tokens], TOKEN_DTYPE).tobytes()
            for tokens in tokenized
        ]

    def _tokenize(self, texts: list[bytes]) -> list[bytes]:
        packed_ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            packed_ids += [
                np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings
            ]
        return packed_ids


def _strip_prefixes(words: pa.Array, prefixes: pa.Array) -> pa.Array:
    """Return the bytes of each word with its prefix removed."""
    data, offsets = flatten_bytes(words)
    split_points = np.column_stack(
        [offsets[:-1], offsets[:-1] + pc.binary_length(prefixes).to_numpy()]
    ).ravel()
    parts = binary_column(data, np.append(split_points, offsets[-1]))
    return parts.take(np.arange(1, len(parts), 2))


def _flatten_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
