"""Byte-level BPE codec for batch-encoding texts, loaded from a ``tokenizers`` or ``tiktoken`` file."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from roomsweep.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    take_rows,
)
from roomsweep.llm.bpe.matching import TokenTrie
from roomsweep.llm.bpe.merges import NO_TOKEN, MergeTable, infer_merges
from roomsweep.llm.bpe.splitting import WordSplitter
from roomsweep.llm.sections import encode_in_sections
from roomsweep.llm.spelling import Spelling

# Vocabularies store printable Latin-1 bytes as themselves and map all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
)

# A word ends wherever whitespace follows non-whitespace. No UTF-8 whitespace character ends in one of these bytes.
_WORD_END = rb"[!-~\xb0-\xbf](?=[ \t\r\n])"


class ByteLevelCodec:
    """BPE model built from a tokenizer ``definition``. ``plain_specials`` encodes special tokens as ordinary text.

    A text can be split at the end of any ``seam`` match without changing its tokens.

    Raises:
        ValueError: if the tokenizer uses features beyond byte-level pre-tokenization and BPE merges.
    """

    def __init__(self, definition: Mapping, plain_specials: bool = False) -> None:
        _check_supported(definition)
        vocab = definition["model"]["vocab"]
        added = definition["added_tokens"]
        tokens = {
            token_id: entry.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")
            for entry, token_id in vocab.items()
        }
        id_to_bytes = tokens | {
            token["id"]: token["content"].encode() for token in added
        }
        self.spelling = Spelling(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(
            np.array(merges, np.int32).reshape(-1, 3), max(tokens) + 1
        )
        byte_to_id = {
            token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
        }
        if len(byte_to_id) < 256:
            raise ValueError("The vocabulary must have a token for every byte")
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self._trie = TokenTrie(self._reachable(tokens))
        self._splitter = WordSplitter()
        self._added = {
            id_to_bytes[token["id"]]: token["id"]
            for token in added
            if not (plain_specials and token["special"])
        }
        suffixes = (
            token[match.end() :]
            for token in self._added
            for match in re.finditer(_WORD_END, token)
        )
        self.seam = re.compile(
            _WORD_END + b"".join(b"(?!%b)" % re.escape(suffix) for suffix in suffixes)
        )

    @classmethod
    def from_file(cls, path: str, plain_specials: bool = False) -> ByteLevelCodec:
        """Load a codec from a local ``tokenizer.json``."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")), plain_specials)

    @classmethod
    def from_ranks(
        cls, path: str, special_tokens: Mapping[str, int] | None = None
    ) -> ByteLevelCodec:
        """Load a codec from a ``tiktoken`` file of Base64 tokens and ranks, plus optional ``special_tokens`` ids.

        The file does not specify a pre-tokenizer, so it must have been trained with the rules in ``splitting``.
        """
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        byte_to_code_point = {
            byte: code_point for code_point, byte in _NON_PRINTABLE_BYTE_MAP.items()
        }
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(byte_to_code_point): int(rank)
            for token, rank in lines
        }
        added = [
            {"id": token_id, "content": text, "special": True}
            for text, token_id in (special_tokens or {}).items()
        ]
        model = {"vocab": ranks, "merges": list(infer_merges(ranks))}
        return cls(
            {
                "model": model,
                "added_tokens": added,
                "normalizer": None,
                "pre_tokenizer": {"type": "ByteLevel"},
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Texts must be valid UTF-8, and nulls are treated as empty."""
        return encode_in_sections(self._encode_section, texts, self.seam)

    def _encode_section(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        added_starts, added_ends, added_ids = self._find_added(data, offsets)
        is_start = self._splitter.word_starts(
            data, np.concatenate([offsets, added_starts, added_ends])
        )
        is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
        word_offsets = np.flatnonzero(is_start)

        words = binary_column(data, word_offsets).dictionary_encode()
        ids, id_offsets = self.encode_words(*flatten_bytes(words.dictionary))
        # Treat each added token as an extra dictionary entry that encodes to just its own id.
        word_indices = words.indices.to_numpy().copy()
        word_indices[np.searchsorted(word_offsets, added_starts)] = len(
            words.dictionary
        ) + np.arange(len(added_starts))
        id_offsets = np.append(id_offsets, len(ids) + 1 + np.arange(len(added_starts)))
        ids, id_offsets = take_rows(
            np.append(ids, added_ids.astype(np.int32)), id_offsets, word_indices
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Propose tokens for all words, verify every adjacent pair, and re-encode failing words with exact BPE."""
        positions, proposed = self._trie.propose(data, offsets)
        word_ids = offsets_to_row_ids(offsets).take(positions)
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_ids[
                pair_starts[
                    ~self.merges.compatible(
                        proposed[pair_starts], proposed[pair_starts + 1]
                    )
                ]
            ]
        ] = True

        tokens = np.full(len(data), NO_TOKEN, np.int32)
        lengths = np.diff(offsets)
        tokens[positions] = proposed
        fallback_mask = np.repeat(failed, lengths)
        tokens[fallback_mask] = self.merges.merge(
            self._byte_ids.take(data[fallback_mask]), lengths[failed]
        )
        is_token = tokens != NO_TOKEN
        return tokens.compress(is_token), lengths_to_offsets(is_token)[offsets]

    def _reachable(self, tokens: Mapping[int, bytes]) -> dict[int, bytes]:
        """Return the tokens whose bytes merge back into the same token. BPE can never produce the others."""
        data, offsets = flatten_bytes(pa.array(tokens.values(), pa.binary()))
        first_ids = self.merges.merge(self._byte_ids.take(data), np.diff(offsets))[
            offsets[:-1]
        ]
        return {
            token_id: token
            for (token_id, token), first_id in zip(tokens.items(), first_ids.tolist())
            if first_id == token_id
        }

    def _find_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of added tokens in the texts, preferring the longest match at a position."""
        found = []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        if self._added and pattern.search(data.data):
            matches = (
                match
                for span in pairwise(offsets.tolist())
                for match in pattern.finditer(data.data, *span)
            )
            found = [(*match.span(), self._added[bytes(match[0])]) for match in matches]
        return np.array(found, np.int64).reshape(-1, 3).T


def _check_supported(definition: Mapping) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": definition["normalizer"],
        "words other than byte-level ones": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in options},
        **{
            flag: any(token.get(flag) for token in added)
            for flag in ("single_word", "lstrip", "rstrip")
        },
    }
    if any(unsupported.values()):
        raise ValueError(
            f"The tokenizer uses {', '.join(feature for feature, used in unsupported.items() if used)}"
        )
