"""Speculative tokenization by greedy longest match."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from roomsweep.llm.bpe.tables import IntHashTable

# Sentinel that replaces the first byte of the next word, so that matches cannot cross a word boundary.
_WORD_END = 256
_BYTE_BITS = 9


class TokenTrie:
    """Trie over ``tokens``, an id-to-bytes mapping that must include every single byte. Nodes 0-255 are those bytes."""

    def __init__(self, tokens: Mapping[int, bytes]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for token in tokens.values():
            node = token[0]
            for byte in token[1:]:
                node = edges.setdefault(node << _BYTE_BITS | byte, 256 + len(edges))
            terminal_nodes.append(node)
        self._edges = IntHashTable(
            np.fromiter(edges, np.int64), np.fromiter(edges.values(), np.int32), -1
        )
        self._ids = np.full(256 + len(edges), -1, np.int32)
        self._lengths = np.zeros(256 + len(edges), np.int32)
        self._ids[terminal_nodes], self._lengths[terminal_nodes] = list(tokens), list(
            map(len, tokens.values())
        )

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words greedily and return the start position and id of each token."""
        nodes = self._longest_matches(data, offsets)
        jumps = np.append(np.arange(len(data)) + self._lengths.take(nodes), len(data))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        # Pointer doubling: even a word with millions of tokens needs only about 20 iterations.
        while not is_start[targets := jumps.compress(is_start)].all():
            is_start[targets], jumps = True, jumps.take(jumps)
        positions = np.flatnonzero(is_start[:-1])
        return positions, self._ids.take(nodes.take(positions))

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the node of the longest token starting at each byte. All trie traversals advance in lockstep."""
        symbols = np.append(data.astype(np.int16), np.int16(_WORD_END))
        symbols[offsets] = _WORD_END
        longest = data.astype(np.int32)
        starts = np.arange(len(data))
        nodes = longest
        depth = 1
        while len(starts):
            nodes = self._edges.get(
                nodes.astype(np.int64) << _BYTE_BITS | symbols[depth:].take(starts)
            )
            active = np.flatnonzero(nodes >= 0)
            starts = starts.take(active)
            nodes = nodes.take(active)
            depth = depth + 1
            matched = np.flatnonzero(self._ids.take(nodes) >= 0)
            longest[starts.take(matched)] = nodes.take(matched)
        return longest
