"""Ranked BPE merge rules: compatibility checks for adjacent tokens, and exact merging."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from roomsweep.llm.arrays import change_mask, lengths_to_offsets, concat_ranges
from roomsweep.llm.bpe.tables import IntHashTable

NO_TOKEN = -1

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Vectorised merging applies one rank per step and can be quadratic in word length, so longer words are chunked.
_STRETCH = 32
# Spans that cannot be chunked and are still unfinished after this many steps fall back to heap-based merging.
_MOST_STEPS = 128


class MergeTable:
    """BPE merge rules. ``merges`` has one row per rank: the left, right and merged token ids, all below ``size``.

    Raises:
        ValueError: if a token is produced twice, or used before it is produced. BPE training never does either.
    """

    def __init__(self, merges: np.ndarray, size: int) -> None:
        self._lefts, self._rights, self._products = np.ascontiguousarray(
            merges.T, np.int32
        )
        ranks = np.arange(len(merges), dtype=np.int32)
        self._made_at = np.full(size, -1, np.int32)
        self._made_at[self._products] = ranks
        if (self._made_at[self._products] != ranks).any() or (
            self._made_at[merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError("Each merge must make a new token out of two earlier ones")
        self._ranks = IntHashTable(
            _encode_pair_keys(self._lefts, self._rights), ranks, _NO_MERGE_RANK
        )
        self._rank_dict: dict[tuple[int, int], int] = {}

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its own bytes. Each token alone must encode to itself.

        Merges on either side of the boundary are undone in reverse order. A pair is incompatible if, at any step,
        the two tokens at the boundary would have merged before the most recently undone merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(pending):
            failed = self._rank_of(left, right) < rank_limit
            is_compatible[pending.compress(failed)] = False
            left_rank = self._made_at.take(left)
            right_rank = self._made_at.take(right)
            max_rank = np.maximum(left_rank, right_rank)
            active = np.flatnonzero(~failed & (max_rank >= 0))
            pending = pending.take(active)
            max_rank = max_rank.take(active)
            undo_right = (right_rank >= left_rank).take(active)
            left = np.where(undo_right, left.take(active), self._rights.take(max_rank))
            right = np.where(undo_right, self._lefts.take(max_rank), right.take(active))
            # Equal-rank merges apply left to right, so a boundary merge wins ties only against the right token.
            rank_limit = max_rank + undo_right
        return is_compatible

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE to words of the given ``lengths``, returning the token starting at each symbol, or ``NO_TOKEN``.

        Long words are merged in short chunks. Where the two tokens at a chunk boundary are not ``compatible``, a
        window around it is re-merged, doubling in size each time, until all adjacent tokens are compatible.
        """
        offsets = lengths_to_offsets(lengths)
        n_chunks = -(-lengths // _STRETCH)
        bounds = (
            np.repeat(offsets[:-1], n_chunks)
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * _STRETCH
        )
        tokens = self._merge_in_step(
            symbols.copy(), np.diff(bounds, append=len(symbols))
        )
        is_word_boundary = np.zeros(len(symbols) + 1, bool)
        radius = 2
        is_word_boundary[offsets] = True
        while len(splits := bounds[~is_word_boundary[bounds]]):
            remerge = self._around_false_cuts(tokens, splits, radius)
            bounds = np.flatnonzero(
                np.diff(remerge, prepend=False) | remerge & is_word_boundary
            )
            tokens[remerge[:-1]] = self._merge_in_step(
                symbols[remerge[:-1]], np.diff(bounds)[remerge[bounds[:-1]]]
            )
            radius *= 2
        return tokens

    def _around_false_cuts(
        self, tokens: np.ndarray, splits: np.ndarray, radius: int
    ) -> np.ndarray:
        """Return a mask of symbols within ``radius`` tokens of an incompatible split, plus a trailing False."""
        starts = np.append(np.flatnonzero(tokens != NO_TOKEN), len(tokens))
        right_indices = np.searchsorted(starts, splits)
        right_indices = right_indices[
            ~self.compatible(tokens[starts[right_indices - 1]], tokens[splits])
        ]
        coverage = np.zeros(len(tokens) + 1, np.int32)
        np.add.at(coverage, starts.take(right_indices - radius, mode="clip"), 1)
        np.add.at(coverage, starts.take(right_indices + radius, mode="clip"), -1)
        return np.cumsum(coverage, out=coverage) > 0

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge all words in lockstep, like ``merge`` but without chunking. Overwrites ``symbols``."""
        tokens = np.full(len(symbols), NO_TOKEN, np.int32)
        positions = np.arange(len(symbols))
        for _ in range(_MOST_STEPS):
            if not len(symbols):
                break
            offsets = lengths_to_offsets(lengths)
            ranks = self._rank_of(symbols, np.roll(symbols, -1))
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            active = target_ranks < _NO_MERGE_RANK
            tokens[positions.compress(~active)] = symbols.compress(~active)

            matches = _drop_overlaps(np.flatnonzero((ranks == target_ranks) & active))
            symbols[matches], active[matches + 1] = (
                self._products.take(ranks.take(matches)),
                False,
            )
            lengths = np.add.reduceat(active, offsets[:-1], dtype=np.int64).compress(
                min_ranks < _NO_MERGE_RANK
            )
            active = np.flatnonzero(active)
            symbols = symbols.take(active)
            positions = positions.take(active)
        for start, end in pairwise(lengths_to_offsets(lengths)):
            tokens[positions[start:end]] = self._merge_by_heap(
                symbols[start:end].tolist()
            )
        return tokens

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        if not self._rank_dict:
            self._rank_dict = {
                pair: rank
                for rank, pair in enumerate(
                    zip(self._lefts.tolist(), self._rights.tolist())
                )
            }
        get_rank, symbols = self._rank_dict.get, [*symbols, NO_TOKEN]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int]] = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (rank := get_rank((symbols[pos], symbols[next_pos[pos]])))
                is not None
            ):
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank((symbols[pos], symbols[next_pos[pos]])) == rank:
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self._products[rank]),
                    NO_TOKEN,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:-1]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks.get(_encode_pair_keys(left, right))


def infer_merges(ranks: Mapping[str, int]) -> Iterator[tuple[str, ...]]:
    """Yield the merge pair of each multi-character token in rank order, by replaying lower-ranked merges on it.

    Raises:
        ValueError: if more than two parts remain, meaning that ``ranks`` does not describe a BPE model.
    """
    for token in sorted((token for token in ranks if len(token) > 1), key=ranks.get):
        parts = list(token)
        while len(parts) > 2:
            rank, i = min(
                (ranks.get(left + right, _NO_MERGE_RANK), i)
                for i, (left, right) in enumerate(pairwise(parts))
            )
            if rank > ranks[token]:
                raise ValueError(
                    f"Token {ranks[token]} is not made of two earlier ones"
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        yield tuple(parts)


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of consecutive positions, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(change_mask(positions - np.arange(len(positions))), positions, 0)
    )
    return positions.compress((positions - run_starts) & 1 == 0)
