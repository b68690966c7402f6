"""Log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits each, without storing keys.

A count is quantised to a *level*, its logarithm plus one. The filter stores the entries (key, 1), (key, 2), ...
up to that level, and a lookup probes them in order until the first miss. Levels are never underestimated, and the
probability of overestimating by d decays exponentially with d. Most n-grams are rare and need only one entry.

All bits of an entry fall in one 64-bit block, so each probe takes a single memory access.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from roomsweep.llm.arrays import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Parameters and operations for encoding counts. The defaults give a false positive rate of about 1% per probe."""

    base: float = 2.0
    bits_per_entry: int = 12
    hashes: int = 5

    def __post_init__(self) -> None:
        if self.base < 1.2 or self.bits_per_entry < 1 or not 1 <= self.hashes <= 10:
            raise ValueError(
                "base must be at least 1.2, bits_per_entry positive, and hashes from 1 to 10"
            )

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Return the level of each count. A count of 0 maps to level 0."""
        return np.searchsorted(self._thresholds(), counts, "right")

    def expected_counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        lower_bounds = np.append(0, self._thresholds())
        return ((lower_bounds + np.append(lower_bounds[1:] - 1, lower_bounds[-1])) / 2)[
            levels
        ]

    def build(self, keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Build a filter sized to fit the given distinct keys and return its blocks."""
        blocks = np.zeros(
            max(1, math.ceil(levels.sum() * self.bits_per_entry / 64)), np.uint64
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            block_hashes, masks = self._locate(keys, level)
            np.bitwise_or.at(blocks, block_hashes % len(blocks), masks)
        return blocks

    def probe(
        self,
        blocks: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Look up the level of each key. The filter for ``keys[i]`` is the ``sizes[i]`` blocks from ``starts[i]``."""
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(sizes)
        for level in range(1, len(self._thresholds()) + 1):
            block_hashes, masks = self._locate(keys[active], level)
            active = active[
                blocks[starts[active] + block_hashes % sizes[active]] & masks == masks
            ]
            if not len(active):
                break
            levels[active] = level
        return levels

    def _thresholds(self) -> np.ndarray:
        """Return the minimum count of each level, starting at level 1."""
        return np.unique(np.ceil(self.base ** np.arange(math.log(2**62, self.base))))

    def _locate(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block-selection hash and the in-block bitmask of each (key, level) entry."""
        block_hashes = mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64))
        bit_hashes = mix64(block_hashes)
        masks = np.zeros(len(keys), np.uint64)
        for _ in range(self.hashes):
            masks |= np.uint64(1) << (bit_hashes & np.uint64(63))
            bit_hashes >>= 6
        return (block_hashes >> 1).view(np.int64), masks
