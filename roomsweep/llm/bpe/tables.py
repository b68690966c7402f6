"""Linear-probing hash table with vectorised lookups."""

from __future__ import annotations

import numpy as np

from roomsweep.llm.arrays import GOLDEN_GAMMA


class IntHashTable:
    """Maps distinct, non-negative 64-bit ``keys`` to 32-bit ``values``. Any other key maps to ``missing``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int) -> None:
        bits = (4 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        order = np.argsort(self._homes(keys))
        ranks = np.arange(len(keys))
        # Insert in home-slot order: each key takes its home slot or, on collision, the slot after the previous key.
        slots = np.maximum.accumulate(self._homes(keys)[order] - ranks) + ranks
        size = slots.max(initial=1 << bits) + 2
        self._keys = np.full(size, -1, np.int64)
        self._values = np.full(size, missing, np.int32)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._homes(keys)
        stored_keys = self._keys.take(slots)
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] += 1
            stored_keys = self._keys.take(slots[probing])
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self._values.take(slots)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> self._shift).view(np.int64)
