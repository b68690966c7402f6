"""Reassignment of an absent worker's rooms to other shifts. Sets of shifts are stored as integer bitmasks."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa

OFFER_ORDER = ["person", "priority", "shift_seq", "pick_seq"]


def hand_over(offers: pa.Table, helpers: pa.Table) -> pa.Table:
    """Assign each room in ``offers`` a ``cover_shift_seq`` from ``helpers``, or null if no helper is eligible.

    Each helper has ``spare`` capacity, a ``zone`` (null if idle), and the rooms it has already ``taken`` for each
    absent person. Each absence is evaluated independently, starting from the original plan.
    """
    offers, helpers = offers.sort_by(
        [(name, "ascending") for name in OFFER_ORDER]
    ), helpers.sort_by("shift_seq")
    starts, ends, spare_capacity = (
        helpers[name].to_numpy() for name in ("work_from", "work_to", "spare")
    )
    zone_masks = defaultdict(int)
    person_masks = defaultdict(int)
    prior_assignments = defaultdict(list)
    for helper_idx, row in enumerate(
        helpers.select(["zone", "person", "taken"]).to_pylist()
    ):
        zone_masks[row["zone"]] |= 1 << helper_idx
        person_masks[row["person"]] |= 1 << helper_idx
        for taken in row["taken"] or ():
            prior_assignments[taken["person"]].append(
                (helper_idx, taken["zone"], taken["count"])
            )

    @lru_cache(maxsize=20_000)
    def get_overlap_mask(busy_from: int, busy_to: int) -> int:
        return int.from_bytes(
            np.packbits((starts < busy_to) & (ends > busy_from), bitorder="little"),
            "little",
        )

    assignees = []
    for person, rooms in groupby(
        offers.select(["person", "zone", "busy"]).to_pylist(), itemgetter("person")
    ):
        state = _AbsenceState(zone_masks, spare_capacity, ~person_masks.get(person, 0))
        for assignment in prior_assignments.get(person, ()):
            state.give(*assignment)
        for room in rooms:
            eligible = state.able(room["zone"]) & ~reduce(
                or_, (get_overlap_mask(**span) for span in room["busy"]), 0
            )
            assignees.append(
                (eligible & -eligible).bit_length() - 1 if eligible else None
            )
            if eligible:
                state.give(assignees[-1], room["zone"], 1)
    return offers.append_column(
        "cover_shift_seq", helpers["shift_seq"].take(pa.array(assignees, pa.int64()))
    )


class _AbsenceState:
    """Tracks helper availability and the zones assigned to idle helpers for a single absence."""

    def __init__(
        self,
        zone_masks: dict[str | None, int],
        spare_capacity: np.ndarray,
        available_mask: int,
    ) -> None:
        self._in_zone = zone_masks
        self._spare = spare_capacity
        self._available = available_mask
        self._idle = zone_masks.get(None, 0)
        self._drawn = defaultdict(int)
        self._taken = Counter()

    def able(self, zone: str) -> int:
        """Return a bitmask of the helpers eligible for another room in this zone, ignoring booking conflicts."""
        return self._available & (
            self._in_zone.get(zone, 0) | self._drawn.get(zone, 0) | self._idle
        )

    def give(self, helper_idx: int, zone: str, num_rooms: int) -> None:
        self._idle &= ~(1 << helper_idx)
        self._drawn[zone] |= 1 << helper_idx
        self._taken[helper_idx] += num_rooms
        if self._taken[helper_idx] >= self._spare[helper_idx]:
            self._available &= ~(1 << helper_idx)
