"""Maximum bipartite matching of rooms to capacity-limited shifts.

Sets of rooms are stored as integer bitmasks with one bit per room, so a union or intersection of
thousands of rooms is a single operation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy
from functools import cache

import numpy as np
import pyarrow as pa

from roomsweep.kernels.arrays import BusySpans, values


class Matching:
    """A maximum matching that assigns each shift rooms (``holds``) from its candidates (``offered``), up to capacity."""

    def __init__(self, capacity: Sequence[int], candidates: Sequence[int]) -> None:
        self.capacity = capacity
        self.offered = list(candidates)
        self.holds = [0] * len(capacity)
        self.covered = 0
        self._fill()

    def spare(self, shift: int) -> int:
        """Return the shift's remaining capacity in rooms."""
        return self.capacity[shift] - self.holds[shift].bit_count()

    def replaced(self, shift: int, capacity: int, candidates: int) -> Matching:
        """Return a new maximum matching with this shift replaced, warm-started from the current assignments."""
        updated = copy(self)
        updated.capacity, updated.offered, updated.holds = (
            list(self.capacity),
            list(self.offered),
            list(self.holds),
        )
        updated.capacity[shift], updated.offered[shift], updated.holds[shift] = (
            capacity,
            candidates,
            0,
        )
        updated.covered ^= self.holds[shift]
        updated._fill()
        return updated

    def loose_rooms(self) -> int:
        """Return the rooms through which a new shift could add coverage.

        These are the unmatched rooms and the rooms reachable from them along an alternating path.
        """
        reachable, unvisited = ~self.covered, range(len(self.holds))
        while frontier := [
            shift for shift in unvisited if self.offered[shift] & reachable
        ]:
            unvisited = [
                shift for shift in unvisited if not self.offered[shift] & reachable
            ]
            reachable |= sum(self.holds[shift] for shift in frontier)
        return reachable

    def _fill(self) -> None:
        """Augment along shortest augmenting paths until none remain, which guarantees a maximum matching."""
        while (layers := self._layers()) and any(map(self.spare, layers[-1])):
            for shift in layers[-1]:
                while self.spare(shift) and self._fetch(
                    shift, self.spare(shift), layers[:-1]
                ):
                    pass

    def _layers(self) -> list[list[int]]:
        """Group shifts into BFS layers from the unmatched rooms, stopping at the first layer with spare capacity."""
        layers, rooms, unvisited = [], ~self.covered, range(len(self.holds))
        while layer := [shift for shift in unvisited if self.offered[shift] & rooms]:
            layers.append(layer)
            if any(map(self.spare, layer)):
                break
            unvisited = [
                shift for shift in unvisited if not self.offered[shift] & rooms
            ]
            rooms = sum(self.holds[shift] for shift in layer)
        return layers

    def _fetch(self, shift: int, max_rooms: int, layers: list[list[int]]) -> bool:
        """Find and apply an augmenting path for the shift by DFS, pruning dead ends from ``layers``."""
        path = [shift]
        while path:
            candidates, depth = self.offered[path[-1]], len(layers) - len(path)
            if depth < 0 and candidates & ~self.covered:
                self._pass_along(path, max_rooms)
                return True
            donors = (
                (donor for donor in layers[depth] if self.holds[donor] & candidates)
                if depth >= 0
                else ()
            )
            donor = next(iter(donors), None)
            if donor is not None:
                path.append(donor)
            elif len(path) > 1:
                layers[depth + 1].remove(path.pop())
            else:
                path.pop()
        return False

    def _pass_along(self, path: list[int], max_rooms: int) -> None:
        sources = [*(self.holds[donor] for donor in path[1:]), ~self.covered]
        movable = [
            self.offered[recipient] & source for recipient, source in zip(path, sources)
        ]
        bottleneck = min(max_rooms, *(rooms.bit_count() for rooms in movable))
        released = 0
        for recipient, rooms in zip(path, movable):
            acquired = take_first_rooms(rooms, bottleneck)
            self.holds[recipient] = self.holds[recipient] & ~released | acquired
            released = acquired
        self.covered |= released


def take_first_rooms(rooms: int, count: int) -> int:
    """Return the lowest ``count`` set bits of a room bitmask, or all of them if it has fewer."""
    remaining = rooms
    for _ in range(min(count, rooms.bit_count())):
        remaining &= remaining - 1
    return rooms ^ remaining


def members(rooms: int) -> Iterator[int]:
    """Yield the room indices in a bitmask in ascending order."""
    while rooms:
        yield (rooms & -rooms).bit_length() - 1
        rooms &= rooms - 1


def find_available_rooms(turns: pa.Table, busy: pa.ChunkedArray) -> list[int]:
    """Return, for each work interval in ``turns``, a bitmask of the rooms with no overlapping ``busy`` interval."""
    spans = BusySpans.from_column(busy)

    @cache
    def get_free_mask(start: int, end: int) -> int:
        return int.from_bytes(
            np.packbits(spans.free_during(start, end), bitorder="little"), "little"
        )

    return list(
        map(get_free_mask, values(turns["work_from"]), values(turns["work_to"]))
    )


def seat_rooms(turns: pa.Table, rooms: pa.Table) -> pa.Table:
    """Return each room's site, name and assigned shift (``seat``) in a maximum matching, or null if unmatched.

    Shifts that can cover the most rooms are filled first, which leaves more shifts free for other work.
    """
    rooms = rooms.sort_by("room")
    shifts = zip(
        values(turns["shift_seq"]),
        values(turns["capacity"]),
        find_available_rooms(turns, rooms["busy"]),
    )
    shifts = sorted(
        shifts, key=lambda shift: (-min(shift[1], shift[2].bit_count()), shift[0])
    )
    matching = Matching(
        [capacity for _, capacity, _ in shifts],
        [free_mask for _, _, free_mask in shifts],
    )
    assignments: list[int | None] = [None] * rooms.num_rows
    for (shift_seq, _, _), matched_rooms in zip(shifts, matching.holds):
        for room_idx in members(matched_rooms):
            assignments[room_idx] = shift_seq
    return rooms.select(["site_id", "room"]).append_column(
        "seat", pa.array(assignments, pa.int64())
    )
