"""Sequential allocation kernel: shifts are assigned rooms from zone queues one turn at a time.

A task receives either a whole site or a *partial input* for a large site: its next turns, its
top-scoring zones and a prefix of each of their queues. With a partial input it stops at the first
decision that might depend on omitted data, and returns a cursor for the next batch to resume from.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa

from roomsweep.kernels.arrays import BusySpans, values

Span = tuple[int, int]

QUEUE_ORDER = ("priority", "order_building", "order_room", "room_seq")
PICKED_COLUMNS = ("room", "building", "priority", "room_type")
RESULT_FIELDS = pa.schema(
    {
        "lap": pa.int32(),
        "slot_no": pa.int32(),
        "pick_seq": pa.int32(),
        "zone": pa.string(),
        "zone_rooms_left": pa.int64(),
    }
)
CURSOR_TYPE = pa.struct(
    {
        "step": pa.int64(),
        "slot": pa.int64(),
        "picked": pa.int64(),
        "last_pick": pa.int64(),
        "zone": pa.string(),
    }
)


@dataclass
class DispatchCursor:
    """Dispatch progress: ``step`` turns and ``slot`` slots completed, and ``picked`` rooms assigned in ``zone``.

    ``last_pick`` is the number of the last step in which a room was picked.
    """

    step: int = 0
    slot: int = 0
    picked: int = 0
    last_pick: int = 0
    zone: str | None = None


class IncompleteInputError(Exception):
    """Raised when the next decision may depend on a turn, zone or room missing from a partial input."""


class ZoneQueue:
    """A zone's rooms in pick order. Only a prefix is scanned, and it is extended when it has too few free rooms."""

    def __init__(
        self, rows: Sequence[int], busy: BusySpans, is_open: np.ndarray
    ) -> None:
        self._front = np.empty(0, int)
        self._rest = np.array(rows)
        self._busy, self._is_open = busy, is_open
        self._widen()

    def first_free(self, span: Span, limit: int) -> list[int]:
        """Return the first ``limit`` unassigned rooms that are free during ``span``, or all if there are fewer."""
        while True:
            rows = self._front[
                self._is_open[self._front] & self._front_busy.free_during(*span)
            ]
            if len(rows) >= limit or not len(self._rest):
                return rows[:limit].tolist()
            self._widen()

    def _widen(self) -> None:
        unassigned_rows = self._front[self._is_open[self._front]]
        chunk_size = 128 + len(unassigned_rows) // 2
        self._front, self._rest = (
            np.concatenate([unassigned_rows, self._rest[:chunk_size]]),
            self._rest[chunk_size:],
        )
        self._front_busy = self._busy.of_rooms(self._front)


class UnassignedRooms:
    """Tracks unassigned rooms by zone. A room is identified by its row index in the sorted queue table."""

    def __init__(self, queue: pa.Table) -> None:
        self._zones = values(queue["zone"])
        self._names = values(queue["room"])
        self._urgent = values(queue["urgent_listings"])
        self._is_open = np.ones(queue.num_rows, dtype=bool)
        self.rooms_left = Counter(self._zones)
        self._score = Counter()
        rows_by_zone = defaultdict(list)
        self._rows_of_name = defaultdict(list)
        for row, zone in enumerate(self._zones):
            rows_by_zone[zone].append(row)
            self._rows_of_name[self._names[row]].append(row)
            self._score[zone] += self._urgent[row]
        busy = BusySpans.from_column(queue["busy"])
        self._queues = {
            zone: ZoneQueue(rows, busy, self._is_open)
            for zone, rows in rows_by_zone.items()
        }

        self._last_zone: tuple[int, str] | None = None
        self._horizons: dict[tuple[str, bool], int] = {}
        if "is_cut" in queue.column_names:
            self._note_omissions(queue)
        self._ranking = sorted((-score, zone) for zone, score in self._score.items())

    def best_zone(self, free_during: Span | None) -> str | None:
        """Return the highest-scoring zone with rooms left, optionally requiring one to be free in the given span."""
        visited = []
        try:
            while self._ranking:
                entry = heapq.heappop(self._ranking)
                zone = entry[1]
                if not self.rooms_left[zone]:
                    continue
                # Scores only decrease, so a stale heap entry can be updated lazily when it is popped.
                if entry[0] != -self._score[zone]:
                    heapq.heappush(self._ranking, (-self._score[zone], zone))
                    continue
                visited.append(entry)
                if self._last_zone is not None and entry > self._last_zone:
                    break
                if free_during is None or self._has_free_room(zone, free_during):
                    return zone
            if self._last_zone is not None:
                raise IncompleteInputError
            return None
        finally:
            for entry in visited:
                heapq.heappush(self._ranking, entry)

    def first_free(
        self, zone: str, span: Span, limit: int, at_cursor: bool
    ) -> tuple[list[int], bool]:
        """Return the zone's first free rooms, up to ``limit``, and whether truncation may have omitted others."""
        rows = self._queues[zone].first_free(span, limit)
        cutoff_row = self._horizons.get((zone, at_cursor))
        if cutoff_row is None:
            return rows, False
        confirmed_rows = [row for row in rows if row <= cutoff_row]
        return confirmed_rows, len(confirmed_rows) < limit

    def take(self, row: int) -> None:
        """Remove a room from every zone that lists it."""
        for listing_row in self._rows_of_name[self._names[row]]:
            self._is_open[listing_row] = False
            self._score[self._zones[listing_row]] -= self._urgent[listing_row]
            self.rooms_left[self._zones[listing_row]] -= 1

    def _has_free_room(self, zone: str, span: Span) -> bool:
        rows, maybe_incomplete = self.first_free(zone, span, 1, at_cursor=False)
        if maybe_incomplete:
            raise IncompleteInputError
        return bool(rows)

    def _note_omissions(self, queue: pa.Table) -> None:
        """Record the full zone totals and the truncation points of a partial input.

        Rooms that are free at the cursor and rooms that are busy then are truncated separately. A queue is
        complete up to its first cutoff or, for the slot at the cursor, up to the cutoff of the free rooms.
        """
        column_names = (
            "zone",
            "zone_score",
            "zone_rooms",
            "is_last_zone",
            "is_cut",
            "is_free",
        )
        columns = (values(queue[name]) for name in column_names)
        for row, (zone, score, room_count, is_last, is_cut, is_free) in enumerate(
            zip(*columns)
        ):
            self._score[zone], self.rooms_left[zone] = score, room_count
            if is_last:
                self._last_zone = (-score, zone)
            if is_cut:
                self._horizons.setdefault((zone, False), row)
                self._horizons.setdefault((zone, is_free), row)


class Dispatcher:
    """Assigns rooms turn by turn, starting from a cursor. Result rows are collected in ``played``."""

    def __init__(
        self,
        rooms: UnassignedRooms,
        cursor: DispatchCursor | None,
        fallback: bool,
        repeat: bool,
    ) -> None:
        self._rooms = rooms
        self._fallback = fallback
        self._repeat = repeat
        self._at_cursor = cursor is not None
        self.cursor = cursor or DispatchCursor()
        self.played: list[tuple] = []

    def play(self, turns: Sequence[tuple[int, int, int, int]], turn_count: int) -> None:
        """Process the remaining turns. ``turns`` starts at the cursor and may hold fewer than ``turn_count``."""
        first_step = self.cursor.step
        # With repeats, the state can no longer change after a full pass over the turns without a pick.
        while self.cursor.step < turn_count + (
            self.cursor.last_pick if self._repeat else 0
        ):
            turn_index = (self.cursor.step - first_step) % turn_count
            if turn_index >= len(turns):
                raise IncompleteInputError
            self._play_turn(
                turn_index, self.cursor.step // turn_count + 1, *turns[turn_index]
            )
            self.cursor = DispatchCursor(
                self.cursor.step + 1, last_pick=self.cursor.last_pick
            )
            self._at_cursor = False

    def _play_turn(
        self,
        turn_index: int,
        lap: int,
        start: int,
        end: int,
        slot_count: int,
        capacity: int,
    ) -> None:
        cursor, rooms = self.cursor, self._rooms
        if not self._at_cursor:
            cursor.zone = rooms.best_zone((start, end) if self._fallback else None)
        while cursor.slot < slot_count and rooms.rooms_left[cursor.zone]:
            offset = cursor.slot * (end - start)
            span = (start + offset, end + offset)
            rows, maybe_incomplete = rooms.first_free(
                cursor.zone, span, capacity - cursor.picked, self._at_cursor
            )
            for row in rows:
                rooms.take(row)
                cursor.picked, cursor.last_pick = cursor.picked + 1, cursor.step + 1
                self._record(turn_index, lap, row, cursor.picked)
            if maybe_incomplete:
                raise IncompleteInputError
            if not (cursor.picked or cursor.slot or self._repeat):
                self._record(turn_index, lap, None, None)
            cursor.slot, cursor.picked, self._at_cursor = cursor.slot + 1, 0, False

    def _record(
        self, turn_index: int, lap: int, row: int | None, pick_seq: int | None
    ) -> None:
        slot_no = self.cursor.slot + 1
        zone = self.cursor.zone
        self.played.append(
            (
                turn_index,
                row,
                lap,
                slot_no,
                pick_seq,
                zone,
                self._rooms.rooms_left[zone],
            )
        )


def dispatch_turns(
    turns: pa.Table,
    queue: pa.Table,
    order_by: Sequence[str],
    keep_cols: Sequence[str],
    fallback: bool,
    repeat: bool,
) -> pa.Table:
    """Dispatch one site's turns, sorted by ``order_by``. Each result row includes the turn's ``keep_cols``.

    The result has a row for every pick and for every turn that was assigned a zone but no room. If a
    partial input was insufficient, one extra row holds the ``cursor`` to resume from.
    """
    turns = turns.sort_by([(name, "ascending") for name in order_by])
    queue = queue.sort_by([(name, "ascending") for name in QUEUE_ORDER])
    cursor, turn_count = None, turns.num_rows
    if "cursor" in turns.column_names:
        cursor = DispatchCursor(**turns["cursor"][0].as_py())
        turn_count = turns["turn_count"][0].as_py()

    dispatcher = Dispatcher(UnassignedRooms(queue), cursor, fallback, repeat)
    slot_columns = (
        values(turns[name])
        for name in ("work_from", "slot_to", "slots", "slot_capacity")
    )
    result_rows = dispatcher.played
    try:
        dispatcher.play(list(zip(*slot_columns)), turn_count)
        cursors = pa.nulls(len(result_rows), CURSOR_TYPE)
    except IncompleteInputError:
        cursors = pa.array(
            [None] * len(result_rows) + [asdict(dispatcher.cursor)], CURSOR_TYPE
        )
        result_rows.append((0, None, *[None] * len(RESULT_FIELDS)))

    turn_indices, queue_indices, *result_columns = list(zip(*result_rows)) or [()] * (
        2 + len(RESULT_FIELDS)
    )
    return pa.table(
        [
            *turns.select(keep_cols).take(pa.array(turn_indices, pa.int64())).columns,
            *queue.select(PICKED_COLUMNS)
            .take(pa.array(queue_indices, pa.int64()))
            .columns,
            *(
                pa.array(column, field.type)
                for column, field in zip(result_columns, RESULT_FIELDS)
            ),
            cursors,
        ],
        names=[*keep_cols, *PICKED_COLUMNS, *RESULT_FIELDS.names, "cursor"],
    )
