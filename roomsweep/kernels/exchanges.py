"""Local search that moves and swaps shifts between zones, scored by maximum matchings.

A zone's *score* combines two lexicographic *objectives*: first the number of urgent rooms its shifts can cover,
then the total number of rooms. Shifts with the same working hours and capacity share a *shift type*. An exchange
(a move or a swap) is improving if it increases the combined score of the two zones. Cheap upper bounds prune most
exchanges, and the rest are evaluated exactly by matching.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from roomsweep.kernels.arrays import values
from roomsweep.kernels.matching import Matching, find_available_rooms

SHIFT_TYPE_COLUMNS = ["work_from", "work_to", "capacity"]
PLACEMENT_COLUMNS = ["zone", "part"]

# Zero-capacity placeholder shift type. A move is modelled as a swap with a dummy shift.
_DUMMY_SHIFT = 0
_OBJECTIVE_WEIGHTS = (1 << 32, 1)
_MAX_PLATEAU_MOVES = 12


class Zone:
    """A zone's assigned shifts, with bitmasks of its ``urgent`` rooms and the rooms ``free`` for each shift type.

    ``takes`` holds the number of rooms a shift could cover on its own, indexed by objective and shift type.
    """

    def __init__(
        self,
        capacity: Sequence[int],
        free: Sequence[int],
        urgent: int,
        shift_types: Sequence[int],
    ) -> None:
        self._capacity = capacity
        self._offered = ([rooms & urgent for rooms in free], free)
        self.takes = np.minimum(
            [[rooms.bit_count() for rooms in masks] for masks in self._offered],
            capacity,
        )
        self.kinds = [_DUMMY_SHIFT, *shift_types]
        self._match()

    @property
    def worth(self) -> int:
        return sum(
            weight * matching.covered.bit_count()
            for weight, matching in zip(_OBJECTIVE_WEIGHTS, self._matchings)
        )

    def exchange(self, outgoing: int, incoming: int) -> None:
        """Replace a shift of type ``outgoing`` with one of type ``incoming``."""
        self.kinds.remove(outgoing)
        self.kinds = [
            _DUMMY_SHIFT,
            *(
                type_id
                for type_id in (*self.kinds, incoming)
                if type_id != _DUMMY_SHIFT
            ),
        ]
        self._match()

    def losses(self, outgoing: int) -> list[int]:
        """Return the number of covered rooms lost by removing a shift of this type, per objective."""
        pairs = zip(self._matchings, self._without(outgoing))
        return [
            full.covered.bit_count() - reduced.covered.bit_count()
            for full, (reduced, _) in pairs
        ]

    def gain_bounds(self) -> np.ndarray:
        """Return upper bounds on the rooms gained by adding one shift, indexed by objective and shift type."""
        objectives = zip(self._offered, self._without(_DUMMY_SHIFT))
        counts = [
            [(rooms & reachable).bit_count() for rooms in masks]
            for masks, (_, reachable) in objectives
        ]
        return np.minimum(counts, self.takes)

    def change(self, outgoing: int, incoming: int) -> int:
        """Return the exact score delta of the corresponding ``exchange``, without applying it."""
        if (outgoing, incoming) not in self._changes:
            capacity, gains = self._capacity[incoming], []
            for masks, (reduced, reachable) in zip(
                self._offered, self._without(outgoing)
            ):
                gain, max_gain = (
                    min(capacity, (masks[incoming] & rooms).bit_count())
                    for rooms in (~reduced.covered, reachable)
                )
                if gain < max_gain:
                    augmented = reduced.replaced(
                        self.kinds.index(outgoing), capacity, masks[incoming]
                    )
                    gain = augmented.covered.bit_count() - reduced.covered.bit_count()
                gains.append(gain)
            terms = zip(_OBJECTIVE_WEIGHTS, gains, self.losses(outgoing))
            self._changes[outgoing, incoming] = sum(
                weight * (gain - loss) for weight, gain, loss in terms
            )
        return self._changes[outgoing, incoming]

    def _match(self) -> None:
        capacity = [self._capacity[type_id] for type_id in self.kinds]
        self._matchings = [
            Matching(capacity, [masks[type_id] for type_id in self.kinds])
            for masks in self._offered
        ]
        self._rests: dict[int, list[tuple[Matching, int]]] = {}
        self._changes: dict[tuple[int, int], int] = {}

    def _without(self, type_id: int) -> list[tuple[Matching, int]]:
        """Return, per objective, the matching with one shift of this type removed and its ``loose_rooms`` bitmask."""
        if type_id not in self._rests:
            reduced_matchings = (
                matching.replaced(self.kinds.index(type_id), 0, 0)
                for matching in self._matchings
            )
            self._rests[type_id] = [
                (reduced, reduced.loose_rooms()) for reduced in reduced_matchings
            ]
        return self._rests[type_id]


class LocalSearch:
    """Optimizes shift-to-zone assignments, starting from ``zone_ids``. A dummy shift is added to each zone."""

    def __init__(
        self, zones: Sequence[Zone], shift_types: Sequence[int], zone_ids: Sequence[int]
    ) -> None:
        self._zones = zones
        self._shifts = len(shift_types)
        self._kinds = np.array([*shift_types, *[_DUMMY_SHIFT] * len(zones)])
        self._places = np.array([*zone_ids, *range(len(zones))])
        self._takes = np.stack([zone.takes for zone in zones], axis=1)
        self._gains, self._losses = np.zeros_like(self._takes), np.zeros(
            (len(_OBJECTIVE_WEIGHTS), len(self._kinds)), np.int64
        )
        for zone_id in range(len(zones)):
            self._review(zone_id)

    def best_places(self) -> list[int]:
        """Return the zone index of each shift in the best local optimum found.

        An exchange that only transfers spare capacity to another zone can enable an improving one. While uncovered
        urgent rooms and spare capacity remain, the search therefore runs a limited number of rounds of these plateau
        moves, converging again after each round.
        """
        rng = np.random.default_rng(0)
        max_urgent = self._takes[0].max(axis=0)[self._kinds]
        local_optima = [self._settle()]
        for _ in range(_MAX_PLATEAU_MOVES):
            if not self._gains[0].any() or (self._losses[0] == max_urgent).all():
                break
            for shift in range(self._shifts):
                self._drift(shift, rng)
            local_optima.append(self._settle())
        return max(local_optima, key=itemgetter(0))[1]

    def _settle(self) -> tuple[int, list[int]]:
        """Apply improving exchanges until convergence, then return the total score and the zone assignments."""
        while sum(map(self._improve, range(self._shifts))):
            pass
        return (
            sum(zone.worth for zone in self._zones),
            self._places[: self._shifts].tolist(),
        )

    def _improve(self, shift: int) -> bool:
        """Apply the shift's best improving exchange, if any. Candidates are tried by descending upper bound."""
        bounds = _OBJECTIVE_WEIGHTS @ np.add(*self._bounds(shift))
        candidates = np.flatnonzero(self._differ(shift) & (bounds > 0))
        best_gain = 0
        partner = None
        for candidate in candidates[
            np.argsort(-bounds[candidates], kind="stable")
        ].tolist():
            if bounds[candidate] <= best_gain:
                break
            if (gain := self._gain(shift, candidate)) > best_gain:
                best_gain, partner = gain, candidate
        if partner is not None:
            self._swap(shift, partner)
        return partner is not None

    def _drift(self, shift: int, rng: np.random.Generator) -> None:
        """Apply a random plateau move that changes which urgent rooms are covered without reducing their number."""
        own_bound, partner_bound = (bounds[0] for bounds in self._bounds(shift))
        for candidate in rng.permutation(
            np.flatnonzero(
                self._differ(shift)
                & (own_bound != 0)
                & (own_bound + partner_bound >= 0)
            )
        ):
            if self._gain(shift, candidate) > -_OBJECTIVE_WEIGHTS[0] // 2:
                self._swap(shift, candidate)
                break

    def _differ(self, shift: int) -> np.ndarray:
        return (self._places != self._places[shift]) & (
            self._kinds != self._kinds[shift]
        )

    def _bounds(self, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """Return upper bounds on the swap gain for the shift's zone and the partner's, by objective and partner."""
        type_ids = self._kinds
        zone_ids = self._places
        type_id = self._kinds[shift]
        zone_id = self._places[shift]
        own_bound = np.minimum(
            self._gains[:, zone_id, type_ids],
            self._takes[:, zone_id, type_ids] - self._losses[:, [shift]],
        )
        return own_bound, np.minimum(
            self._gains[:, zone_ids, type_id],
            self._takes[:, zone_ids, type_id] - self._losses,
        )

    def _gain(self, shift: int, partner: int) -> int:
        own_zone, partner_zone = (
            self._zones[self._places[idx]] for idx in (shift, partner)
        )
        outgoing = int(self._kinds[shift])
        incoming = int(self._kinds[partner])
        return own_zone.change(outgoing, incoming) + partner_zone.change(
            incoming, outgoing
        )

    def _swap(self, shift: int, partner: int) -> None:
        zone_ids = self._places[[shift, partner]].tolist()
        type_ids = self._kinds[[shift, partner]].tolist()
        self._places[shift] = zone_ids[1]
        if type_ids[1] != _DUMMY_SHIFT:
            self._places[partner] = zone_ids[0]
        for zone_id, (outgoing, incoming) in zip(zone_ids, (type_ids, type_ids[::-1])):
            self._zones[zone_id].exchange(outgoing, incoming)
            self._review(zone_id)

    def _review(self, zone_id: int) -> None:
        zone = self._zones[zone_id]
        zone_shifts = np.flatnonzero(self._places == zone_id)
        self._gains[:, zone_id] = zone.gain_bounds()
        self._losses[:, zone_shifts] = np.transpose(
            [zone.losses(type_id) for type_id in self._kinds[zone_shifts].tolist()]
        )


def best_zones(shifts: pa.Table, rooms: pa.Table) -> pa.Table:
    """Reassign each shift's zone, part and block until no move or swap among these zones improves the score."""
    if not len(shifts):
        return shifts
    shifts, location_cols = shifts.sort_by("shift_seq"), [*PLACEMENT_COLUMNS, "block"]
    shift_types, type_ids = _kinds(shifts)
    placements = pa.concat_tables(
        [shifts.select(location_cols), rooms.select(location_cols)],
        promote_options="default",
    )
    placements = (
        placements.group_by(location_cols, use_threads=False)
        .aggregate([])
        .sort_by([(name, "ascending") for name in PLACEMENT_COLUMNS])
    )
    zone_ids = {
        key: idx for idx, key in enumerate(_iter_rows(placements, PLACEMENT_COLUMNS))
    }
    zones = list(
        _zones(
            list(zone_ids),
            shift_types,
            list(zip(_iter_rows(shifts, PLACEMENT_COLUMNS), type_ids)),
            rooms,
        )
    )
    selected = placements.take(
        LocalSearch(
            zones,
            type_ids,
            [zone_ids[key] for key in _iter_rows(shifts, PLACEMENT_COLUMNS)],
        ).best_places()
    )
    return pa.table(
        {
            name: (selected if name in location_cols else shifts)[name]
            for name in shifts.column_names
        }
    )


def best_offers(shifts: pa.Table, rooms: pa.Table) -> pa.Table:
    """Return the best score ``change`` across a block's zones for each (``leaving``, ``coming``) shift type pair.

    Shifts with a null zone only contribute additional incoming shift types.
    """
    shift_types, type_ids = _kinds(shifts)
    assignments = [
        (key, type_id)
        for key, type_id in zip(_iter_rows(shifts, PLACEMENT_COLUMNS), type_ids)
        if key[0] is not None
    ]
    best_deltas: dict[int, np.ndarray] = {}
    for zone in _zones(
        sorted({*_iter_rows(rooms, PLACEMENT_COLUMNS), *dict(assignments)}),
        shift_types,
        assignments,
        rooms,
    ):
        for outgoing in set(zone.kinds):
            deltas = np.array(
                [
                    zone.change(outgoing, incoming)
                    for incoming in range(len(shift_types))
                ]
            )
            best_deltas[outgoing] = np.maximum(
                best_deltas.get(outgoing, deltas), deltas
            )
    outgoing, incoming = np.repeat(list(best_deltas), len(shift_types)), np.tile(
        np.arange(len(shift_types)), len(best_deltas)
    )
    columns = {
        name: pa.repeat(shifts[name][0], len(outgoing)) for name in ("site_id", "block")
    }
    columns |= {
        "leaving": shift_types.take(outgoing).to_struct_array(),
        "coming": shift_types.take(incoming).to_struct_array(),
    }
    return pa.table(columns | {"change": np.concatenate(list(best_deltas.values()))})


def _kinds(shifts: pa.Table) -> tuple[pa.Table, list[int]]:
    """Return the distinct shift types, with the dummy type first, and the type ID of each shift."""
    id_by_type = {(0, 0, 0): _DUMMY_SHIFT}
    type_ids = [
        id_by_type.setdefault(shift_type, len(id_by_type))
        for shift_type in _iter_rows(shifts, SHIFT_TYPE_COLUMNS)
    ]
    return pa.table(list(np.array(list(id_by_type)).T), SHIFT_TYPE_COLUMNS), type_ids


def _zones(
    zone_keys: list[tuple],
    shift_types: pa.Table,
    assignments: list[tuple[tuple, int]],
    rooms: pa.Table,
) -> Iterator[Zone]:
    """Yield a ``Zone`` for each of the ``zone_keys``, populated with its shift types from ``assignments``."""
    rooms = rooms.sort_by(
        [(name, "ascending") for name in PLACEMENT_COLUMNS]
        + [("is_urgent", "descending")]
    )
    free_masks = find_available_rooms(shift_types, rooms["busy"])
    is_urgent = values(rooms["is_urgent"])
    capacity = values(shift_types["capacity"])
    row_ranges, types_by_zone, start = {}, {key: [] for key in zone_keys}, 0
    for key, group in groupby(_iter_rows(rooms, PLACEMENT_COLUMNS)):
        row_ranges[key] = start, (start := start + len(list(group)))
    for key, type_id in assignments:
        types_by_zone[key].append(type_id)
    for key in zone_keys:
        start, end = row_ranges.get(key, (0, 0))
        zone_masks = [mask >> start & (1 << end - start) - 1 for mask in free_masks]
        yield Zone(
            capacity,
            zone_masks,
            (1 << sum(is_urgent[start:end])) - 1,
            types_by_zone[key],
        )


def _iter_rows(table: pa.Table, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))
