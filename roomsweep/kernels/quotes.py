"""Tracking of CSV quote state across the lines of an input split.

Spark window functions require a shuffle, so this cumulative scan runs in the task that reads the split
instead. It receives only a few flags per line, never the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

# Line flags, in order: ends inside quotes if it starts outside; ends inside quotes if it starts inside; is empty.
OPENS, STAYS, EMPTY = 1, 2, 4
# Line state bits, in order: ends inside quotes; is a complete record; is a fragment of a multiline record; the split
# has contained a fragment so far. The bits from STATE_BITS upwards count the records started in the split.
OPEN = 1
WHOLE = 2
PIECE = 4
ANY_PIECE = 8
STATE_BITS = 4

STATES_TYPE = "outside bigint, inside bigint, doubtful bigint, last boolean"
_INITIAL_STATE = (0, OPEN, 0)


def follow_quotes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Compute each line's state from its split ID and flags, for a split starting ``outside`` or ``inside`` quotes.

    ``doubtful`` is a running count of the split's lines that are fragments only in the ``inside`` case. ``last``
    marks the final line of a split, which requires a one-batch lookahead.
    """
    carry_state, numpy_batches = _INITIAL_STATE, (
        [column.to_numpy() for column in batch] for batch in batches
    )
    for (split_ids, flags), next_batch in pairwise(chain(numpy_batches, [None])):
        is_last = np.append(
            split_ids[1:] != split_ids[:-1],
            next_batch is None or next_batch[0][0] != split_ids[-1],
        )
        states = np.empty((3, len(split_ids)), np.int64)
        for start, end in pairwise(
            [0, *np.flatnonzero(is_last[:-1]) + 1, len(split_ids)]
        ):
            outside, inside = (
                _compute_quote_states(flags[start:end], prev_state)
                for prev_state in carry_state[:2]
            )
            states[:, start:end] = (
                outside,
                inside,
                carry_state[2] + np.cumsum(inside & ~outside & PIECE > 0),
            )
            carry_state = _INITIAL_STATE if is_last[end - 1] else states[:, end - 1]
        yield pa.StructArray.from_arrays(
            [*states, is_last], ["outside", "inside", "doubtful", "last"]
        )


def _compute_quote_states(flags: np.ndarray, prev_state: int) -> np.ndarray:
    """Compute the state bits of consecutive lines, continuing from ``prev_state``.

    A line whose end state is independent of its start state resets the quote state. Between resets, each line
    flagged ``OPENS`` toggles it.
    """
    opens, stays_open, is_empty = (flags & flag > 0 for flag in (OPENS, STAYS, EMPTY))
    toggle_counts = np.cumsum(opens)
    reset_offsets = np.maximum.accumulate(
        np.where(opens == stays_open, toggle_counts - opens, -(prev_state & OPEN))
    )
    ends_open = (toggle_counts - reset_offsets) & 1 > 0
    begins_open = np.append(prev_state & OPEN > 0, ends_open[:-1])
    begins_record = ~begins_open & ~is_empty
    record_counts = (prev_state >> STATE_BITS) + np.cumsum(begins_record)
    is_fragment = begins_open | ends_open
    line_bits = (
        ends_open * OPEN | (begins_record & ~ends_open) * WHOLE | is_fragment * PIECE
    )
    return (
        record_counts << STATE_BITS
        | line_bits
        | np.maximum.accumulate(is_fragment) * ANY_PIECE
        | prev_state & ANY_PIECE
    )
