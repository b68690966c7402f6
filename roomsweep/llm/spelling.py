"""Decode token ids to bytes and text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from roomsweep.llm.arrays import binary_column, flatten_bytes, lengths_to_offsets


class Spelling:
    """Lookup table from token id to token bytes, with each token's byte length in ``lengths``."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._tokens = pa.array([*tokens, b""], pa.large_binary())

    def joined(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Concatenate the token bytes of each row. All ``ids`` must be in the vocabulary."""
        data, token_offsets = flatten_bytes(self._tokens.take(ids))
        return binary_column(data, token_offsets[offsets])

    def texts(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Nulls and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.lengths)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        row_bytes = self.joined(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id), offsets
        )
        try:
            return row_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [row.decode(errors="replace") for row in row_bytes.to_pylist()],
                pa.string(),
            )
