"""Task-side writer that produces one small file per site."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa

from roomsweep.kernels.arrays import values


def write_site_files(
    batches: Iterable[pa.RecordBatch], output_dir: str
) -> Iterator[pa.RecordBatch]:
    """Write (site, line) rows to one file per site under ``output_dir`` and return an empty iterator.

    The input must be sorted by site, and ``output_dir`` must already exist. Each file is written to a hidden
    temporary path and then atomically renamed. The final name is fixed, so task retries are idempotent.
    """
    rows = (row for batch in batches for row in zip(*map(values, batch.columns)))
    for site_id, site_rows in groupby(rows, itemgetter(0)):
        temp_path = Path(output_dir, f"site_id={site_id}", f".{uuid.uuid4().hex}")
        temp_path.parent.mkdir(exist_ok=True)
        with temp_path.open("w", encoding="utf-8", newline="") as file:
            file.writelines(f"{line}\n" for _, line in site_rows)
        temp_path.replace(temp_path.with_name("part-00000.csv"))
    return iter(())
