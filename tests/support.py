"""Test helpers for building input data and comparing results."""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from roomsweep.sources.tables import SCHEMAS
from roomsweep.statements import StatementCatalog
from roomsweep.workspace import get_shared_dir

STATEMENTS = StatementCatalog()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using the raw table's schema, filling missing columns with null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to a directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in deterministic order, optionally selecting a subset of columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual_rows = collect_sorted(actual_df)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_values = (
            pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, statement_name: str
) -> None:
    expected = connection.sql(STATEMENTS.sql(statement_name))
    assert actual_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert (
        expected_rows
    ), f"{statement_name} has no rows on these tables, so an empty result would pass"
    assert_same_rows(actual_df, expected_rows)


def read_sheet_rows(sheet_dir: Path) -> list[list[str]]:
    """Read the rows of a sheet's CSV part files, keeping only the first header."""
    rows: list[list[str]] = []
    for path in sorted(sheet_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += list(csv.reader(csv_file))[1 if rows else 0 :]
    return rows


@contextmanager
def working_bytes(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Measure shuffle and checkpoint bytes written by a local session. Call the yielded function after the block exits."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    scratch_dirs = [
        *block_manager.localDirsString(),
        get_shared_dir(spark).removeprefix("file:"),
    ]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for directory in scratch_dirs
            for path in Path(directory).rglob("*")
            if path.is_file()
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    before, after = get_file_sizes(), {}
    yield lambda: sum(size for path, size in after.items() if path not in before)
    after |= get_file_sizes()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [(v is None, round(v, 4) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)
