from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from roomsweep import Dataset, build_session
from roomsweep.operators.skew import GROUP_LIMIT_SETTING
from roomsweep.sources.tables import SCHEMAS
from tests.campus import CAMPUS_TABLES
from tests.odd_rows import generate_edge_case_tables
from tests.support import connect_duckdb, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a time zone with daylight saving to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(spark, sample_dir, tmp_path_factory) -> Dataset:
    """Combine the smallest sample tables with the test campus and additional sites of edge-case rows."""
    tables = generate_edge_case_tables()
    for name in SCHEMAS:
        tables[name] += pq.read_table(
            sample_dir / "sf0.001" / f"{name}.parquet"
        ).to_pylist() + CAMPUS_TABLES.get(name, [])
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("tables"), **tables))


@pytest.fixture(scope="session")
def duck(data) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(data.data_dir)


@pytest.fixture
def limit_groups(spark) -> Iterator[Callable[[int], None]]:
    """Yield a setter for the per-task row limit, so that small inputs can exercise the skew-handling paths."""
    yield lambda max_rows: spark.conf.set(GROUP_LIMIT_SETTING, max_rows)
    spark.conf.unset(GROUP_LIMIT_SETTING)
