"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required on a cluster. A local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _create_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="roomsweep-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
