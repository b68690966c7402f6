"""Tests for checkpoint directories, scratch paths and broadcast value serialization."""

import pickle
import subprocess
import sys
from unittest.mock import Mock

import numpy as np
import pytest

from roomsweep.kernels.turns import DispatchCursor
from roomsweep.session import PickleByValue
from roomsweep.workspace import CHECKPOINT_DIR_CONF, new_scratch_path, get_shared_dir


def make_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session({CHECKPOINT_DIR_CONF: "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(make_cluster_session({}))


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_path(spark, "table")
    second_path = new_scratch_path(spark, "table")
    assert first_path != second_path and first_path.startswith(get_shared_dir(spark))


def test_broadcast_value_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).step.sum())"
    payload = pickle.dumps(
        PickleByValue(DispatchCursor(np.arange(5))), pickle.HIGHEST_PROTOCOL
    )
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"10"
