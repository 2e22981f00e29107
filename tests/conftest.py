"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from wardline.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="wardline-test-checkpoints-")
    session = build_session("wardline-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wardline-test-")
