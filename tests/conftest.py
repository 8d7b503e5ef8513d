"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from peerlens.session import local_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="peerlens-tests", cores="4", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="peerlens-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dirs() -> dict[str, str]:
    root = data_dir()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "odd")}
