"""Shared fixtures: one local session for the whole run and the table folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from rentlens.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]", app_name="rentlens-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rentlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="rentlens-test-")
