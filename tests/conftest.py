"""Shared fixtures: one local Spark session for the test run and the sample table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from stockyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="stockyard-tests-", dir="/tmp")
    session = build_session("local[4]", "stockyard-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 samples (and the odd-rows sample beside them)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows sample")
    return path
