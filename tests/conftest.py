"""Shared fixtures: one local Spark session per test run and the folder of
test tables named by TEST_DATA_DIR (it holds sf0.001, sf0.01 and sf0.1)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from cohortlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="cohortlens-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=4,
        extra={"spark.driver.memory": "6g",
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
