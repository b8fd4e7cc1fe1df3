"""Shared fixtures: one local Spark session per test run and the folders of
test tables.  TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1
and odd."""

from __future__ import annotations

import os
import tempfile

import pytest

from retention.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="retention-tests-")
    session = build_session(
        master="local[4]", app_name="retention-tests", shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
            "spark.sql.streaming.checkpointLocation": os.path.join(scratch, "streams"),
        })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="retention-out-")
