"""Shared fixtures: one local Spark session with its own scratch store, and the folder of
test tables (``TEST_DATA_DIR`` holds sf0.001, sf0.01 and sf0.1)."""

from __future__ import annotations

import os
import tempfile

import pytest

from cumulus.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cumulus-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", app_name="cumulus-tests", shuffle_partitions=8, conf={
        "spark.ui.showConsoleProgress": "false",
        "spark.cumulus.store.dir": os.path.join(scratch, "store"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
