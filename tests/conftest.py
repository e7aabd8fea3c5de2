"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sheetpress.session import build_session
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session. A time zone with daylight saving exposes results that depend
    on the session time zone, and one retry per task lets tests inject a task failure.
    """
    session = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a dataset large enough to measure the accuracy of estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
