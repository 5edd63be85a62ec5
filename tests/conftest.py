"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import time

import pytest

from tallyfold.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark():
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "tallyfold-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root) -> str:
    """Return the path of each small test dataset; ``odd`` has more nulls and duplicates."""
    dataset_dir = os.path.join(data_root, request.param)
    if request.param == "odd" and not os.path.isdir(dataset_dir):
        pytest.skip("the data folder has no odd copy of the tables")
    return dataset_dir


@pytest.fixture(scope="session")
def medium_source(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_source(data_root) -> str:
    return os.path.join(data_root, "sf0.1")
