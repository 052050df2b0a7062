"""Shared Spark session and data lake fixtures."""

from __future__ import annotations

import os

import pytest

from tests.awkward_lake import write_edge_case_lake
from wickwork.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks once. Results must not depend on its non-UTC time zone."""
    session = (
        session_builder("wickwork-tests")
        .master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_lake() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample lake sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward-lake")
    write_edge_case_lake(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_lake", "awkward_lake"])
def lake(request) -> str:
    """Parametrize a test over the sample and edge-case lake directories."""
    return request.getfixturevalue(request.param)
