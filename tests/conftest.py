"""Shared fixtures. The Spark session deliberately uses a time zone far from UTC, since results must not depend on it."""

import os
import uuid
from pathlib import Path

import pytest

from skytally.session import build_session
from skytally.sources.store import Store

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("skytally-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def output(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))
