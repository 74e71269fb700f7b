"""Shared Spark session and test data fixtures."""

import os

import pytest

from starmill.session import build_session
from tests import odd_data
from tests.support import NO_BROADCASTS, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def many_tasks(spark, no_broadcasts):
    """Disable broadcasts and AQE coalescing, so each shuffle partition runs as its own task."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Data directory with 10,000 ratings and all the other tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Data directory with 100,000 ratings, enough to evaluate a trained model or a sketch."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Data directory with small tables of edge-case rows."""
    return odd_data.write_all(tmp_path_factory.mktemp("odd"))
