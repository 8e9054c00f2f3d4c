"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tablelearn.runtime.session import build_session
from tests import made_up_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tablelearn-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def tiny_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to a dataset large enough to measure model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), **made_up_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
