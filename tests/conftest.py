"""Shared test fixtures: a local Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from tests import awkward_data
from tests.support import settings, write_dataset
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def scratch(tmp_path_factory):
    return tmp_path_factory.mktemp("scratch")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, scratch):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={spark_dir}",
            "spark.checkpoint.dir": str(scratch),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch code that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins so small inputs exercise cluster-scale query plans."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
