"""Shared fixtures: the Spark session and the input data directories for the queries under test."""

import os

import pytest

from tests.made_up import generate_edge_case_tables, write_tables
from wickmill.folders import Folder
from wickmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def recorded():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    """Return an output directory that does not exist yet."""
    return Folder(spark, tmp_path / "destination")
