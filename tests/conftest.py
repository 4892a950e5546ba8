"""Shared fixtures: a local Spark session and directories of sample tables."""

import os

import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from perkline.runtime import SESSION_SETTINGS
from tests.odd_site import make_edge_case_records
from tests.support import make_archive_records, write_tables

# Every Hypothesis example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark", max_examples=15, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving, which must not affect any result.

    Failed tasks are retried, as on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_records())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    headers_only = make_archive_records(
        {"users.csv": ["user_id"], "sessions.csv": ["session_id"]}
    )
    return write_tables(tmp_path_factory.mktemp("empty"), **headers_only)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so joins use the same plan as for two large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
