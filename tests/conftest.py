import os

import pytest

from tests.made_up import generate_edge_case_tables, write_tables
from tillfold.session import MAX_BROADCAST_BYTES, MAX_ROWS_PER_TASK, session_builder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Belgrade",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = session_builder().master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session that forces large-table code paths: groups are split and broadcasts are disabled."""
    session = spark.newSession()
    session.conf.set(MAX_ROWS_PER_TASK, "2")
    session.conf.set(MAX_BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
