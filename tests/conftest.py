"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from shoptide.operators.skew import (
    BROADCAST_SETTING,
    MIN_ROWS_SETTING,
    MIN_SHARE_SETTING,
)
from shoptide.session import CHECKPOINT_DIR_KEY, build_session, session_settings
from tests.awkward_feeds import write_edge_case_feeds, write_empty_feeds


def stored_tables(scale_factor: str) -> str:
    """Return the test data directory for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone to catch results that depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Skip checksum files, which would double the cost of writing thousands of tiny files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return stored_tables("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return stored_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs by lowering the hot-key thresholds and disabling broadcast joins."""
    settings = {
        MIN_ROWS_SETTING: 5,
        MIN_SHARE_SETTING: 0.02,
        BROADCAST_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def few_tasks(spark):
    """Use two shuffle partitions, since per-partition state stores dominate small batch cost."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
