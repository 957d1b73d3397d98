"""Shared fixtures for Spark sessions and sample market data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coilwatch.operators.skew import MAX_GROUP_ROWS_CONF_KEY
from coilwatch.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Create a local session in a non-UTC time zone to catch time-zone-dependent results."""
    conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("coilwatch-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Create a session with a low skew threshold, so even small inputs are split and salted."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF_KEY, "3")
    return session


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the sample data directory (about 100 tickers), or skip if it is not configured."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
