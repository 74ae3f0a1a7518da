"""Sessions and datasets for the tests. TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from cardwarden.operators.hot_keys import MIN_SLICE_ROWS_SETTING
from cardwarden.session import build_session
from tests.support.datasets import generate_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Provide a session that applies hot-key slicing even to groups of a few rows."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample dataset path."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(data_dir, scale)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Write a small dataset with many ties, nulls, padded values, duplicates and orphaned keys."""
    return write_dataset(
        tmp_path_factory.mktemp("rough"), generate_edge_case_tables(seed=7)
    )
