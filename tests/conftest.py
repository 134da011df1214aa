"""Shared fixtures for the Spark session and input data directories."""

import contextlib
import os

import pytest

from tabmill.session import get_spark_session
from tabmill.sources.tables import literal_table
from tests import odd_rows


@pytest.fixture(scope="session")
def spark():
    """Create a session with shuffle partition coalescing disabled, in a time zone with daylight saving time."""
    session = get_spark_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root():
    """Return the root directory of the input tables, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_root):
    """Return the input directory for the smallest scale factor with enough data to train models."""
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tables_root, tmp_path_factory):
    """Return a directory containing the smallest input tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_rows.copy_tables_with_edge_cases(
        os.path.join(tables_root, "sf0.001"), output_dir
    )
    return str(output_dir)


@pytest.fixture
def table(spark):
    """Return a function that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: literal_table(spark, rows, schema)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the rest of the test."""
    with contextlib.ExitStack() as stack:

        def set_conf(key, value):
            previous = spark.conf.get(key, None)
            stack.callback(
                lambda: (
                    spark.conf.unset(key)
                    if previous is None
                    else spark.conf.set(key, previous)
                )
            )
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def no_broadcasts(setting):
    """Disable automatic broadcast joins."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
