import os
from contextlib import chdir
from pathlib import Path

import pytest

from codeweft.session import build_session
from tests import samples
from tests.models.terms import Tables

SPARK_SETTINGS = {
    "spark.master": "local[3]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "3",
    # Use a time zone with daylight saving to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Keep tiny tables in several partitions, as large ones would be.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Treat kilobytes of data as large, and keep Spark's default of not forcing skew join optimization.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session started in a temp directory so that, as on a cluster, workers lack the package."""
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("codeweft-tests", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_DATA_SETTINGS}
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Small generated tables with many nulls, ties, duplicates and malformed records."""
    return Tables(
        samples.write_sample_tables(tmp_path_factory.mktemp("odd tables [1]"))
    )


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def provided_tables():
    return Tables(get_test_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def provided_odd_tables():
    """The provided tables with nulls and duplicate rows. Skips the test if they are unavailable."""
    if not get_test_data_dir("odd").exists():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return Tables(get_test_data_dir("odd"))
