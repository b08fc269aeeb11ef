"""Shared fixtures for the Spark session and input folders."""

import os
from pathlib import Path

import pytest

from lanewright.session import MAX_FAN_OUT, MAX_GROUP_ROWS, build_session
from tests.compare import configure_shuffle_folder
from tests.networks import make_messy_network, write_network

# Limits low enough that tiny tables exercise the code paths for hot keys and oversized groups.
TIGHT_LIMITS = {MAX_FAN_OUT: 2, MAX_GROUP_ROWS: 20}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session tuned for tiny tables, where codegen and AQE would dominate the runtime."""
    shuffle_folder = configure_shuffle_folder(tmp_path_factory.getbasetemp())
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": shuffle_folder,
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    configure(TIGHT_LIMITS)


@pytest.fixture(scope="session")
def tight_session(spark):
    """Return a separate session with ``TIGHT_LIMITS`` always applied."""
    session = spark.newSession()
    for key, value in TIGHT_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def untidy_tables(tmp_path_factory) -> str:
    return write_network(
        tmp_path_factory.mktemp("untidy"), **make_messy_network(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_network(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def network(tmp_path_factory):
    """Return a factory that writes the given rows to a new folder of input tables."""
    return lambda **tables: write_network(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
