"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from postlens.operators import joins
from postlens.session import session_builder
from postlens.sources.stores import ParquetStore
from tests import tables

pytest.register_assert_rewrite("tests.comparison", "tests.brute_force")


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone far from UTC to catch time zone dependencies."""
    session = (
        session_builder("postlens-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write edge-case tables with nulls, ties, duplicates and unusual text."""
    return tables.write(tmp_path_factory.mktemp("odd"), tables.make_edge_case_tables())


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table plans: no auto-broadcast, no partition coalescing and a low hot-key limit."""
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
