"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from formbook.operators.crowding import HOT_KEY_ROWS_SETTING
from formbook.session import build_session
from formbook.storage.files import VersionLog
from tests.building import write_tables
from tests.odd_tables import build_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crowded(configure) -> None:
    """Lower the hot-key threshold so the most frequent edge-case horses and races are hot keys."""
    configure(HOT_KEY_ROWS_SETTING, 22)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_at_publication(monkeypatch) -> Callable[[int], None]:
    """Return a function that makes the n-th subsequent table version commit fail.

    The failure occurs after the version's files are written but before they are added to the log.
    """
    original_publish = VersionLog.publish

    def inject_failure(remaining_calls: int) -> None:
        def publish_or_fail(self, document, after):
            nonlocal remaining_calls
            remaining_calls -= 1
            if remaining_calls == 0:
                raise Stopped
            return original_publish(self, document, after)

        monkeypatch.setattr(VersionLog, "publish", publish_or_fail)

    return inject_failure
