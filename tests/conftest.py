"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from rookwatch.session import create_session_builder
from tests import odd_tables
from tests.rows import write_data_folder
from tests.settings import LARGE_DATA_CONF, TEST_SPARK_CONF, changed


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Retry failed tasks once to mimic task retries on a cluster.
    builder = (
        create_session_builder("tests").master("local[*,2]").config(map=TEST_SPARK_CONF)
    )
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    session = builder.config("spark.checkpoint.dir", checkpoint_dir).getOrCreate()
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(changed(spark, {key: value}))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with changed(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test twice: with the default test settings and with `LARGE_DATA_CONF`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_folder() -> str:
    return _get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
