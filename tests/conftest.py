"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from gridtide.session import build_session
from gridtide.storage.lake import Lake
from tests.builders import collect_sorted_rows, write_feeds
from tests.odd_rows import copy_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a non-UTC time zone to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> str:
    """Return the directory that holds the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_data(sample_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the smallest sample tables plus edge-case rows."""
    data_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(os.path.join(sample_root, "sf0.001"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def medium_data(sample_root: str) -> str:
    """Return the directory with sample tables large enough to measure model accuracy."""
    return os.path.join(sample_root, "sf0.01")


@pytest.fixture
def answer(spark: SparkSession, tmp_path) -> Callable[..., list[tuple]]:
    """Return a function that writes feeds, queries all feeds written so far, and collects rows."""
    return lambda query, *columns, **feeds: collect_sorted_rows(
        query(spark, write_feeds(tmp_path, **feeds)), *columns
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    """Return an empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Provide a function that overrides session settings until the test ends."""
    original_settings: dict[str, str] = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
