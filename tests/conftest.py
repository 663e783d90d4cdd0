"""Shared fixtures: the Spark session and the test exports."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_export as odd
from tests import tiny_export as tiny
from tests.builders import write_export
from threadlake.plans.lake import Lake
from threadlake.runtime.session import JOB_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session set to UTC+05:45 to catch results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=JOB_SETTINGS)
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample exports `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(samples: Path) -> str:
    """A sample export with 10,000 messages."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory: pytest.TempPathFactory, sample_export: str) -> str:
    """The sample export plus edge-case rows and a heavily skewed key."""
    return write_export(
        tmp_path_factory.mktemp("odd"), odd.tables(), base=sample_export
    )


@pytest.fixture(scope="session")
def tiny_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An export small enough to compute every expected result by hand."""
    return write_export(tmp_path_factory.mktemp("tiny"), tiny.tables())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An export whose tables have no rows."""
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """An empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database() -> str:
    """The name of a database that does not exist yet."""
    return f"test_{uuid.uuid4().hex[:12]}"


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate production-scale inputs."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
