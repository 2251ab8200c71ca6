"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loglantern.session import build_session
from loglantern.sources.zones import Zones
from tests import awkward
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a half-hour offset and a DST change in the test data."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The tables are tiny, so code compilation and file creation dominate the run time.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at all three scale factors."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_folder(
    tmp_path_factory: pytest.TempPathFactory, awkward_tables: dict
) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def zones(tmp_path: Path) -> Zones:
    return Zones(str(tmp_path / "zones"))
