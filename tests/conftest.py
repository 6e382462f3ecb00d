"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hourbook.folders import CHECKPOINT_DIR_KEY
from hourbook.session import build_session
from hourbook.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.getActiveSession() or build_session("local[*]", settings)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def samples() -> dict[str, str]:
    """Return the sample data directories, keyed by size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(root / "sf0.001"),
        "medium": str(root / "sf0.01"),
        "large": str(root / "sf0.1"),
    }


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, samples) -> str:
    """Return a directory containing the small sample with edge-case rows added to every table."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_tables(seed=1),
        added_to=samples["small"],
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
