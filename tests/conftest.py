"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from formbook.session import build_session
from tests.damage import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start outside the repository so that Python workers can't import Formbook, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the small dataset, which has five short seasons."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the medium dataset, which has all eighteen seasons."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the large dataset, which has enough games to evaluate a model's ranking quality."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def damaged_dir(small_dir, tmp_path_factory) -> str:
    """Path to a copy of the small dataset with many more nulls, NaNs and duplicates."""
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(Path(small_dir), output_dir)
    return str(output_dir)
