"""Shared fixtures for the Spark session and sample datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from delaylens.session import build_session
from tests.odd_rows import copy_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone other than UTC or the system's, to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Return the path to a six-week dataset with a few hundred observations."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a six-week dataset with a few thousand observations."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_sample(sample: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the sample with edge-case rows added for every rule."""
    return copy_with_edge_cases(sample, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Return an output path for published results, without creating the folder."""
    return str(tmp_path / "results")
