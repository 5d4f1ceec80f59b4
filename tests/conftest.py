"""Shared pytest fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from tests.odd_tables import write_tables
from varve.plans.lake import Lake
from varve.session import build_session
from varve.sources.locations import SHARED_FOLDER_CONF_KEY, Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_CONF_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the input tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), seed=1, size=900)


@pytest.fixture(scope="session", params=["usual", "odd", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    """Return an input table directory, parametrized over realistic, edge-case and empty datasets."""
    if request.param == "usual":
        return str(request.getfixturevalue("test_data") / "sf0.01")
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return write_tables(tmp_path_factory.mktemp("empty"), seed=1, size=0)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def lake(folder) -> Lake:
    return Lake(folder / "lake", prefix=f"test_{uuid.uuid4().hex[:8]}_")
