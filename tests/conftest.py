"""Shared fixtures. Set the TEST_DATA_DIR environment variable to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from maskline.plans.load import LoadSettings
from maskline.session import build_session
from tests.awkward_tables import generate_edge_case_rows
from tests.builders import write_tables

# On inputs this small, the optimizing JIT compiler and heap resizing cost more than they save.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m -Xms2g"


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        # Dates and hours must be computed in UTC even when the session time zone has a fractional-hour offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def any_data_dir(request, spark) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(tmp_path) -> LoadSettings:
    return LoadSettings(
        str(tmp_path / "persons"), str(tmp_path / "quarantine"), year=2025
    )
