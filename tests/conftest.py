import os
from pathlib import Path

import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a non-UTC time zone, to catch code that depends on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Make small tables run like large ones: many tasks, many Arrow batches and shuffle joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def without_mllib_scoring(monkeypatch):
    """Fail if rows are scored by an MLlib forest, which serializes all its nodes to do so."""

    def fail_on_transform(*_):
        raise AssertionError("an MLlib forest was asked to score")

    monkeypatch.setattr(RandomForestRegressionModel, "transform", fail_on_transform)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Multi-file edge-case tables with missing values, ties, duplicates and malformed text."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(), files=3
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the regular tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {name: [] for name in made_up.SCHEMAS}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)
