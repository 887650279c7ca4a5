import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.inputs import SCHEMAS
from tests import awkward
from tests.support import connect_duckdb, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="the inputs on which jobs are compared with their definitions: 'awkward' (sf0.01 plus odd rows), "
        "'empty', or the name of a folder under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of very short stages, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so the tests use one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, test_data, tmp_path_factory):
    dataset_name = request.config.getoption("--tables", "awkward")
    if dataset_name == "awkward":
        return awkward.extend(test_data / "sf0.01", tmp_path_factory.mktemp("awkward"))
    if dataset_name == "empty":
        return write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
        )
    return str(test_data / dataset_name)


@pytest.fixture(scope="session")
def database(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
