import os

import pytest

from reelwise.session import create_session_builder
from tests import samples
from tests.support import LARGE_SCALE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("reelwise-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield
