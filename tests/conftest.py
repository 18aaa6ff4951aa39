import os
from pathlib import Path

import pytest

from fourmill.session import get_session
from fourmill.settings import configured
from tests import odd_rows
from tests.support import TINY_LIMITS, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
    }
    session = get_session("fourmill-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(spark):
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=[{}, TINY_LIMITS], ids=["default limits", "tiny limits"])
def any_limits(spark, request):
    with configured(spark, request.param):
        yield
