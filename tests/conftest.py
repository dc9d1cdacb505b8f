"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from starcast.session import build_session
from tests.odd_site import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starcast-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with 2,000 training ratings."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Dataset with 20,000 training ratings, enough to evaluate a model."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small tables of edge-case rows, each written out of order across three files."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def pool():
    """Thread pool for running small queries concurrently, since each mostly waits on Spark."""
    executor = ThreadPoolExecutor(max_workers=4)
    yield executor
    executor.shutdown(cancel_futures=True)
