"""Fixtures for the shared Spark session, the shared test datasets, and small edge-case tables."""

import os

import pytest

from barlytics.session import create_local_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(n_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
