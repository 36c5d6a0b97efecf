import os

import pytest

from keyfold import Paths, Workspace
from keyfold.jobs.common import read_raw_tables
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sources(spark, awkward_dir):
    return read_raw_tables(spark, awkward_dir)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    with settings(spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}):
        yield


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, Paths.under(str(tmp_path)))
