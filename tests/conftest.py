import os

import pytest

from ephysflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", app="ephysflow-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
