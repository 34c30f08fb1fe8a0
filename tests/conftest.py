import os

import pytest

from crawlsift.session import local_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    return local_session(8, app="crawlsift-tests")


@pytest.fixture(scope="session")
def tables_root():
    return data_dir()
