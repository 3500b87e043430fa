import os

import pytest

from fieldcatalog.session import build_session

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium():
    return os.path.join(DATA_ROOT, "sf0.01")
