import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from panelcast.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(
        app="panelcast-tests",
        extra={"spark.checkpoint.dir": os.path.join(scratch, "shared")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
