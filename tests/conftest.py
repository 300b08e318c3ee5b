import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from windlog.session import build_session
    s = build_session("local[4]", app_name="windlog-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        # Tests run locally; the shared folder for checkpoints is a fresh temporary one.
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="windlog-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return data_root() + "/sf0.001"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="windlog-test-")
