import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from iocpulse.session import checkpoint_root, local_session

    s = local_session(cores=4, shuffle_partitions=4, app="iocpulse-tests")
    checkpoint_root(s, fallback=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def scale_folder(data_dir: str, scale: str) -> str:
    """The folder of one scale; the small odd-rows copy is skipped where it is not provided."""
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables under {data_dir}")
    return folder
