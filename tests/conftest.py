import os
import tempfile

import pytest

from featherlake.session import local_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="featherlake-tests-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path)
