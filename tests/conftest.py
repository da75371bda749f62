import os
import tempfile

import pytest

from ticklake.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("ticklake-tests", cores="4", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticklake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ticklake-test-")
