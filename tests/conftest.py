import os
import tempfile

import pytest

from tideline.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tideline-tests-")
    session = local_session("tideline-tests", cores="*", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tideline-run-")
