import os
import tempfile

import pytest

from timefeat.session import local_session


def tables(scale: str) -> str:
    """Folder of the shared test tables at one scale (sf0.001, sf0.01, sf0.1, or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timefeat-tests-"))
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="timefeat-test-")
