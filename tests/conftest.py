import os
import tempfile

import pytest

from marketlake.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="marketlake-tests")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="marketlake-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
