import os
import tempfile

import pytest

from quoteworks.session import local_session


@pytest.fixture(scope="session")
def spark():
    # a fresh warehouse folder per test run, so managed tables never meet
    # folders left by an earlier run
    session = local_session(
        cores=4, conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="quoteworks-wh-")}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quoteworks-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quoteworks-t-")
