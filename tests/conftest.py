import os
import tempfile

import pytest

from powertrail.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "powertrail-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"),
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
