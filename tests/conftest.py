import os
import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session(
        app="tessera-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": f"{root}/checkpoints",
              "spark.default.parallelism": "4",
              "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-run-")
