import os
import tempfile

import pytest

from shoplens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-tests-")
    session = build_session(master="local[4]", app_name="shoplens-tests", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": f"{scratch}/checkpoints",
                               "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
