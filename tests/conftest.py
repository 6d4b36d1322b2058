import os
import tempfile

import pytest

from tracklake.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tracklake-tests-")
    session = build_session("local[4]", app_name="tracklake-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                        "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{data_dir()}/sf0.01"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
