import os
import tempfile

import pytest

from parcelval.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="parcelval-tests-")
    session = build_session("local[*]", 8, "parcelval-tests", conf={
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.parcelval.workDir": f"{scratch}/work",
        "spark.driver.memory": "8g",
    })
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
