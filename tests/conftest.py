import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("peerlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="peerlake-warehouse-"))
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests only: give the session a checkpoint folder when none is configured.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="peerlake-test-"))
    yield session
    session.stop()


@pytest.fixture()
def table_name():
    """A data table that does not exist yet."""
    return f"research_{uuid.uuid4().hex}"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="peerlake-out-")
