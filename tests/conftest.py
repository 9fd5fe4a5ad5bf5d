import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesmart-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("salesmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def tables_root():
    return _tables_root()


@pytest.fixture(scope="session")
def sf001(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture()
def store_root(spark):
    """A fresh folder for one test's store, below the session's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    return tempfile.mkdtemp(prefix="store-", dir=base if os.path.isdir(base) else None)
