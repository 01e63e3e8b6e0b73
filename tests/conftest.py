import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("brisa-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brisa-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(data_root() / "sf0.001")
