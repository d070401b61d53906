import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.sources.folder import FolderStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Retry failed tasks, as a cluster would.
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST and a large UTC offset to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, tmp_path / "store")


@pytest.fixture
def mart(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, tmp_path / "mart")
