import os
from pathlib import Path

import pytest

from landledger.session import get_session
from tests.dirty_data import make_tables
from tests.helpers import with_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests are too short-lived to benefit from the higher JIT compilation tiers.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("landledger tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_adaptation(spark):
    """Disable auto-broadcast and AQE and use more partitions, so operators must handle skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with with_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def many_runs_dir(data_root) -> str:
    """Sample data with enough runs for cross-run comparisons."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def ensemble_dir(data_root) -> str:
    """Sample data with enough runs to measure a model's accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def dirty_tables() -> dict[str, list]:
    return make_tables(seed=1)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, dirty_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("dirty"), **dirty_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
