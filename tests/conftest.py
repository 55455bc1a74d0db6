from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.cases import create_test_lake
from tillwater.operators.ordered import MIN_CHUNK_ROWS_SETTING
from tillwater.session import build_session
from tillwater.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with a non-UTC time zone and a hot-key threshold low enough for test data."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many small plans once each, so the optimizing JIT compiler only slows them.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/St_Johns",
            MIN_CHUNK_ROWS_SETTING: "20",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Create an empty lake. Its path contains a space to catch missing quoting."""
    return create_test_lake(spark, tmp_path / "the shop")


@pytest.fixture
def inbox(tmp_path: Path) -> str:
    """Create an empty input directory for a job."""
    input_dir = tmp_path / "the inbox"
    input_dir.mkdir()
    return str(input_dir)
