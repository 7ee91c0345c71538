import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebook.operators.joins import MAX_BROADCAST_BYTES_SETTING
from closebook.operators.skew import MIN_HOT_ROWS_SETTING
from closebook.session import build_session, overridden
from tests.books import SourceFolder
from tests.messy import generate_messy_tables

pytest.register_assert_rewrite("tests.comparing")

# Exercise the large-data code paths with a few hundred rows: lower the hot-key threshold and disable broadcasts.
LARGE_DATA_SETTINGS = {
    MAX_BROADCAST_BYTES_SETTING: "-1",
    MIN_HOT_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Reduce compilation overhead, which dominates the runtime of the suite's thousands of tiny jobs.
SHORT_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", SHORT_JOB_SETTINGS | settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with default settings, and with a low hot-key threshold and broadcasts disabled."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def books(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., SourceFolder]:
    """Return a factory that writes source tables from lists of rows; unspecified tables are empty."""
    return lambda **tables: SourceFolder(tmp_path_factory.mktemp("books"), **tables)


@pytest.fixture(scope="session")
def messy_books(books: Callable[..., SourceFolder]) -> SourceFolder:
    return books(**generate_messy_tables(seed=1))


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
