"""Shared fixtures for the local Spark session, test datasets and output locations."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millwatch.operators.series import ROWS_PER_SLICE_KEY
from millwatch.plans.lake import Lake
from millwatch.session import CHECKPOINT_DIR_KEY, build_session
from tests.awkward import generate_edge_case_tables, write_table

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a non-UTC zone with DST to expose time zone dependencies."""
    conf = {
        "spark.master": "local[*]",
        "spark.log.level": "OFF",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("millwatch-tests", conf)


@pytest.fixture(scope="session")
def recordings() -> Path:
    """The folder that holds the recorded datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in generate_edge_case_tables().items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_slices(configure: Callable[[str, object], None]) -> None:
    """Lower the slice size so the skewed machine in the edge-case dataset is split into slices."""
    configure(ROWS_PER_SLICE_KEY, 100)
