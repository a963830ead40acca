"""Shared fixtures for the Spark session and sample data paths."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import start_session

pytest.register_assert_rewrite("tests.compare")

# Tests run thousands of tiny query plans, so the JVM's optimising JIT costs more than it saves.
LIGHTWEIGHT_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": LIGHTWEIGHT_JVM_OPTIONS,
            "spark.log.level": "ERROR",
        }
    )


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_folder("sf0.01")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a setter for Spark session config, and unset the modified keys after the test."""
    modified_keys = set()

    def set_conf(key: str, value: object) -> None:
        modified_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)
