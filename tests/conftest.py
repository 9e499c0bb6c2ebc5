"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.builders import write_tables
from tillroll.plans.silver import silver_transactions
from tillroll.session import session_builder
from tillroll.sinks.batches import BatchTable
from tillroll.sinks.key_index import KeyIndex

pytest.register_assert_rewrite("tests.comparison")

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder("tillroll-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of queries too short to benefit from the optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def stop_at_write(monkeypatch) -> Callable[[int], None]:
    """Return a function that injects a crash right after the n-th subsequent batch write."""

    def inject_failure(fail_after: int) -> None:
        write_counter = count(1)

        def wrap_write(write: Callable) -> Callable:
            def write_and_maybe_fail(*args) -> None:
                write(*args)
                if next(write_counter) == fail_after:
                    raise InterruptedError("stopped by the test")

            return write_and_maybe_fail

        monkeypatch.setattr(BatchTable, "write", wrap_write(BatchTable.write))
        monkeypatch.setattr(KeyIndex, "add", wrap_write(KeyIndex.add))

    return inject_failure


def sample_tables(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def large_silver(spark, large_tables, tmp_path_factory) -> str:
    """Publish the silver layer for the large sample tables and return its directory."""
    output_dir = str(tmp_path_factory.mktemp("large_silver"))
    silver_transactions(spark, large_tables, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
