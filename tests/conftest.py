"""Shared fixtures: the Spark session, raw exports and lakehouses used across test modules."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strata.jobs.daily import run_daily
from strata.plans.catalog import DEFAULT_AS_OF
from strata.session import session_builder
from strata.sources.lakehouse import Lakehouse
from strata.sources.table import Table
from strata.streaming.hourly import start_hourly_rollup
from strata.streaming.runtime import read_events
from tests.exports import land_csv, generate_edge_case_records, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("strata tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Tests rerun the same plans on small inputs, so codegen compilation dominates runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Make shuffle statistics as coarse at 32 partitions as on a cluster with thousands.
        .config("spark.shuffle.minNumPartitionsToHighlyCompress", "16")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def crash(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """Return a context manager that fails a job just before or after it publishes rows."""

    @contextmanager
    def crash_on_publish(table_name: str, after: bool = False) -> Iterator[None]:
        original_publish = Table._publish

        def failing_publish(table: Table, version) -> None:
            should_fail = table.path.endswith(f"/{table_name}") and version.folders
            if after or not should_fail:
                original_publish(table, version)
            if should_fail:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Table, "_publish", failing_publish)
            yield

    return crash_on_publish


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample exports",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), **generate_edge_case_records())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


def _loaded(spark: SparkSession, raw_dir: str, lake_dir: Path) -> Lakehouse:
    lake = Lakehouse(spark, str(lake_dir))
    run_daily(spark, raw_dir, lake.path, DEFAULT_AS_OF, fail_on_error=False)
    events = read_events(spark, raw_dir, files_per_trigger=None)
    start_hourly_rollup(events, lake, interval=None).awaitTermination()
    return lake


@pytest.fixture(scope="session")
def odd_lake(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Lakehouse:
    """Load the ``odd_export`` records from CSV into a lakehouse. Tests must not modify it."""
    landing_dir = land_csv(
        tmp_path_factory.mktemp("odd-csv"), **generate_edge_case_records()
    )
    return _loaded(spark, landing_dir, tmp_path_factory.mktemp("odd-lake"))


@pytest.fixture(scope="session")
def empty_lake(
    spark: SparkSession, empty_export: str, tmp_path_factory: pytest.TempPathFactory
) -> Lakehouse:
    """Load empty sources into a lakehouse. Tests must not modify it."""
    return _loaded(spark, empty_export, tmp_path_factory.mktemp("empty-lake"))
