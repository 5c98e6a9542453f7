"""Spark session configuration, shared scratch storage and job execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

REQUIRED_SETTINGS = {
    # All dates and times in the lakehouse are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lookup joins rely on adaptive query execution to broadcast small tables and handle key skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Treat a partition as skewed at twice the median size instead of the default five times.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The JVM does not JIT-compile larger methods, such as one generated to cast a wide CSV record.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep a large backlog's open hourly windows off-heap, and upload only state changes per batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Above 2,000 shuffle partitions, Spark tracks only the average block size per task, so skew goes
# undetected unless this is set.
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

# These can only be set when a session starts.
STARTUP_SETTINGS = {
    _SKEWED_BLOCK_FACTOR_KEY: "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run unattended; use the event log for debugging.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a preconfigured session builder. Master and resources come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(
        map=REQUIRED_SETTINGS | STARTUP_SETTINGS
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply required settings and any unset defaults. Cluster sizing is left to the deployment."""
    defaults = dict(PREFERRED_SETTINGS)
    if _is_local(spark):
        # The default of 200 streaming state partitions is far too many for a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Task overhead is low in local mode, so even a 1 MB shuffle is worth parallelizing.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "256k"
    elif spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, None) is None:
        warnings.warn(
            f"Start Spark with {_SKEWED_BLOCK_FACTOR_KEY}=2, or large joins may not split hot keys"
        )

    unset = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    for key, value in (unset | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with the same config plus ``overrides``, without affecting other jobs."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The scratch location that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="strata-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/strata-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Plan or run independent Spark jobs concurrently to improve cluster utilization.

    The first failure cancels pending jobs and is re-raised once running jobs have finished.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
