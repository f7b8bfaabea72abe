"""Spark session setup, scratch storage and checkpointing."""

from __future__ import annotations

import functools
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokeflow.sources.storage import escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings only affect performance and cleanup, not results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Prevent checkpoints from accumulating in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An OD row is about ten bytes on disk, so a default-sized split has too many rows for a task.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Pack more files per task: most landing files are tiny, and each task writes its own output.
    "spark.sql.files.openCostInBytes": "128k",
    # Each task writes to only a few partitions, so one open writer per partition avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Otherwise, scanning explicit paths launches one task per file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

MAX_TASK_ROWS = 500_000
_MIN_TASK_ROWS = 20_000

T = TypeVar("T")
_settings_lock = threading.Lock()
_settings_in_use: dict[tuple, tuple[dict[str, str | None], int]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, respecting the master and SQL settings from ``spark-submit``."""
    builder = SparkSession.builder.appName("spokeflow")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_settings(spark, _resolve_sql_settings(spark))
    return spark


def use_sql_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies any :data:`SQL_DEFAULTS` the session has not set."""
    return temporary_settings(spark, _resolve_sql_settings(spark))


def get_max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum number of file bytes a single task should read."""
    size = _resolve_sql_settings(spark)["spark.sql.files.maxPartitionBytes"]
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate how many tasks are needed to aggregate and sort ``row_count`` rows in memory.

    AQE sizes partitions by compressed bytes and never increases an aggregate's partition count.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
    )
    return max(math.ceil(row_count / MAX_TASK_ROWS), parallelism, 1)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit.

    Threads may apply the same settings concurrently; the last to exit restores the previous values.
    """
    scope_key = (spark, *settings.items())
    with _settings_lock:
        current = {key: spark.conf.get(key, None) for key in settings}
        previous, ref_count = _settings_in_use.get(scope_key, (current, 0))
        _apply_settings(spark, settings)
        _settings_in_use[scope_key] = previous, ref_count + 1
    try:
        yield
    finally:
        with _settings_lock:
            _, ref_count = _settings_in_use.pop(scope_key)
            if ref_count > 1:
                _settings_in_use[scope_key] = previous, ref_count - 1
            else:
                _apply_settings(spark, previous)


def _resolve_sql_settings(spark: SparkSession) -> dict[str, str]:
    return {key: spark.conf.get(key, default) for key, default in SQL_DEFAULTS.items()}


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory for local mode that lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="spokeflow-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which also stores Spark checkpoints.

    The directory comes from ``spark.checkpoint.dir``. That setting is optional only in local
    mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _settings_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors can reach"
                )
            shared_dir = _get_local_temp_dir().name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a unique name for a directory, namespace or run."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    with use_sql_defaults(df.sparkSession):
        return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, as an alternative to :func:`checkpoint` for iterative joins.

    A checkpoint inherits its plan's size estimate, and a join multiplies its inputs' estimates. The
    estimate's digit count would double each iteration, until planning cost more than execution.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` on ``df`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_columns)), observation.get


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
