"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16

# HotSpot does not JIT-compile methods over 8000 bytes, but Spark codegen produces larger ones.
# Wide projections benefit from being split even somewhat below that limit.
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_WIDE_ROW_METHOD_BYTES = "5000"
# A task that has this many files open sorts its remaining rows instead of opening more.
_MAX_OPEN_FILES = "64"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketches are grouped by zone; the default of 128 groups would trigger sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A task processing a monthly file writes to few partitions, so it can skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Tables partitioned by day have many small folders; avoid launching a listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Iterative jobs repeat the same stages; these settings let Spark reuse the compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    _HUGE_METHOD_LIMIT_KEY: "8000",
}

_lock = threading.Lock()
_active_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. The library also works with other sessions."""
    builder = SparkSession.builder.appName("tripmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    Overrides are reference-counted: the original value is restored when the last context exits.
    """
    with _lock:
        ref_count, original = _active_conf_overrides.get(
            (spark, key), (0, spark.conf.get(key))
        )
        _active_conf_overrides[spark, key] = ref_count + 1, original
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            ref_count, original = _active_conf_overrides.pop((spark, key))
            if ref_count > 1:
                _active_conf_overrides[spark, key] = ref_count - 1, original
            else:
                spark.conf.set(key, original)


def wide_row_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark split codegen stages that are too large to JIT-compile.

    Projecting the 30 fact columns produces such a stage, and runs several times faster when split.
    """
    return session_setting(spark, _HUGE_METHOD_LIMIT_KEY, _WIDE_ROW_METHOD_BYTES)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily use concurrent output writers so that partitioned writes skip the sort.

    By default, a task buffers all its rows in memory, uncompressed, to sort them by partition.
    """
    # Decide whether to sort at execution time rather than planning time, because a write on
    # another thread may start inside this context and continue after it exits.
    with (
        session_setting(spark, "spark.sql.optimizer.plannedWrite.enabled", "false"),
        session_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        ),
    ):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the setting is missing, a single-machine session gets a temporary folder that lasts as
    long as the process. A cluster does not, because its executors could not reach that folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so large results benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    A failure is raised only after all jobs have finished, so no writes are left in flight.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tripmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
