"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Joins rely on adaptive query execution (AQE) to handle hot keys. By default, AQE won't split
    # a skewed partition if that would introduce an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Statuses and address lists compress so well that a small file can be too large to broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Let each task write up to a month of daily partitions concurrently to avoid sorting and spilling.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Two streaming queries keep per-invoice state, which must stay off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Spark regenerates the full plan description after each stage, even when the UI is disabled.
HEADLESS_DEFAULTS = {"spark.sql.ui.explainMode": "simple"}

# Static settings that can only be set at session startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A single run compiles more classes than the default codegen cache holds, so consecutive runs
    # would recompile all of them every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the library's jobs. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("invoice-chaser")
    builder = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS`, plus `HEADLESS_DEFAULTS` if the UI is disabled, without overriding existing values."""
    headless = spark.conf.get("spark.ui.enabled", "true").lower() == "false"
    for key, value in (SQL_DEFAULTS | (HEADLESS_DEFAULTS if headless else {})).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in submission order.

    All actions finish before the first failure is raised, so no write is left in progress.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
