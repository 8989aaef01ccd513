"""SparkSession setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 12


def get_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Any other session produces the same results."""
    builder = SparkSession.builder.appName("caseload").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            # Split skewed join partitions even if that adds a shuffle downstream.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # The JVM does not JIT-compile methods above this bytecode size, so Spark should avoid them.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # A refresh generates several hundred classes, many of them more than once.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Recording the Python call site of every column operation triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf_overrides or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's modifiable config plus overrides, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run tasks that trigger Spark jobs in a thread pool and return their results under the same keys.

    A single small aggregation leaves most of a cluster idle, so jobs are submitted concurrently. Waits for
    all tasks to finish before returning or raising the first exception in submission order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
    return {key: future.result() for key, future in futures.items()}
