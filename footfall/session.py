"""Spark session setup and helpers for jobs that share a session."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall.layouts import Layout

Result = TypeVar("Result")

# Results do not depend on these settings; resource sizing is left to spark-submit.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing a year of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

CONCURRENT_JOBS = 8

_holds_lock = threading.Lock()
_active_holds: dict[tuple, tuple[int, ExitStack]] = {}


def get_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the library defaults."""
    builder = SparkSession.builder.appName("footfall")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def held(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings like ``overridden``, with reference counting across threads.

    The previous values are restored when the last block using the same settings exits.
    """
    key = (spark, *settings.items())
    with _holds_lock:
        ref_count, exit_stack = _active_holds.get(key, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(overridden(spark, settings))
        _active_holds[key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _holds_lock:
            ref_count, _ = _active_holds.pop(key)
            if ref_count > 1:
                _active_holds[key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, so reading it needs no Python worker."""
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(Layout(ddl).names)
    }
    return spark.createDataFrame(pa.table(columns), ddl)
