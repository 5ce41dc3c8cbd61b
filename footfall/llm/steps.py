"""Materialise steps as Parquet tables in the shared checkpoint directory to truncate lineage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from footfall.session import overridden
from footfall.sources import scratch
from footfall.sources.scratch import temporary_tables

Materialiser = Callable[[DataFrame], DataFrame]

# A step's shuffle files are never read once it is materialised. Without this setting they would
# fill the executors' disks until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_store_result: ContextVar[Materialiser] = ContextVar(
    "store_result", default=scratch.stored
)


def materialise_result(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a table that remains available for the caller to read."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _store_result.get()(df)


@contextmanager
def releasing_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables backing the results of operators called within the block.

    Write out any results that are still needed before the block exits.
    """
    with temporary_tables(spark) as write:
        reset_token = _store_result.set(write)
        try:
            yield
        finally:
            _store_result.reset(reset_token)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like ``materialise_result`` whose tables are deleted on exit."""
    with temporary_tables(spark) as write:

        def materialise(df: DataFrame) -> DataFrame:
            with overridden(spark, _SHUFFLE_CLEANUP_CONF):
                return write(df)

        yield materialise
