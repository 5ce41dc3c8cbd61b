"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.files import glob, resolve_path, get_folder_size

CHECKPOINT_SETTING = "spark.checkpoint.dir"

NUM_DAY_GROUPS = 8
DAY_GROUP_BYTES_PER_TASK = 64 << 20
_DAY_GROUP_COLUMN = "day_group"

_checkpoint_root_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            parent_dir = resolve_path(spark, configured_dir)[1].toString().rstrip("/")
            if not (current_dir or "").startswith(f"{parent_dir}/"):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="footfall-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage for output that the caller will read back."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint for reuse across branches of a plan."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is cheaper than a checkpoint for large or wide data."""
    return _written(rows, new_scratch_path(rows.sparkSession, "table"))


class DayGroupedTable:
    """A scratch table at a new ``path``, with dates assigned round-robin to a few partitions.

    This lets shuffle output that is not clustered by date be written to daily tables without
    another shuffle, and without every task writing a small file to every date partition.
    """

    def __init__(self, rows: DataFrame, path: str, day: str, *order: str):
        day_group = F.pmod(F.zeroifnull(F.unix_date(day)), NUM_DAY_GROUPS)
        sorted_df = rows.withColumn(_DAY_GROUP_COLUMN, day_group).sortWithinPartitions(
            _DAY_GROUP_COLUMN, *order
        )
        sorted_df.write.parquet(path, partitionBy=_DAY_GROUP_COLUMN, compression="zstd")
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folders = glob(self._spark, f"{path}/{_DAY_GROUP_COLUMN}=*")

    def read(self) -> DataFrame:
        return self._load(*self._folders)

    def by_days(self) -> DataFrame:
        """Read all rows into size-bounded partitions that each cover a single day group."""

        def read_day_group(directory: str) -> DataFrame:
            # Use at least two partitions: Spark would union single-partition groups into one task.
            num_partitions = max(
                2,
                get_folder_size(self._spark, directory) // DAY_GROUP_BYTES_PER_TASK + 1,
            )
            return self._load(directory).coalesce(num_partitions)

        return reduce(
            DataFrame.union, [*map(read_day_group, self._folders)] or [self.read()]
        )

    def _load(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stored`` whose Parquet tables are deleted on exit."""
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: _written(rows, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path on shared storage for scratch tables, and delete it on exit."""
    temp_dir = new_scratch_path(spark, "tables")
    try:
        yield temp_dir
    finally:
        file_system, hadoop_path = resolve_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
