"""Parquet tables with atomic commits that tolerate failed or retried writes.

Every write goes to a new numbered folder and is committed only once Spark has written its
``_SUCCESS`` marker, so readers never see a partial write. A table supports one writer at a time.

A table instance deletes only folders that it wrote itself. Obsolete folders from earlier runs are
ignored by readers, and ``superseded`` lists them for a retention job.
"""

import logging
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import held
from footfall.sources.buckets import BUCKET, BucketSpec
from footfall.sources.files import glob, resolve_path, name_of, get_folder_size

logger = logging.getLogger(__name__)

SNAPSHOT = "snapshot"
DELETED = "_deleted"
_COMPACTION_PREFIX = "fold_from_"
_COMMIT_NUMBER = "_commit"
_LABEL_PATTERN = r"[\w-]+"
_COMMIT_PATH_PATTERN = re.compile(
    rf".*/(?P<number>\d{{8}})-(?P<label>{_LABEL_PATTERN})-[0-9a-f]{{8}}"
)

# Upserts are compacted into a snapshot once they make up this fraction of a table's bytes.
COMPACTION_RATIO = 0.2

# For a write partitioned by day or bucket, Spark would first sort all of a task's rows, and an
# input split of the export decompresses to gigabytes. With concurrent writers, a task keeps a file
# open per partition and sorts only the rows that remain once it reaches this limit. Small pages
# keep the buffers of the open files small.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
SMALL_PAGE_OPTIONS = {"parquet.page.size": str(256 << 10)}

# Parquet footers store row counts, but only Spark's V2 reader pushes a count down to them, so a
# table must be both loaded and counted under these settings.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written yet."""


class Commit(NamedTuple):
    """A single write to a table and its output folder."""

    number: int
    label: str
    folder: str

    @property
    def first(self) -> int:
        """The earliest commit number covered. A compaction covers ``first`` through ``number``."""
        return (
            int(self.label.removeprefix(_COMPACTION_PREFIX))
            if self.label.startswith(_COMPACTION_PREFIX)
            else self.number
        )


class StoredTable:
    """A table made of the commits under one path. If omitted, ``schema`` is inferred on read.

    With ``buckets``, which require a schema, readers can pass ``only`` to read a subset of buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.buckets = buckets
        self._written: set[str] = set()

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        markers = glob(self.spark, f"{self.path}/*/_SUCCESS")
        return parse_commits(marker.removesuffix("/_SUCCESS") for marker in markers)

    def exists(self) -> bool:
        return bool(self.commits())

    def holds(self, label: str) -> bool:
        """Return whether a completed commit with this label exists on disk."""
        return any(commit.label == label for commit in self.commits())

    def superseded(self) -> list[str]:
        """Return the folders made obsolete by later commits, including those of failed writes."""
        active_commits = self._current()
        latest = max(commit.number for commit in active_commits)
        writes = parse_commits(glob(self.spark, f"{self.path}/*"))
        return [
            write.folder
            for write in writes
            if write.number <= latest and write not in active_commits
        ]

    def tidy(self) -> None:
        """Delete superseded folders written by this instance. Long-running jobs must call this."""
        if self._written:
            for folder in self._written.intersection(self.superseded()):
                self.discard(folder)

    def discard(self, folder: str) -> None:
        """Delete a folder written by this instance. Raise ``KeyError`` for any other folder."""
        self._written.remove(folder)
        file_system, location = resolve_path(self.spark, folder)
        file_system.delete(location, True)

    def _current(self) -> list[Commit]:
        """Return the latest snapshot, if any, and later commits not replaced by a compaction."""
        commits = self.commits()
        if not commits:
            raise MissingTableError(f"nothing has been stored at {self.path}")
        active_commits: list[Commit] = []
        for commit in sorted(commits, key=lambda c: (-c.number, c.first)):
            if not active_commits or commit.number < active_commits[0].first:
                active_commits.insert(0, commit)
            if commit.label == SNAPSHOT:
                break
        return active_commits

    def _next_number(self) -> int:
        return max((commit.number for commit in self.commits()), default=0) + 1

    def _commit(
        self, writer: DataFrameWriter, label: str, number: int | None = None
    ) -> str:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds letters, digits, '_' and '-', not {label!r}"
            )
        name = f"{number or self._next_number():08d}-{label}-{uuid.uuid4().hex[:8]}"
        folder = resolve_path(self.spark, f"{self.path}/{name}")[1].toString()
        self._written.add(folder)
        try:
            with held(self.spark, UNSORTED_WRITE_SETTINGS):
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
                ).save(folder)
        except Exception:
            self.discard(folder)
            raise
        logger.info("stored %s", folder)
        return folder

    def _fold_batches(self, fan_in: int) -> None:
        """Run tiered compaction: merge ``fan_in`` batches, then ``fan_in`` compactions, and so on.

        This keeps the folder count low and rewrites each row only once per level. The latest batch
        is excluded because it may be replayed.
        """

        def get_level(commit: Commit) -> int:
            num_batches = commit.number - commit.first + 1
            return next(
                n for n in range(num_batches) if fan_in ** (n + 1) > num_batches
            )

        while True:
            candidates = [
                commit for commit in self._current()[:-1] if commit.label != SNAPSHOT
            ][-fan_in:]
            if len(candidates) < fan_in or get_level(candidates[0]) > get_level(
                candidates[-1]
            ):
                return
            df = self._load(*(commit.folder for commit in candidates))
            self._commit(
                self._writer(df),
                f"{_COMPACTION_PREFIX}{self._after(candidates[0])}",
                candidates[-1].number,
            )

    def _after(self, commit: Commit) -> int:
        """Return the previous active commit's number plus one, so compaction covers replays too."""
        return (
            max(
                (c.number for c in self._current() if c.number < commit.first),
                default=0,
            )
            + 1
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write
        if self.buckets:
            writer = (
                self.buckets.arranged(rows)
                .write.partitionBy(BUCKET)
                .options(**SMALL_PAGE_OPTIONS)
            )
        return writer.format("parquet").option("compression", "zstd")

    def _load(self, *folders: str, only: Collection[int] | None = None) -> DataFrame:
        if only is not None:
            bucket_dirs = {f"{BUCKET}={bucket_id}" for bucket_id in only}
            child_paths = (
                path for folder in folders for path in glob(self.spark, f"{folder}/*")
            )
            folders = tuple(
                path for path in child_paths if name_of(path) in bucket_dirs
            )
        reader = self.spark.read.option("recursiveFileLookup", bool(self.buckets))
        return reader.load(list(folders), format="parquet", schema=self.schema)


class AppendTable(StoredTable):
    """An append-only table of labelled batches. A replayed batch replaces its earlier version.

    With ``fold_every``, older batches are compacted, and only the latest may be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        fold_every: int | None = None,
        buckets: BucketSpec | None = None,
    ):
        super().__init__(spark, path, schema, buckets)
        self.fold_every = fold_every

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append a batch and return it as read back from storage."""
        folder = self._commit(self._writer(rows), label)
        if self.fold_every:
            self._fold_batches(max(self.fold_every, 2))
        return self._load(folder)

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        return self._load(*(commit.folder for commit in self._current()), only=only)

    def batches(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each batch label, oldest first."""
        return {commit.label: self._load(commit.folder) for commit in self._current()}

    def _current(self) -> list[Commit]:
        return sorted({commit.label: commit for commit in super()._current()}.values())


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null ``key``, updated by labelled batches.

    An upsert writes only the changed rows, and ``read`` merges them with the latest snapshot. Every
    ``fold_every`` batches, the upserts are compacted into a new snapshot if they are large enough
    relative to it, and otherwise only with each other. Compaction cost therefore scales with the
    volume of changes, not the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        fold_every: int = 32,
        schema: str | None = None,
        buckets: BucketSpec | None = None,
    ):
        storage_schema = schema and f"{schema}, {DELETED} boolean, {_COMMIT_NUMBER} int"
        super().__init__(spark, path, storage_schema, buckets)
        self.key = list(key)
        self.fold_every = fold_every

    def replace(self, rows: DataFrame) -> None:
        self._commit(self._writer(rows), SNAPSHOT)

    def upsert(self, rows: DataFrame, label: str = "changes") -> None:
        """Insert or update ``rows``, one per key. Replaying the latest upsert is idempotent.

        A row whose ``DELETED`` column is true is a tombstone and deletes its key.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        versioned_df = rows.withColumn(_COMMIT_NUMBER, F.lit(self._next_number()))
        self._commit(self._writer(versioned_df), label)
        if self._worth_a_snapshot():
            self.replace(self.read())
        else:
            self._fold_batches(max(self.fold_every, 2))

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """Return the current table state. Later writes do not affect the returned DataFrame."""
        commits, snapshot_df = self._current(), None
        if commits[0].label == SNAPSHOT:
            snapshot_df = self._snapshot(commits.pop(0).folder, only)
        if not commits:
            return snapshot_df
        changes_df = self._load(*(commit.folder for commit in commits), only=only)
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc(_COMMIT_NUMBER))
        latest_df = (
            changes_df.withColumn("_age", F.row_number().over(newest_first))
            .where((F.col("_age") == 1) & ~F.col(DELETED))
            .drop("_age", DELETED, _COMMIT_NUMBER)
        )
        if snapshot_df is None:
            return latest_df
        unchanged_df = snapshot_df.join(
            changes_df.select(self.key), self.key, "left_anti"
        )
        return latest_df.unionByName(unchanged_df).select(snapshot_df.columns)

    def first_snapshot(self, only: Collection[int] | None = None) -> DataFrame:
        """Return the snapshot from the initial load, as a baseline for comparison."""
        if not self._first_load():
            raise MissingTableError(f"{self.path} does not hold a first load")
        return self._snapshot(self._first_load(), only)

    def superseded(self) -> list[str]:
        initial_folder = self._first_load()
        return [folder for folder in super().superseded() if folder != initial_folder]

    def _snapshot(self, folder: str, only: Collection[int] | None) -> DataFrame:
        return self._load(folder, only=only).drop(DELETED, _COMMIT_NUMBER)

    def _worth_a_snapshot(self) -> bool:
        active_commits = self._current()
        upserts = [commit for commit in active_commits if commit.label != SNAPSHOT]
        if (upserts[-1].number - upserts[0].first + 1) % self.fold_every:
            return False
        sizes = {
            commit: get_folder_size(self.spark, commit.folder)
            for commit in active_commits
        }
        return sum(map(sizes.get, upserts)) >= COMPACTION_RATIO * sum(sizes.values())

    def _first_load(self) -> str | None:
        folders = (
            c.folder for c in self.commits() if c.number == 1 and c.label == SNAPSHOT
        )
        return next(folders, None)


def parse_commits(folders: Iterable[str]) -> list[Commit]:
    matches = filter(None, map(_COMMIT_PATH_PATTERN.fullmatch, folders))
    return [Commit(int(match["number"]), match["label"], match[0]) for match in matches]
