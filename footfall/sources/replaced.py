"""Versioned tables published at a fixed path that any tool can read.

A new version is staged under ``_versions`` and then swapped with the old one, either in full or
only for the changed date partitions. If a move fails, earlier moves are rolled back. If the process
crashes between moves, the library's readers see the new version and the next write completes
the swap.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.files import exists, glob, create_marker_file, move, name_of
from footfall.sources.tables import (
    SMALL_PAGE_OPTIONS,
    SNAPSHOT,
    MissingTableError,
    StoredTable,
    Commit,
    parse_commits,
)

logger = logging.getLogger(__name__)

# Spark, Arrow and Hive ignore names that begin with an underscore.
VERSIONS_DIR = "_versions"
_VERSION_MARKER = "_version-"
_DROP_MARKER = "_without-"
_PARTIAL_OVERWRITE = "days"

Move = tuple[str, str]
Publication = list[tuple["ReplacedTable", str]]


@contextmanager
def publishing(spark: SparkSession) -> Iterator[Publication]:
    """Collect staged table versions and publish all or none of them on exit."""
    staged_versions: Publication = []
    completed_moves: list[Move] = []
    try:
        yield staged_versions
        for _, staging_dir in staged_versions:
            create_marker_file(
                spark, f"{staging_dir}/{_VERSION_MARKER}{name_of(staging_dir)}"
            )
        for source, target in [
            pending_move
            for table, _ in staged_versions
            for pending_move in table.outstanding_moves()
        ]:
            move(spark, source, target)
            completed_moves.append((source, target))
    except BaseException:
        # If the rollback also fails, the staged versions are kept for the next run to publish.
        for source, target in reversed(completed_moves):
            move(spark, target, source)
        for table, staging_dir in staged_versions:
            table.discard(staging_dir)
        raise
    for table, staging_dir in staged_versions:
        table.discard(staging_dir)


class ReplacedTable(StoredTable):
    """A table at ``<parent>/<name>``. A version is committed once its marker file exists."""

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, f"{parent}/{VERSIONS_DIR}/{name}", schema)
        self.location = f"{parent}/{name}"

    def commits(self) -> list[Commit]:
        return sorted(self._marked(f"{self.path}/*") + self._marked(self.location))

    def version(self) -> str:
        """Return the current version ID, which changes with every overwrite."""
        return name_of(self._newest().folder)

    def folder(self) -> str:
        """Return the directory containing the current data files."""
        latest_commit = self._newest()
        is_pending = (
            latest_commit.label == SNAPSHOT
            and latest_commit not in self._marked(self.location)
        )
        return latest_commit.folder if is_pending else self.location

    def superseded(self) -> list[str]:
        """List the directories of replaced data and of writes that were never published.

        While a swap is in progress, the version needed for rollback is excluded.
        """
        cutoff_version = self._newest().number - (2 if self._unfinished() else 0)
        versions = parse_commits(glob(self.spark, f"{self.path}/*"))
        return [
            version.folder for version in versions if version.number <= cutoff_version
        ]

    def finish(self) -> None:
        """Complete a swap that an interrupted run neither finished nor rolled back."""
        for source, target in self.outstanding_moves():
            logger.warning("finishing an interrupted swap: %s to %s", source, target)
            move(self.spark, source, target)

    def outstanding_moves(self) -> list[Move]:
        """Return the moves still needed to publish the latest version at ``location``."""
        pending_commit = self._unfinished()
        return self._moves_for(pending_commit) if pending_commit else []

    def _moves_for(self, commit: Commit) -> list[Move]:
        backup_moves = (
            [(self.location, self._aside(commit))]
            if self._marked(self.location)
            else []
        )
        return [*backup_moves, (commit.folder, self.location)]

    def _stage(
        self, writer: DataFrameWriter, label: str, publication: Publication
    ) -> str:
        self.finish()
        if exists(self.spark, self.location) and not self._marked(self.location):
            raise FileExistsError(
                f"{self.location} was not written by this job; it is left alone"
            )
        staging_dir = self._commit(writer, label)
        publication.append((self, staging_dir))
        return staging_dir

    def _newest(self) -> Commit:
        commits = self.commits()
        if not commits:
            raise MissingTableError(f"nothing has been stored at {self.location}")
        return commits[-1]

    def _unfinished(self) -> Commit | None:
        published_commits = self._marked(self.location)
        latest_commit = max(
            self._marked(f"{self.path}/*") + published_commits, default=None
        )
        return None if latest_commit in published_commits else latest_commit

    def _marked(self, dir_pattern: str) -> list[Commit]:
        """Return the commits with a marker in ``dir_pattern``, using their staging paths."""
        markers = map(name_of, glob(self.spark, f"{dir_pattern}/{_VERSION_MARKER}*"))
        return parse_commits(
            f"{self.path}/{name.removeprefix(_VERSION_MARKER)}" for name in markers
        )

    def _aside(self, commit: Commit) -> str:
        """Return the backup directory for the files that ``commit`` replaces."""
        return f"{self.path}/{commit.number - 1:08d}-replaced-{commit.folder.rpartition('-')[2]}"


class SnapshotTable(ReplacedTable):
    """A Parquet table that is overwritten in full."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        with publishing(self.spark) as publication:
            self._stage(self._writer(rows), SNAPSHOT, publication)
        return self.read_like(rows)

    def stage(self, rows: DataFrame, publication: Publication) -> DataFrame:
        """Stage a new version to be published with the rest of ``publication``.

        Returns the staged data, which is readable only until it is published.
        """
        staging_dir = self._stage(self._writer(rows), SNAPSHOT, publication)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(staging_dir)
            .select(rows.columns)
        )

    def read(self) -> DataFrame:
        return self._load(self.folder())

    def read_like(self, rows: DataFrame, **options: object) -> DataFrame:
        """Read the data at ``location`` using the schema and column order of ``rows``."""
        reader = self.spark.read.schema(rows.schema).options(**options)
        return reader.parquet(self.location).select(rows.columns)


class DailyTable(SnapshotTable):
    """A Parquet table partitioned by ``day`` that supports overwriting individual partitions.

    Partitions are identified by their value as a string. The value must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        schema: StructType | str,
        day: str,
    ):
        super().__init__(spark, parent, name, schema)
        self.day = day

    def days(self) -> set[str]:
        return self._suffixes(f"{self.folder()}/{self.day}=")

    def on(self, days: Collection[str]) -> Column:
        """Return a partition filter that prunes the scan to ``days``."""
        return F.col(self.day).cast("string").isin(sorted(days))

    def replace_days(self, rows: DataFrame, days: Collection[str]) -> None:
        """Overwrite the partitions for ``days`` from ``rows``, leaving all others untouched.

        Any of ``days`` with no rows is dropped. ``rows`` may be read from this table, provided
        ``finish`` was called first.
        """
        if not self.exists():
            raise MissingTableError(f"{self.location} must first be written whole")
        if not days:
            return
        with publishing(self.spark) as publication:
            staging_dir = self._stage(
                self._writer(rows.where(self.on(days))), _PARTIAL_OVERWRITE, publication
            )
            for day in set(days) - self._suffixes(f"{staging_dir}/{self.day}="):
                create_marker_file(self.spark, f"{staging_dir}/{_DROP_MARKER}{day}")

    def read(self) -> DataFrame:
        df = super().read()
        pending_commit = self._unfinished()
        if not pending_commit or pending_commit.label == SNAPSHOT:
            return df
        staged_days, dropped_days = self._outstanding_days(pending_commit)
        return df.where(~self.on(staged_days | dropped_days)).unionByName(
            self._load(pending_commit.folder)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return super()._writer(rows).partitionBy(self.day).options(**SMALL_PAGE_OPTIONS)

    def _moves_for(self, commit: Commit) -> list[Move]:
        if commit.label == SNAPSHOT:
            return super()._moves_for(commit)
        staged_days, dropped_days = self._outstanding_days(commit)
        existing_days = self.days()
        backup_dir = self._aside(commit)
        moves = []
        for day in sorted(staged_days | dropped_days):
            partition = f"{self.day}={day}"
            if day in existing_days:
                moves.append(
                    (f"{self.location}/{partition}", f"{backup_dir}/{partition}")
                )
            if day in staged_days:
                moves.append(
                    (f"{commit.folder}/{partition}", f"{self.location}/{partition}")
                )
        # Swap the version markers last, so the commit stays pending until all partitions have moved.
        for old_marker in glob(self.spark, f"{self.location}/{_VERSION_MARKER}*"):
            moves.append((old_marker, f"{backup_dir}/{name_of(old_marker)}"))
        new_marker = f"{_VERSION_MARKER}{name_of(commit.folder)}"
        return [
            *moves,
            (f"{commit.folder}/{new_marker}", f"{self.location}/{new_marker}"),
        ]

    def _outstanding_days(self, commit: Commit) -> tuple[set[str], set[str]]:
        staged_days = self._suffixes(f"{commit.folder}/{self.day}=")
        return staged_days, self._suffixes(f"{commit.folder}/{_DROP_MARKER}")

    def _suffixes(self, prefix: str) -> set[str]:
        paths = glob(self.spark, f"{prefix}*")
        return {name_of(path).removeprefix(name_of(prefix)) for path in paths}
