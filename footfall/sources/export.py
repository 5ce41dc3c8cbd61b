"""Read the raw nested event export and land it as daily shards."""

import logging
import re
import uuid
from collections.abc import Collection
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.digests import multiset_digest, row_digest
from footfall.layouts import EXPORT_SCHEMA
from footfall.session import concurrently, held
from footfall.sources.files import glob, resolve_path, move, name_of
from footfall.sources.replaced import VERSIONS_DIR, DailyTable
from footfall.sources.tables import (
    SMALL_PAGE_OPTIONS,
    UNSORTED_WRITE_SETTINGS,
    MissingTableError,
)
from footfall.vocabulary import Period

logger = logging.getLogger(__name__)

DELIVERY_SCHEMA = f"{EXPORT_SCHEMA}, delivery_no int"

# Suffixes of checksum files and incomplete uploads, which share a shard's directory and base name.
SIDECAR_SUFFIXES = (".crc", ".md5", ".sha256", ".partial", ".tmp", "._copying_")

_SHARD_DATE_PATTERN = re.compile(r"events_\D*(\d{4})\D?(\d\d)\D?(\d\d)(?!\d)")
_LATE_BATCH_PREFIX = "late_"


def read_export(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files into one DataFrame using the declared export schema.

    Columns and nested fields are matched by name: missing ones are null and extra ones are
    ignored. Old and new schema versions can therefore be mixed, and schema inference is skipped.
    """
    return spark.read.schema(EXPORT_SCHEMA).parquet(*paths)


def read_deliveries(spark: SparkSession, *paths: str) -> DataFrame:
    """Read late-arriving rows using the export schema plus each row's ``delivery_no``."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(*paths)


def read_event_shards(
    spark: SparkSession, directory: str, period: Period | None = None
) -> DataFrame:
    """Read only the ``events_*`` shards in a directory.

    A shard is a Parquet file or directory with any extension; only paths ending in
    ``SIDECAR_SUFFIXES`` are skipped, with a warning. If ``period`` is given, shards whose names
    contain a date outside it are pruned, and undated shards are filtered on ``event_date``.
    """
    shards = _list_event_shards(spark, directory)
    if not shards:
        raise MissingTableError(f"there are no events_* shards in {directory}")
    if not period:
        return read_export(spark, *shards)
    start, end = _format_dates(period)
    dated_paths = [path for path in shards if start <= _parse_shard_date(path) <= end]
    undated_df = read_export(
        spark, *(path for path in shards if not _parse_shard_date(path))
    )
    return read_export(spark, *dated_paths).union(
        undated_df.where(F.col("event_date").between(start, end))
    )


def open_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``events_*`` shards under ``path``, or all its Parquet files if there are none."""
    if not glob(spark, path):
        raise MissingTableError(f"there is no export at {path}")
    return read_export(spark, *(_list_event_shards(spark, path) or [path]))


def get_landing_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the landing table under ``path``, partitioned by ``event_date``."""
    return DailyTable(spark, path, "raw_events", EXPORT_SCHEMA, "event_date")


def write_event_shards(
    events: DataFrame, path: str, regroup: bool = False
) -> DataFrame:
    """Overwrite the landing table with ``events``, as zstd Parquet partitioned by ``event_date``.

    Partitions that already contain the same rows, in any order, are left untouched. The others
    are written, and dates absent from ``events`` are dropped. Returns the stored events.

    Exports arrive clustered by date, so by default there is no shuffle or sort. Set ``regroup``
    for unclustered input, otherwise each task writes a small file per date. A skewed date is
    still split across several tasks.
    """
    table = get_landing_table(events.sparkSession, path)
    output_df = events.hint("rebalance", "event_date") if regroup else events
    if not table.exists():
        return table.replace(output_df)
    table.finish()
    # A corrupt shard reads with rows missing, so its digest differs and it is rewritten.
    existing_df = table.read_like(events, ignoreCorruptFiles=True)
    old_digests, new_digests = concurrently(
        table.spark,
        [partial(_compute_daily_digests, df) for df in (existing_df, events)],
    )
    changed_days = {
        day for day in new_digests if new_digests[day] != old_digests.get(day)
    } | (table.days() - new_digests.keys())
    logger.info("%d days differ from the shards at %s", len(changed_days), path)
    table.replace_days(output_df, changed_days)
    return table.read_like(events)


def add_late_rows(late_df: DataFrame, path: str) -> None:
    """Append the rows of ``late_df`` that are not yet in the landing table, as new files.

    Rows are compared within the same ``delivery_no``, respecting duplicate counts. Replaying a
    delivery is therefore idempotent, and an extended or partially loaded delivery adds only its
    missing rows.
    """
    spark = late_df.sparkSession
    table_dir = get_landing_table(spark, path).folder()
    existing_df = read_late_rows(spark, path)
    missing_df = (
        late_df.select(existing_df.columns)
        .exceptAll(existing_df)
        .hint("rebalance", "event_date")
    )
    batch_id = f"{_LATE_BATCH_PREFIX}{uuid.uuid4().hex}"
    staging_dir = f"{path}/{VERSIONS_DIR}/{batch_id}"
    try:
        with held(spark, UNSORTED_WRITE_SETTINGS):
            writer = missing_df.write.options(**SMALL_PAGE_OPTIONS)
            writer.parquet(staging_dir, partitionBy="event_date", compression="zstd")
        for staged_file in glob(spark, f"{staging_dir}/event_date=*/*.parquet"):
            partition, file_name = PurePosixPath(staged_file).parts[-2:]
            move(spark, staged_file, f"{table_dir}/{partition}/{batch_id}-{file_name}")
    finally:
        file_system, hadoop_path = resolve_path(spark, staging_dir)
        file_system.delete(hadoop_path, True)


def list_load_ids(spark: SparkSession, path: str) -> set[str]:
    """Return the IDs of the landing table's current version and each late-arriving batch."""
    table = get_landing_table(spark, path)
    late_files = glob(spark, f"{table.folder()}/event_date=*/{_LATE_BATCH_PREFIX}*")
    return {table.version(), *(name_of(file).partition("-")[0] for file in late_files)}


def read_late_rows(
    spark: SparkSession, path: str, batch_ids: Collection[str] = ()
) -> DataFrame:
    """Read the rows appended by ``add_late_rows``, including ``delivery_no``.

    If ``batch_ids`` is non-empty, only those batches are read.
    """
    file_pattern = f"{{{','.join(sorted(batch_ids))}}}-*" if batch_ids else "late*"
    reader = spark.read.schema(DELIVERY_SCHEMA).option("pathGlobFilter", file_pattern)
    return _move_event_date_first(
        reader.parquet(get_landing_table(spark, path).folder())
    )


def read_initial_load(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed events, excluding rows appended by ``add_late_rows``."""
    reader = spark.read.schema(EXPORT_SCHEMA).option("pathGlobFilter", "part-*")
    return _move_event_date_first(
        reader.parquet(get_landing_table(spark, path).folder())
    )


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events last written to ``path`` by ``write_event_shards``, plus later appends."""
    return _move_event_date_first(get_landing_table(spark, path).read())


def read_event_range(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Read the landed events within ``period``, pruning all other date partitions."""
    return read_landed_events(spark, path).where(
        F.col("event_date").between(*_format_dates(period))
    )


def _compute_daily_digests(events: DataFrame) -> dict[str, list]:
    digests_df = (
        events.select("event_date", *row_digest())
        .groupBy("event_date")
        .agg(*multiset_digest())
    )
    return {day: digest for day, *digest in digests_df.collect()}


def _move_event_date_first(events: DataFrame) -> DataFrame:
    return events.select("event_date", *events.drop("event_date").columns)


def _format_dates(period: Period) -> list[str]:
    return [f"{day:%Y%m%d}" for day in period]


def _parse_shard_date(path: str) -> str:
    date_match = _SHARD_DATE_PATTERN.match(PurePosixPath(path).name)
    return "".join(date_match.groups()) if date_match else ""


def _list_event_shards(spark: SparkSession, directory: str) -> list[str]:
    shards = []
    for path in glob(spark, f"{directory}/events_*"):
        if path.lower().endswith(SIDECAR_SUFFIXES):
            logger.warning(
                "passing over %s: it is a checksum or an unfinished upload", path
            )
        else:
            shards.append(path)
    return shards
