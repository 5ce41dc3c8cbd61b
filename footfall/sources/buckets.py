"""Hash bucketing on a single key, so that key lookups scan only a few files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.files import glob, create_marker_file, name_of

BUCKET = "bucket"
MIN_BUCKETS = 16

_BUCKET_COUNT_MARKER = "_buckets-"


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows by ``key`` into ``count`` bucket directories.

    Disabling ``regroup`` avoids a shuffle, but every task then writes a file to every bucket.
    """

    key: str
    count: int
    regroup: bool = True

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the ``BUCKET`` column for writing, and rebalance on it if ``regroup`` is set.

        Rebalancing splits a skewed bucket across several tasks.
        """
        bucketed_df = df.withColumn(BUCKET, self._number())
        return bucketed_df.hint("rebalance", BUCKET) if self.regroup else bucketed_df

    def holding(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket IDs for the keys in ``df``."""
        return sorted(
            bucket_id for (bucket_id,) in df.select(self._number()).distinct().collect()
        )

    def _number(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count))


def resolve_bucket_count(
    spark: SparkSession, path: str, requested_count: int | None = None
) -> int:
    """Return the bucket count for the tables under ``path``, persisting it on first use.

    Once persisted, the count never changes. Without ``requested_count`` it defaults to the
    cluster's core count (at least ``MIN_BUCKETS``), since that scales with the event log size.
    """
    for marker_path in glob(spark, f"{path}/{_BUCKET_COUNT_MARKER}*"):
        return int(name_of(marker_path).removeprefix(_BUCKET_COUNT_MARKER))
    count = requested_count or max(spark.sparkContext.defaultParallelism, MIN_BUCKETS)
    create_marker_file(spark, f"{path}/{_BUCKET_COUNT_MARKER}{count}")
    return count
