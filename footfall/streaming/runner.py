"""Source, state store and trigger configuration shared by all streaming jobs.

Client devices can deliver events days late, and the tables must still match a batch build, so no
job sets a watermark and state is retained for every key. State is stored on disk in RocksDB,
partitioned by key, and the cost of a micro-batch scales with its row count, not the state size.
Partial aggregation and local deduplication run before the shuffle, so no task receives all the
rows of a hot key.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.layouts import EXPORT_SCHEMA
from footfall.session import overridden
from footfall.sources.tables import StoredTable

# Defaults, applied unless already set on the Spark session.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with the export schema."""
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamingTable(ABC):
    """Base class for a table maintained by a streaming query.

    The table and its checkpoint are only valid together, so both are stored under ``path``, which
    must be on storage shared by all executors. Batches are compacted ``fold_every`` at a time.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 32):
        self.spark = spark
        self.path = path
        self.fold_every = fold_every

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of export rows, or resume it from its checkpoint.

        A micro-batch runs every ``trigger_interval``, such as ``"5 minutes"``. Without an interval,
        the query processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(raw_df).trigger(**trigger)
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_SETTINGS.items()
        }
        with overridden(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformation and sink."""


def build_change_writer(
    df: DataFrame, write_batch: Callable[[DataFrame, str], object], *tables: StoredTable
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's changed rows and label to ``write_batch``.

    The label is stable across replays. Folders that a batch supersedes in ``tables`` are deleted at
    the start of the next batch, which gives readers one trigger interval to finish.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.tidy()
        write_batch(batch_df, f"batch_{batch_id}")

    return df.writeStream.outputMode("update").foreachBatch(process_batch)
