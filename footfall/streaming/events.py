"""Event-grain streaming jobs that stage raw rows and deduplicate events."""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.layouts import STG_EVENTS
from footfall.operators.models.sessions import (
    EVENT_KEY,
    event_identity_columns,
    filter_session_rows,
)
from footfall.operators.models.staging import flatten_context, stg_events
from footfall.sources.tables import AppendTable
from footfall.streaming.runner import StreamingTable, build_change_writer

DEDUP_WINDOW_ROWS = 500_000


class StagedEvents(StreamingTable):
    """``stg_events``, partitioned by day. The file sink's log ensures exactly-once ingestion."""

    def read(self) -> DataFrame:
        staged_df = self.spark.read.schema(STG_EVENTS.ddl).parquet(
            f"{self.path}/stg_events"
        )
        return staged_df.select(STG_EVENTS.names)

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        writer = (
            stg_events(raw_df).writeStream.format("parquet").partitionBy("event_date")
        )
        return writer.options(path=f"{self.path}/stg_events", compression="zstd")


class DistinctEvents(StreamingTable):
    """Deduplicated events: one row per event, regardless of redelivery or late arrival."""

    @cached_property
    def table(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/events", fold_every=self.fold_every
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        events_df = deduplicate_stream(
            filter_session_rows(flatten_context(raw_df)).select(EVENT_KEY)
        )
        return build_change_writer(
            events_df.select(*event_identity_columns()), self.table.append, self.table
        )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch in which it first arrives.

    A single stateful operator stores each distinct row. All duplicates of a row are shuffled to the
    same state partition, so ``deduplicate_within_partitions`` runs first to limit skew.
    """
    return deduplicate_within_partitions(df).dropDuplicates()


def deduplicate_within_partitions(
    df: DataFrame, window: int = DEDUP_WINDOW_ROWS
) -> DataFrame:
    """Deduplicate each partition in chunks of about ``window`` rows. The schema must be flat.

    This needs no state or shuffle, and keeps at most one copy of a row per chunk.
    """

    def drop_duplicates(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        return (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([])
            .to_batches()
        )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= window:
                yield from drop_duplicates(buffer)
                buffer = []
        if buffer:
            yield from drop_duplicates(buffer)

    return df.mapInArrow(deduplicate_partition, df.schema.toNullable())
