"""Streaming jobs that upsert one row per session or order, reusing the batch models' aggregates."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from footfall.operators.models.funnel import furthest_step, with_steps
from footfall.operators.models.orders import order_rollup
from footfall.operators.models.sessions import session_progress
from footfall.operators.models.staging import stg_events
from footfall.sources.tables import KeyedTable
from footfall.streaming.runner import StreamingTable, build_change_writer


class SessionFunnel(StreamingTable):
    """Funnel progress per session. Sessions are never closed or split by an inactivity timeout."""

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/sessions", ["session_id"], self.fold_every
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        sessions_df = with_steps(session_progress(stg_events(raw_df)))
        sessions_df = sessions_df.withColumn("furthest_step", furthest_step())
        return build_change_writer(sessions_df, self.table.upsert, self.table)


class Orders(StreamingTable):
    """``order_rollup``, updated as retries and corrected amounts arrive."""

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/orders", ["transaction_id"], self.fold_every
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return build_change_writer(
            order_rollup(stg_events(raw_df)), self.table.upsert, self.table
        )
