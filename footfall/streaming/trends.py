"""Daily and sliding seven-day activity metrics by event time, restated as late events arrive."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.columns import alias_columns, stack_records
from footfall.functions.dates import utc_date
from footfall.functions.events import is_event
from footfall.functions.exact import amount_sum, amount_sum_or_zero
from footfall.functions.steps import sum_counts
from footfall.operators.models.sessions import (
    EVENT_KEY,
    event_identity_columns,
    filter_session_rows,
)
from footfall.operators.models.staging import stg_events
from footfall.sources.tables import AppendTable, KeyedTable
from footfall.streaming.events import deduplicate_stream
from footfall.streaming.runner import StreamingTable, build_change_writer

PERIOD_DAYS = (1, 7)
PERIOD_KEY = ("period_days", "period_start")
COUNTED_EVENTS = {"product_views": "view_item", "cart_additions": "add_to_cart"}
COUNT_COLUMNS = ("events", *COUNTED_EVENTS, "purchases")


class DailyTrends(StreamingTable):
    """Per-period metrics and the append-only ledger they are aggregated from.

    Each micro-batch appends one ledger row per day with its new event counts, and one per purchase
    with a new amount. A purchase with multiple rows is counted once, at its maximum amount.
    """

    @cached_property
    def ledger(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/ledger", fold_every=self.fold_every
        )

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/periods", PERIOD_KEY, self.fold_every
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        revenue = F.when(is_event("purchase"), F.col("purchase_revenue")).alias(
            "revenue"
        )
        deduped_df = deduplicate_stream(
            filter_session_rows(stg_events(raw_df)).select(*EVENT_KEY, revenue)
        )
        events_df = deduped_df.select(*event_identity_columns(), "revenue")
        return build_change_writer(events_df, self._apply, self.ledger, self.table)

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        entries_df = self.ledger.append(_build_ledger_entries(batch_df), label)
        affected_days = [
            row.day for row in entries_df.select("day").distinct().collect()
        ]
        day_offsets = range(1 - max(PERIOD_DAYS), max(PERIOD_DAYS))
        days_to_read = {
            day + timedelta(offset) for day in affected_days for offset in day_offsets
        }
        daily_df = _aggregate_by_day(
            self.ledger.read().where(F.col("day").isin(days_to_read))
        )
        periods_df = _aggregate_by_period(
            daily_df.withColumn("touched", F.col("day").isin(affected_days))
        )
        self.table.upsert(periods_df.where("touched").drop("touched"), label)


def _build_ledger_entries(events_df: DataFrame) -> DataFrame:
    group_keys = alias_columns(
        day=utc_date("event_timestamp"),
        purchase=F.when(is_event("purchase"), F.col("event_id")),
    )
    counts = {
        name: F.count_if(is_event(event)) for name, event in COUNTED_EVENTS.items()
    }
    return (
        events_df.groupBy(*group_keys).agg(
            *alias_columns(events=F.count("*"), **counts, revenue=F.max("revenue"))
        )
        # Sorting enables data skipping when later batches filter by day.
        .sortWithinPartitions("day")
    )


def _aggregate_by_day(ledger_df: DataFrame) -> DataFrame:
    is_purchase = F.isnotnull("purchase")
    metrics = alias_columns(
        events=F.when(is_purchase, 1).otherwise(F.sum("events")),
        purchases=is_purchase.cast("long"),
        revenue=F.max("revenue"),
    )
    return (
        ledger_df.groupBy("day", "purchase")
        .agg(*sum_counts(COUNTED_EVENTS), *metrics)
        .groupBy("day")
        .agg(*sum_counts(COUNT_COLUMNS), amount_sum("revenue").alias("revenue"))
    )


def _aggregate_by_period(daily_df: DataFrame) -> DataFrame:
    period_keys = stack_records(
        {
            "period_days": F.lit(length).cast("long"),
            "period_start": F.date_sub("day", offset),
        }
        for length in PERIOD_DAYS
        for offset in range(length)
    )
    return (
        daily_df.select(period_keys, "*")
        .groupBy(*PERIOD_KEY)
        .agg(
            *sum_counts(COUNT_COLUMNS),
            *alias_columns(
                revenue=amount_sum_or_zero("revenue"), touched=F.bool_or("touched")
            ),
        )
    )
