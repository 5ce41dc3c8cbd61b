"""Streaming results match batch results across split input files, restarts and batch replay."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from footfall.session import overridden
from footfall.streaming.events import (
    DistinctEvents,
    StagedEvents,
    deduplicate_within_partitions,
)
from footfall.streaming.runner import read_export_stream
from footfall.streaming.trends import DailyTrends
from footfall.streaming.upserts import Orders, SessionFunnel
from tests.made_up import event, table
from tests.support import Expected, assert_row_contains, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def wanted(messy_shop):
    return Expected(messy_shop)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes source files and (re)starts a job, one file per micro-batch."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run(job_cls, *batches):
        for batch in batches:
            pq.write_table(
                batch, source_dir / f"events_{len(list(source_dir.iterdir()))}.parquet"
            )
        job = job_cls(spark, str(tmp_path / "table"), fold_every=2)
        with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = job.start(
                read_export_stream(spark, str(source_dir), files_per_batch=1)
            )
        assert query.awaitTermination(300)
        return job.read()

    return run


@pytest.fixture
def rough_ride(deliver, messy_shop, tmp_path):
    """Return a function that streams the ``messy_shop`` events with a restart partway through.

    The second micro-batch's commit is deleted from the checkpoint to force a replay.
    """
    raw_events = pq.read_table(f"{messy_shop}/raw_events.parquet")
    batch_size = len(raw_events) // 3

    def run(job_cls):
        deliver(
            job_cls, raw_events[:batch_size], raw_events[batch_size : 2 * batch_size]
        )
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "table" / "checkpoint" / "commits" / commit_file).unlink()
        return deliver(job_cls, raw_events[:0], raw_events[2 * batch_size :])

    return run


def test_staged_events(rough_ride, wanted):
    assert_same_rows(rough_ride(StagedEvents), wanted["stg_events"])


def test_distinct_events(rough_ride, wanted):
    columns = "event_id, session_id, user_id, event_name, event_timestamp"
    assert_same_rows(
        rough_ride(DistinctEvents), wanted["dedupe_events"].select(columns)
    )


def test_state_store_holds_one_row_per_event_duplicated_across_files(spark, tmp_path):
    for file_index in range(4):
        batch = table("raw_events", [event()] * 50 + [event(at=file_index + 1)])
        pq.write_table(batch, tmp_path / f"events_{file_index}.parquet")
    query = DistinctEvents(spark, f"{tmp_path}/_table").start(
        read_export_stream(spark, str(tmp_path))
    )
    assert query.awaitTermination(300)
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [5]


def test_partition_deduplication_emits_hot_key_once_per_window(spark):
    df = spark.range(0, 120_000, 1, 2).selectExpr("if(id % 2 = 0, 0, id) AS key")
    counts_df = deduplicate_within_partitions(df, window=20_000).selectExpr(
        "count_if(key = 0)", "count_if(key > 0)"
    )
    assert counts_df.first() == (6, 60_000)


def test_session_funnel(rough_ride, wanted):
    actual_df = rough_ride(SessionFunnel)
    session_times = wanted["fct_sessions"].select(
        "session_id, session_start, session_end"
    )
    assert len(actual_df.columns) == 17
    assert_same_rows(
        actual_df,
        wanted["fct_funnel"]
        .join(session_times, "session_id")
        .select(*actual_df.columns),
    )


def test_orders(rough_ride, wanted):
    assert_same_rows(rough_ride(Orders), wanted["order_rollup"])


def test_daily_trends(rough_ride, wanted):
    events_by_period = defaultdict(list)
    for row in wanted.rows("dedupe_events"):
        for period_days in (1, 7):
            for day_offset in range(period_days):
                events_by_period[
                    period_days, row["event_timestamp"].date() - timedelta(day_offset)
                ].append(row)

    def compute_metrics(events):
        event_names = [row["event_name"] for row in events]
        amounts = [
            row["purchase_revenue"] for row in events if row["event_name"] == "purchase"
        ]
        return {
            "events": len(events),
            "product_views": event_names.count("view_item"),
            "cart_additions": event_names.count("add_to_cart"),
            "purchases": event_names.count("purchase"),
            "revenue": float(sum(Decimal(str(amount or 0)) for amount in amounts)),
        }

    expected = [
        {"period_days": period_days, "period_start": period_start}
        | compute_metrics(events)
        for (period_days, period_start), events in events_by_period.items()
    ]
    assert_same_rows(rough_ride(DailyTrends), expected)


def test_late_revenue_correction_replaces_original_amount(deliver):
    for days_late, reported_revenue, expected_revenue in (
        (0, 10.0, 10.0),
        (30, 12.5, 12.5),
        (31, 3.0, 12.5),
    ):
        purchase = event("purchase", revenue=reported_revenue, days_late=days_late)
        periods = collect_rows(deliver(DailyTrends, table("raw_events", [purchase])))
        assert len(periods) == 8
        for period in periods:
            assert_row_contains(period, events=1, purchases=1, revenue=expected_revenue)
