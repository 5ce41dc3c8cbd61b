"""Query plan and scalability tests: scan and shuffle counts, column pruning and data skew."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.operators import joins
from footfall.operators.models.funnel import with_sequence, with_user_type
from footfall.operators.models.orders import with_order_sequence
from footfall.operators.nesting import nest_events
from footfall.operators.statistics.dry_run import assign_arms
from footfall.operators.statistics.order_values import order_values_by
from footfall.queries import (
    customers,
    funnel,
    measures,
    products,
    quality,
    statistics,
    tables,
)
from footfall.session import overridden
from footfall.sources import scratch
from footfall.sources.inputs import read_side_table, tracker_feed
from footfall.vocabulary import STEP_FLAGS
from tests.support import assert_same_rows


@pytest.fixture
def plan(spark, shop, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(query):
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with overridden(
            spark, settings | {"spark.sql.maxMetadataStringLength": "5000"}
        ):
            query(spark, shop).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (tables.stg_events, 1, 0),
        (tables.dedupe_events, 1, 1),
        (tables.funnel_steps, 1, 1),
        (tables.session_sequence, 1, 5),
        (tables.fct_sessions, 3, 6),
        (funnel.funnel_overall, 1, 2),
        (funnel.conversion_matrix, 1, 2),
        (funnel.abandonment_matrix, 1, 4),
        (quality.revenue_reconciliation, 1, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_query_has_expected_scan_and_shuffle_counts(plan, query, scans, shuffles):
    plan_text = plan(query)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (
        scans,
        shuffles,
    )


@pytest.mark.parametrize(
    ("query", "scans"), [(tables.fct_funnel, 3), (customers.purchase_journeys, 1)]
)
def test_export_scan_count_including_materialized_intermediates(
    plan, monkeypatch, query, scans
):
    original_write = scratch._written
    monkeypatch.setattr(
        scratch, "_written", lambda df, path: df.explain() or original_write(df, path)
    )
    assert len(re.findall(r"FileScan.*raw_events\.parquet", plan(query))) == scans


def test_funnel_overall_prunes_unused_nested_fields(plan):
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan(funnel.funnel_overall))
    assert "int_value" in read_schema
    assert not re.search(
        "string_value|device|geo|traffic_source|ecommerce|item_name", read_schema
    )


def test_order_rollup_pushes_down_purchase_filter(plan):
    assert "EqualTo(event_name,purchase)" in plan(tables.order_rollup)


@pytest.mark.parametrize(
    "query",
    [
        tables.fct_funnel,
        tables.fct_orders,
        tables.dim_users,
        products.product_performance,
        products.revenue_pareto,
        funnel.dimension_values,
        funnel.checkout_timing,
        customers.acquisition_quality,
    ],
    ids=lambda query: query.__name__,
)
def test_ranks_and_totals_avoid_single_partition_and_broadcast(plan, query):
    assert not re.search("SinglePartition|Broadcast", plan(query))


@pytest.mark.parametrize(
    "query",
    [
        quality.headline_kpis,
        funnel.filtered_funnel,
        funnel.gap_opportunity,
        measures.funnel_measures,
        measures.order_measures,
        measures.calendar_trends,
        statistics.chi_square,
        statistics.mann_whitney,
        statistics.gap_to_experiment,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(plan, query):
    assert not re.search("Cartesian|NestedLoop|Python", plan(query))


NUM_ROWS = 200_000
NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize(
    ("number", "is_right"),
    [
        (with_sequence, "session_seq = id + 1"),
        (with_user_type, "(user_type = 'New') = (id = 0) AND NOT is_only_visit"),
        (with_order_sequence, "order_seq = id + 1"),
    ],
)
def test_sequencing_avoids_skew_for_single_user_within_one_minute(
    spark, number, is_right
):
    timestamp = F.timestamp_seconds(F.floor(F.col("id") / 100_000))
    key = F.lpad("id", 6, "0")
    columns = {
        "user_id": F.when(F.col("id") >= 0, "kiosk"),
        **dict.fromkeys(["session_id", "transaction_id"], key),
        **dict.fromkeys(["session_start", "order_timestamp"], timestamp),
        **dict.fromkeys(["session_date", "order_date"], timestamp.cast("date")),
    }
    with overridden(spark, NO_AQE_OR_BROADCAST):
        by_partition = number(spark.range(NUM_ROWS).withColumns(columns)).groupBy(
            F.spark_partition_id()
        )
        partition_counts = by_partition.agg(
            F.count("*"), F.count_if(F.expr(is_right))
        ).collect()
    assert max(size for _, size, _ in partition_counts) < NUM_ROWS / 4
    assert sum(num_correct for _, _, num_correct in partition_counts) == NUM_ROWS


def test_only_skewed_users_are_range_partitioned_and_results_match(
    spark, messy_shop, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr("footfall.operators.models.funnel.BUSY_USER_SESSIONS", 50)
    sessions = tables.fct_funnel(spark, messy_shop)
    sessions.explain()
    assert re.search(r"(?s)rangepartitioning.* = kiosk", capsys.readouterr().out)
    assert_same_rows(sessions, warehouse.table("fct_funnel"))


def test_skewed_join_key_is_salted_when_broadcast_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    user = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("user")
    with overridden(spark, NO_AQE_OR_BROADCAST):
        filtered = joins.filter_by_keys(
            spark.range(NUM_ROWS).select("id", user), spark.range(500).toDF("user")
        )
        sizes = [
            size
            for _, size in filtered.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == NUM_ROWS / 2 + 250
    assert max(sizes) < sum(sizes) / 6


def test_orders_of_skewed_session_are_distributed_across_partitions(spark):
    orders = spark.range(NUM_ROWS).selectExpr(
        "id AS transaction_id",
        "if(id % 10 = 0, id, -1) AS session_id",
        "9.99D AS order_value",
    )
    sessions = spark.range(-1, NUM_ROWS).selectExpr(
        "id AS session_id",
        "true AS purchased",
        "if(id < 0, 'kiosk', 'mobile') AS device_category",
    )
    with overridden(spark, NO_AQE_OR_BROADCAST):
        by_partition = order_values_by(sessions, orders).groupBy(F.spark_partition_id())
        kiosk_count = F.count_if(F.col("device_category") == "kiosk")
        _, sizes, kiosk_orders = zip(
            *by_partition.agg(F.count("*"), kiosk_count).collect(), strict=True
        )
    assert (sum(sizes), sum(kiosk_orders)) == (NUM_ROWS, NUM_ROWS * 0.9)
    assert max(sizes) < NUM_ROWS / 4


def test_unfiltered_audience_is_salted_when_backlog_cannot_be_broadcast(
    spark, shop, monkeypatch
):
    results = []
    original_join = joins.SaltedJoin.__call__
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        joins.SaltedJoin,
        "__call__",
        lambda *args: results.append(original_join(*args)) or results[0],
    )
    sessions = spark.range(NUM_ROWS // 4).selectExpr(
        *(
            "string(id) AS user_id",
            "1D AS session_revenue",
            *(f"true AS {f}" for f in STEP_FLAGS),
        ),
        *("string(id % 3) AS device_category", "string(id % 5) AS channel_group"),
    )
    with overridden(spark, NO_AQE_OR_BROADCAST):
        assign_arms(sessions, read_side_table(spark, shop, "experiment_backlog"))
        sizes = [
            size
            for _, size in results[0].groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) >= NUM_ROWS / 4 and max(sizes) < sum(sizes) / 5


def test_hits_with_null_visitor_key_are_distributed_across_partitions(spark, shop):
    hits, *other_tables = tracker_feed(spark, shop)
    anonymous_hits = (
        hits.limit(1)
        .withColumn(
            "hit_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(NUM_ROWS)))
        )
        .withColumn("visitor_key", F.when(F.col("hit_id") % 10 == 0, F.col("hit_id")))
        .repartition(4)
    )
    with overridden(spark, NO_AQE_OR_BROADCAST):
        by_partition = nest_events(anonymous_hits, *other_tables).groupBy(
            F.spark_partition_id()
        )
        sizes = [size for _, size in by_partition.count().collect()]
    assert sum(sizes) == NUM_ROWS
    assert max(sizes) < NUM_ROWS / 4
