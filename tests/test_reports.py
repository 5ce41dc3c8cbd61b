"""Tests for report parameters, thresholds and input validation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.operators.reports import checkout, funnel, measures, products, retention
from footfall.operators.segments import build_filter_predicate
from footfall.session import create_small_dataframe
from footfall.sources.inputs import read_side_table
from footfall.vocabulary import STEP_FLAGS
from tests.support import (
    Expected,
    assert_row_contains,
    assert_same_rows,
    index_by_key,
    collect_rows,
)


@pytest.fixture(scope="module")
def sessions(warehouse):
    return warehouse.table("fct_funnel")


@pytest.mark.parametrize(
    "call",
    [
        lambda: funnel.funnel_by(None, "country; DROP TABLE fct_funnel"),
        lambda: funnel.dimension_values(None, ["country", "user_id"]),
        lambda: funnel.funnel_by(None, []),
        lambda: retention.cohort_matrix(None, "orders"),
    ],
)
def test_invalid_column_name_is_rejected_before_reading_data(call):
    with pytest.raises(ValueError, match="choose from"):
        call()


def test_zero_min_sessions_returns_all_segments(sessions, messy_shop):
    expected = Expected(messy_shop)["all_segments"]
    assert_same_rows(funnel.funnel_by(sessions, min_sessions=0), expected)


def test_threshold_is_inclusive_for_funnel_by_and_exclusive_for_conversion_matrix(
    sessions,
):
    segment = sessions.where("device_category = 'mobile' AND channel_group = 'Paid'")
    size = segment.count()
    assert [
        funnel.funnel_by(segment, "channel_group", n).count() for n in (size, size + 1)
    ] == [1, 0]
    reported, suppressed = (
        funnel.conversion_matrix(segment, n).first() for n in (size - 1, size)
    )
    assert reported.conversion_rate is not None and suppressed.conversion_rate is None


def test_filter_uses_or_within_a_column_and_and_across_columns(sessions):
    filters = {
        "country": ["Varn", "x') OR ('1'='1"],
        "device_category": ["mobile"],
        "browser": [],
    }
    steps = funnel.funnel_overall(
        sessions, build_filter_predicate(filters, last_day=date(2024, 10, 1))
    )
    sql_predicate = "country = 'Varn' AND device_category = 'mobile' AND session_date <= '2024-10-01'"
    assert_same_rows(steps, funnel.funnel_overall(sessions.where(sql_predicate)))
    assert 0 < steps.first().sessions < sessions.count()


def test_measures_can_be_grouped_by_any_mart_column(
    spark, sessions, warehouse, messy_shop
):
    match_all_filter = read_side_table(spark, messy_shop, "report_filters").where(
        "filter_id = 0"
    )
    mart = funnel.funnel_daily_segments(sessions)
    orders = warehouse.table("fct_orders")
    by_country = index_by_key(
        measures.funnel_measures(mart, match_all_filter, by=["country"]), "country"
    )
    expected = dict(sessions.groupBy("country").count().collect())
    assert {country: row["sessions"] for country, row in by_country.items()} == expected
    [total] = collect_rows(
        measures.order_measures(sessions, orders, match_all_filter, by=[])
    )
    assert_row_contains(total, sessions=sessions.count(), orders=orders.count())


def test_top_n_product_lists_break_ties_at_cutoff(warehouse):
    table = warehouse.table("fct_product_performance")
    rounded_columns = {
        "revenue": F.round("revenue", -3),
        "view_to_cart_rate": F.round("view_to_cart_rate"),
    }
    tied = table.withColumns(rounded_columns)
    eligible = [row for row in collect_rows(tied) if row["sessions_viewed"] >= 15]

    def collect_product_ids(result):
        return [row.product_id for row in result.orderBy("list_position").collect()]

    by_revenue = sorted(eligible, key=lambda row: (-row["revenue"], row["product_id"]))
    by_cart_rate = sorted(by_revenue, key=lambda row: row["view_to_cart_rate"])
    assert len(eligible) > 6
    assert collect_product_ids(products.product_performance(tied, 15)) == [
        row["product_id"] for row in by_revenue
    ]
    assert collect_product_ids(products.top_products(tied, 6, 15)) == [
        row["product_id"] for row in by_revenue[:6]
    ]
    assert collect_product_ids(products.weak_products(tied, 6, 14)) == [
        row["product_id"] for row in by_cart_rate[:6]
    ]


def test_gap_opportunity_rounds_half_to_even(spark):
    def make_sessions(device, steps_reached, num_sessions):
        return [
            (device, *(step < steps_reached for step in range(len(STEP_FLAGS))))
        ] * num_sessions

    schema = "device_category string, " + ", ".join(
        f"{flag} boolean" for flag in STEP_FLAGS
    )
    rows = make_sessions("desktop", 7, 7) + make_sessions("desktop", 5, 3)
    rows += (
        make_sessions("mobile", 7, 1)
        + make_sessions("mobile", 5, 4)
        + make_sessions("tv", 0, 1)
    )
    orders = create_small_dataframe(spark, [(3.0,)], "order_value double")
    sessions = create_small_dataframe(spark, rows, schema)
    gaps = index_by_key(checkout.gap_opportunity(sessions, orders), "device_category")
    assert_row_contains(
        gaps["mobile"], extra_payments=2, extra_orders=2, extra_revenue=8
    )
    assert_row_contains(gaps["tv"], rate_gap=None, extra_revenue=None)
