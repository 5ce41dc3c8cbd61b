"""Test the reports against hand-calculated results for a synthetic dataset of six sessions."""

from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.models.funnel import with_cumulative_steps
from footfall.operators.reports import (
    affinity,
    attribution,
    checkout,
    funnel,
    journeys,
    kpis,
    log,
    measures,
    products,
    quality,
    retention,
)
from footfall.operators.statistics.contingency import dropoff_distribution
from footfall.session import concurrently
from footfall.vocabulary import Period
from tests import made_up
from tests.made_up import DAY, HOUR, event, item
from tests.support import assert_same_rows

HAMMER = partial(item, "p1", 10.0)
SAW = partial(item, "p2", 30.0, name="Saw")
MUG = partial(item, "p3", 5.0, category=None, name="Mug")
PAID = {"source": "google", "medium": "cpc"}


def make_session_events(user, session, day, hour, *steps, **context):
    start = day * DAY + hour * HOUR
    return [
        event(name, start + offset, user, session, **fields, **context)
        for offset, name, fields in steps
    ]


def view(offset, make_item):
    return offset, "view_item", {"items": [make_item()]}


def add(offset, make_item):
    return offset, "add_to_cart", {"items": [make_item(1)]}


def check_out(offset):
    return offset, "begin_checkout", {}


def buy(offset, line_item, order_id, revenue):
    return (
        offset,
        "purchase",
        {"items": [line_item], "order": order_id, "revenue": revenue},
    )


# Ann purchases, then purchases again a week later from a saved cart. Bob abandons a cart and has a
# duplicate view event. Cyd views a product, returns later and pays with a voucher. Dan bounces.
ANN_STEPS = (
    view(0, HAMMER),
    view(10, SAW),
    add(20, HAMMER),
    check_out(30),
    buy(40, HAMMER(2), "T1", 20.0),
)
BOB_STEPS = view(0, HAMMER), view(0, HAMMER), add(60, HAMMER)
CYD_STEPS = view(0, MUG), add(5, MUG), check_out(10), buy(20, MUG(1), "T3", 0.0)
EVENT_LOG = [
    *make_session_events("ann", 1, 0, 9, *ANN_STEPS, **PAID),
    *make_session_events("ann", 2, 7, 9, buy(0, SAW(1), "T2", 35.0)),
    *make_session_events(
        "bob", 1, 0, 9, *BOB_STEPS, device="mobile", country="Ost", **PAID
    ),
    *make_session_events("cyd", None, 1, 20, view(0, MUG), device="mobile"),
    *make_session_events("cyd", 2, 3, 20, *CYD_STEPS, device="mobile"),
    *make_session_events("dan", 1, 7, 9, (0, "page_view", {}), country="Ost"),
    event(at=8 * DAY, user=None),
]


def september(day):
    return date(2024, 9, day)


@pytest.fixture(scope="module")
def t(spark):
    """Build the model tables from the synthetic events, plus two saved report filters."""
    models = made_up.models(spark, *EVENT_LOG)
    model_dfs = {
        "staged": models.stg_events,
        "sessions": models.fct_sessions,
        "funnel": models.fct_funnel,
        "orders": models.fct_orders,
        "users": models.dim_users,
        "daily": models.fct_daily_kpis,
        "cohorts": models.fct_cohort_retention,
        "products": models.fct_product_performance,
    }
    arrow_tables = dict(
        zip(model_dfs, concurrently(spark, [df.toArrow for df in model_dfs.values()]))
    )
    mobile_filter = {
        "device_categories": ["mobile"],
        "date_from": september(3),
        "date_to": september(5),
    }
    paid_tools_filter = {"channel_groups": ["Paid"], "product_categories": ["Tools"]}
    for name, criteria in (
        ("mobile", mobile_filter),
        ("paid_tools", paid_tools_filter),
    ):
        arrow_tables[name] = made_up.table(
            "report_filters", [{"filter_id": 1} | criteria]
        )
    dfs = {
        name: spark.createDataFrame(table).coalesce(2)
        for name, table in arrow_tables.items()
    }
    return SimpleNamespace(events=models.events, **dfs)


def assert_result_equals(actual_df: DataFrame, *expected_rows: tuple) -> None:
    converters = [
        float if dtype == "double" else lambda value: value
        for _, dtype in actual_df.dtypes
    ]
    typed_rows = [
        [
            v if v is None else convert(v)
            for convert, v in zip(converters, row, strict=True)
        ]
        for row in expected_rows
    ]
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row)) for row in typed_rows]
    )


def collect_in_step_order(steps_df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(steps_df.collect(), key=lambda row: row.step_order)
    ]


def test_headline_kpis(t):
    totals = (4, 6, 2, 3, 55, 1.5)
    rates = (0.6667, 0.75, 0.6667, 1.5, 0.5, 0.3333, -0.5)
    values = (18.33, 13.75, 9.17, 1.33, 0.5, 0.5, 0.6364)
    assert_result_equals(
        kpis.headline_kpis(t.funnel, t.orders), (*totals, *rates, *values)
    )


def test_daily_kpis_are_sorted_by_date(t):
    daily_rows = kpis.daily_kpis(t.daily.orderBy(F.desc("event_date"))).collect()
    assert [row.event_date.day for row in daily_rows] == [2, 3, 5, 9]


def test_promo_period_bounds_are_inclusive(t):
    split_df = kpis.promo_period_split(t.daily, Period(september(5), september(9)))
    assert_result_equals(
        split_df, (True, 2, 1.5, 17.5, 0.75, 17.5), (False, 2, 1.5, 10, 0.25, 20)
    )


def test_conversion_by_hour_and_weekday(t):
    assert_result_equals(
        kpis.hourly_conversion(t.funnel), (9, 4, 2, 0.5), (20, 2, 1, 0.5)
    )
    expected_weekdays = (
        ("Monday", 4, 0.5, 13.75),
        ("Tuesday", 1, 0, 0),
        ("Thursday", 1, 1, 0),
    )
    assert_result_equals(kpis.weekday_conversion(t.funnel), *expected_weekdays)


def test_event_coverage_and_mix_exclude_duplicates_and_null_users(t):
    assert_result_equals(
        log.event_coverage(t.staged), (september(2), september(10), 5, 14, 4, 6)
    )
    assert_result_equals(
        log.event_mix(t.staged),
        ("view_item", 5, 4, 0.6667),
        ("add_to_cart", 3, 3, 0.5),
        ("begin_checkout", 2, 2, 0.3333),
        ("purchase", 3, 3, 0.5),
        ("page_view", 1, 1, 0.1667),
    )


def test_field_coverage_and_staging_volume_count_all_raw_rows(t):
    assert_result_equals(
        log.field_coverage(t.events)
        .where("event_date = '20240902'")
        .drop("event_date"),
        ("view_item", 4, 0, 4, 4, 0, None),
        ("add_to_cart", 2, 0, 2, 2, 0, None),
        ("begin_checkout", 1, 0, 1, 0, 0, None),
        ("purchase", 1, 0, 1, 1, 0, 20),
    )
    paid_df = log.staging_volume(t.staged).where("channel_group = 'Paid'")
    assert_result_equals(paid_df, (september(2), "Paid", 8, 7, 7, 2, 20))


def test_quality_checks(t):
    assert_result_equals(
        quality.quality_checks(t.staged, t.funnel, t.orders),
        ("events without a session id", 1),
        ("items missing a category", 4),
        ("purchases without an add_to_cart in the same session", 1),
        ("checkouts without an add_to_cart in the same session", 0),
        ("duplicate transaction ids", 0),
        ("orders with zero or null value", 1),
    )


@pytest.mark.parametrize(("tolerance", "with_gap"), [(4.99, 2), (5, 0)])
def test_revenue_discrepancies_must_exceed_tolerance_and_can_net_to_zero(
    t, tolerance, with_gap
):
    assert_result_equals(
        quality.revenue_reconciliation(t.orders, tolerance), (3, with_gap, 55, 55, 0)
    )


def test_filtered_and_cumulative_funnels(t):
    filtered_df = funnel.filtered_funnel(t.funnel, t.mobile)
    assert collect_in_step_order(filtered_df, "sessions") == [2, 2, 1, 0, 1, 0, 0, 1]
    cumulative_df = funnel.funnel_overall(with_cumulative_steps(t.funnel))
    assert collect_in_step_order(cumulative_df, "sessions") == [6, 5, 4, 3, 3, 3, 3, 3]


def test_dimension_values_sort_hours_numerically(t):
    values_df = funnel.dimension_values(t.funnel, ["country", "session_hour"]).drop(
        "dimension"
    )
    assert_result_equals(values_df, ("Ost", 1), ("Varn", 2), ("9", 1), ("20", 2))


def test_top_segments_limit_countries_to_eight_and_exclude_placeholders(t):
    exploded_df = t.funnel.withColumn("country", F.explode(F.lit(list("JIHGFEDCBA"))))
    assert_result_equals(
        funnel.top_segments(exploded_df, min_sessions=6).select(
            "segment", "size_rank", "sessions"
        ),
        *((country, rank, 6) for rank, country in enumerate("ABCDEFGH", 1)),
        ("Tools", 1, 20),
        ("1. Under $15", 1, 30),
        ("2. $15-30", 2, 10),
    )


def test_browse_depth_session_threshold_is_exclusive(t):
    assert_result_equals(
        funnel.browse_depth_conversion(t.funnel, 0),
        (1, 3, 0.6667, 0.3333),
        (2, 1, 1, 1),
    )
    assert_result_equals(
        funnel.browse_depth_conversion(t.funnel, 1), (1, 3, 0.6667, 0.3333)
    )


def test_cart_abandonment(t):
    assert_result_equals(
        checkout.cart_abandonment_profile(t.funnel), (3, 1, 0.3333, 1, 1.5, 60, 30)
    )
    matrix_df = checkout.abandonment_matrix(t.funnel, more_sessions_than=1)
    assert_result_equals(
        matrix_df, ("Paid", 2, 0, 0.5, None), ("Direct", 0, 1, None, None)
    )


def test_dropoff_zero_fills_steps_observed_only_on_other_device(t):
    desktop = (0, 1, 33.33), (1, 0, 0), (2, 0, 0), (7, 2, 66.67)
    mobile = (0, 0, 0), (1, 1, 33.33), (2, 1, 33.33), (7, 1, 33.33)
    expected_rows = [("desktop", *row) for row in desktop] + [
        ("mobile", *row) for row in mobile
    ]
    assert_result_equals(dropoff_distribution(t.funnel), *expected_rows)


def test_retention_excludes_inactive_and_immature_cohorts(t):
    expected_rows = (
        ("2024-09-02", 0, 1, 1),
        ("2024-09-02", 1, 1 / 2, 1 / 3),
        ("2024-09-09", 0, 1, 1),
    )
    assert_result_equals(retention.cohort_long(t.cohorts), *expected_rows)
    curve_df = retention.retention_curve(t.cohorts, min_weeks_observed=1, last_week=1)
    assert_result_equals(
        curve_df, ("Paid", 0, 2, 2, 1), ("Paid", 1, 1, 2, 0.5), ("Direct", 0, 1, 1, 1)
    )


def test_lifecycle_mix(t):
    assert_result_equals(
        retention.lifecycle_mix(t.users),
        ("Repeat customer", 1, 0.25, 2, 55),
        ("One time customer", 1, 0.25, 2, 0),
        ("Cart abandoner", 1, 0.25, 1, 0),
        ("Bounced", 1, 0.25, 1, 0),
    )


def test_repeat_purchase_reports(t):
    paid = ("Paid", 1, 1, 0, 7, 2, 27.5, 55, 1)
    direct = ("Direct", 1, 0, 2, None, 1, 0, 0, 0)
    assert_result_equals(retention.repeat_purchase_metrics(t.users), paid, direct)
    assert_result_equals(
        retention.repeat_order_summary(t.orders), (3, 1, 0.3333, 0.6364, 10, 35, 7)
    )
    assert_result_equals(
        retention.time_to_first_purchase(t.users), (0, 1, 0.5), (2, 1, 1)
    )


def test_category_performance_and_revenue_pareto(t):
    assert_result_equals(
        products.category_performance(t.products),
        ("Tools", 2, 3, 2, 2, 3, 50, 0.6667, 0.6667, 20, 16.67),
        (None, 1, 2, 1, 1, 1, 5, 0.5, 0.5, 5, 2.5),
    )
    expected_curve = (
        ("p2", 1, 1, 0.5455, 2, True),
        ("p1", 2, 2, 0.9091, 2, True),
        ("p3", 3, 3, 1, 2, False),
    )
    assert_result_equals(
        products.revenue_pareto(t.products, share=0.9091), *expected_curve
    )


def test_measures_apply_saved_filters(t):
    expected_products = (1, "Saw", 30, 1, 0, 30, 1, 0.6), (
        1,
        "Hammer",
        20,
        2,
        1,
        10,
        2,
        1,
    )
    assert_result_equals(
        measures.product_measures(t.products, t.paid_tools), *expected_products
    )
    expected_cohorts = (1, september(2), 0, 2, 2, 1, 10, 1, 1), (
        1,
        september(2),
        1,
        2,
        1,
        0.5,
        17.5,
        1,
        0.5,
    )
    assert_result_equals(
        measures.cohort_measures(t.cohorts, t.paid_tools), *expected_cohorts
    )
    steps_df = measures.funnel_step_measures(
        funnel.funnel_daily_segments(t.funnel), t.mobile
    )
    assert collect_in_step_order(steps_df, "step_conversion") == [
        None,
        1,
        0.5,
        1,
        0,
        None,
        None,
    ]


def test_attribution_and_journeys_span_sessions(t):
    attribution_df = attribution.multi_touch_attribution(t.sessions, t.orders)
    channels_df = attribution_df.where("level = 'channel_group'").drop("level")
    assert_result_equals(
        channels_df,
        ("Paid", 2, 55, 1, 20, 1.5, 37.5, 1),
        ("Direct", 1, 0, 2, 35, 1.5, 17.5, 1),
    )
    journeys_df = journeys.purchase_journeys(t.staged).drop(*journeys.JOURNEY_STEPS)
    assert_result_equals(
        journeys_df, ("ann", 4, 40, 1), ("bob", 2, 60, 1), ("cyd", 4, 2 * DAY + 20, 2)
    )


def test_related_products(t):
    assert_result_equals(
        affinity.related_products(t.staged),
        ("p1", 1, "p2", 1, 0.5, 2),
        ("p2", 1, "p1", 1, 1, 2),
    )
