"""Business rules of the warehouse models, each tested on a small event log."""

import hashlib
from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.operators.models import cohorts, funnel, products, sessions
from footfall.operators.reports import retention
from tests.made_up import DAY, HOUR, event, item, models, table
from tests.support import assert_row_contains, index_by_key, collect_rows


def test_staging_explodes_items_and_keeps_events_without_items(spark):
    tables = models(
        spark,
        event(at=1, items=[]),
        event(at=2, items=None),
        event(at=3, items=[item(price=14.99, quantity=3), item(), None]),
    )
    revenues = [row["item_revenue"] for row in collect_rows(tables.stg_events)]
    assert revenues == [None, None, 44.97, 0.0, None]
    assert sessions.dedupe_events(tables.stg_events).count() == 3


@pytest.mark.parametrize(
    "facts", [sessions.session_facts, sessions.whole_session_facts]
)
def test_timestamp_ties_are_broken_by_full_event_id(spark, monkeypatch, facts):
    devices = {"3": "desktop", "2": "mobile", "1": "tablet", "4": "tablet"}
    staged = models(
        spark, *(event(digit, device=device) for digit, device in devices.items())
    ).stg_events
    # Use synthetic IDs that differ only in the last character.
    with_synthetic_ids = staged.withColumn("event_id", F.lpad("event_name", 32, "a"))
    monkeypatch.setattr(
        sessions, "event_key", lambda user, ts, name, session: F.lpad(name, 32, "a")
    )
    assert facts(with_synthetic_ids).select("device_category").collect() == [
        ("tablet",)
    ]


def test_first_matching_event_param_is_used_even_if_null(spark):
    def event_with_params(*params):
        return event() | {"event_params": [None, {"key": None}, *params]}

    def session_param(**value):
        return {"key": "ga_session_id", "value": value}

    tables = models(
        spark,
        event_with_params(session_param(int_value=2**40), session_param(int_value=7)),
        event_with_params(session_param(string_value="5"), session_param(int_value=7)),
    )
    first, second = collect_rows(tables.stg_events)
    assert_row_contains(first, ga_session_id=2**40, session_id=f"1.1.{2**40}")
    hash_input = f"1.1|{event()['event_timestamp']}|page_view|0".encode()
    assert_row_contains(
        second, session_id="1.1.0", event_id=hashlib.md5(hash_input).hexdigest()
    )


def test_channel_group_requires_exact_medium_match(spark):
    channels = {
        (None, None): "Direct",
        ("(direct)", "cpc"): "Paid",
        ("seek", "CPC"): "Other",
        (None, " referral"): "Direct",
        ("", None): "Other",
    }
    tables = models(
        spark, *(event(source=source, medium=medium) for source, medium in channels)
    )
    assert [row["channel_group"] for row in collect_rows(tables.stg_events)] == list(
        channels.values()
    )


def test_session_deduplicates_events_and_uses_first_non_null_attributes(spark):
    tables = models(
        spark,
        event(at=0.9, device=None, country="Varn", engagement=500, number=1),
        event(
            at=0.9,
            device=None,
            country="Ostrelia",
            engagement=900,
            number=3,
            days_late=2,
        ),
        event("scroll", at=1.1, device="mobile"),
        event("scroll", at=1.05, user=None),
    )
    [session] = collect_rows(tables.fct_sessions)
    assert_row_contains(
        session, events=2, pageviews=1, engagement_time_sec=0.9, session_duration_sec=1
    )
    assert_row_contains(
        session, device_category="mobile", country="Ostrelia", session_number=1
    )


def test_day_part_boundaries(spark):
    day_parts = {
        5: "Night",
        6: "Morning",
        11: "Morning",
        12: "Afternoon",
        22: "Evening",
        23: "Night",
    }
    tables = models(spark, *(event(at=hour * HOUR, session=hour) for hour in day_parts))
    assert (
        dict(tables.fct_sessions.select("session_hour", "day_part").collect())
        == day_parts
    )


def test_price_band_uses_rounded_mean_and_category_ties_break_alphabetically(spark):
    viewed = [item("a", 14.99, category="Toys"), item("b", 15.0, category="Tea")]
    [session] = collect_rows(models(spark, event("view_item", items=viewed)).fct_funnel)
    assert_row_contains(
        session, avg_viewed_price=15.0, price_band="2. $15-30", primary_category="Tea"
    )


def test_skipped_steps_are_implied_only_in_cumulative_funnel(spark):
    tables = models(
        spark,
        event("add_to_cart", 1),
        event("view_item", 9),
        event("add_payment_info", 20),
    )
    steps = sessions.funnel_steps(tables.stg_events)
    assert_row_contains(
        collect_rows(steps)[0], began_checkout=False, sec_view_to_cart=-8
    )
    [cumulative] = collect_rows(funnel.cumulative_funnel(steps))
    assert_row_contains(
        cumulative,
        furthest_step=6,
        began_checkout=True,
        purchased=False,
        implied_steps=3,
    )


def test_session_start_ties_are_broken_lexicographically_by_id(spark):
    tables = models(
        spark,
        event(session=9),
        event(session=10),
        event(at=3 * DAY, session=2, number=1),
    )
    sequence = index_by_key(funnel.session_sequence(tables.fct_sessions), "session_id")
    assert_row_contains(
        sequence["1.1.10"],
        session_seq=1,
        user_type="New",
        days_since_previous_session=None,
    )
    assert_row_contains(sequence["1.1.9"], session_seq=2, days_since_previous_session=0)
    assert_row_contains(
        sequence["1.1.2"], user_type="Returning", days_since_previous_session=3
    )


def test_duplicate_purchase_keeps_order_value_but_doubles_item_totals(spark):
    purchase = event("purchase", order="T1", revenue=20.0, items=[item(quantity=2)])
    [order] = collect_rows(
        models(spark, purchase, purchase, event("purchase", at=5)).fct_orders
    )
    assert_row_contains(
        order, order_value=20.0, item_revenue_sum=40.0, item_count=4, avg_item_value=5.0
    )


def test_null_user_orders_share_a_sequence_and_null_values_rank_last(spark):
    values = {"T1": 5.0, "T2": None, "T3": 9.0, "T4": 9.0}
    tables = models(
        spark,
        *(event("purchase", user=None, order=t, revenue=values[t]) for t in values),
    )
    ranked = tables.fct_orders.orderBy("transaction_id").select(
        "order_seq", "order_value_rank"
    )
    assert ranked.collect() == [(1, 2), (2, 3), (3, 1), (4, 1)]


def test_daily_kpis_and_cohorts_exclude_orders_in_periods_without_sessions(spark):
    tables = models(
        spark, event(at=-60), event("purchase", at=60, order="T1", revenue=8.0)
    )
    [kpi_row], [cohort_row] = collect_rows(tables.fct_daily_kpis), collect_rows(
        tables.fct_cohort_retention
    )
    assert_row_contains(
        kpi_row,
        event_date=date(2024, 9, 1),
        session_conversion_rate=1.0,
        transactions=0,
    )
    assert_row_contains(
        cohort_row, acquisition_week=date(2024, 8, 26), orders=0, retention_rate=1.0
    )


def test_tied_products_share_a_rank_but_accumulate_revenue_per_row(spark):
    basket = [item("a", 25.0, 1), item("b", 25.0, 1), item("c", 50.0, 1), item("d")]
    ranked = models(spark, event("purchase", items=basket)).fct_product_performance
    curve = ranked.orderBy("product_id").select(
        "revenue_rank", "cumulative_revenue_share"
    )
    assert curve.collect() == [(2, 0.75), (2, 1.0), (1, 0.5), (3, 1.0)]


def test_product_missing_from_catalog_uses_latest_non_null_event_attributes(spark):
    tables = models(
        spark,
        event(at=1, items=[item("gone", 9.0, name="Old"), item("listed", 1.0)]),
        event(at=2, items=[item("gone", None, name="New")]),
    )
    catalog_rows = [item("listed", None), item("unseen")]
    catalog = spark.createDataFrame(table("product_catalog", catalog_rows))
    dimension = index_by_key(
        products.dim_products(tables.stg_events, catalog), "product_id"
    )
    assert_row_contains(
        dimension["gone"], product_name="New", price=9.0, in_catalog=False
    )
    assert_row_contains(
        dimension["listed"], price=None, in_catalog=True, sessions_viewed=0
    )
    assert_row_contains(dimension["unseen"], sessions_viewed=None, revenue=None)


def test_filling_inactive_weeks_includes_cohort_in_retention_denominator(spark):
    tables = models(
        spark, event(), event(at=7 * DAY, session=2), event(user="2.2", medium="email")
    )
    sparse = tables.fct_cohort_retention
    week_1_retention = [
        retention.cohort_matrix(df, "retention_rate", "All").first()["week_1"]
        for df in (sparse, cohorts.fill_inactive_weeks(sparse))
    ]
    assert week_1_retention == [1.0, 0.5]
