"""User models: aggregate sessions and orders to one row per user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import (
    first_non_null_by,
    first_matching_label,
    alias_columns,
)
from footfall.functions.dates import days_between, week_start
from footfall.functions.exact import amount_sum, rounded_ratio, round_to_cents
from footfall.layouts import DIM_USERS

# Maps each first-touch user column to its source column in the sessions table.
FIRST_TOUCH_COLUMNS = {
    "acquisition_source": "source",
    "acquisition_medium": "medium",
    "acquisition_campaign": "campaign",
    "acquisition_channel": "channel_group",
    "first_device": "device_category",
    "country": "country",
}

ACTIVITY_TOTALS = {
    "total_events": "events",
    "total_pageviews": "pageviews",
    "total_product_views": "view_item_events",
    "total_cart_additions": "add_to_cart_events",
    "total_time_on_site_sec": "session_duration_sec",
}


def first_touch_attribution(sessions: DataFrame) -> DataFrame:
    """Attribute each user to their first session's traffic source and aggregate their activity."""
    return sessions.groupBy("user_id").agg(*_first_touch_aggregates())


def dim_users(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the user dimension from ``session_facts`` and ``fct_orders``.

    Includes acquisition attributes, purchase history and lifecycle segment.
    """
    user_activity = sessions.groupBy("user_id").agg(
        *_first_touch_aggregates(),
        *alias_columns(
            sessions_with_view=F.count_if("viewed_product"),
            sessions_with_cart=F.count_if("added_to_cart"),
            sessions_with_checkout=F.count_if("began_checkout"),
            sessions_with_purchase=F.count_if("purchased"),
        ),
    )
    order_count = F.zeroifnull("orders")
    lifecycle_rules = {
        "Repeat customer": order_count > 1,
        "One time customer": order_count == 1,
        "Checkout abandoner": F.col("sessions_with_checkout") > 0,
        "Cart abandoner": F.col("sessions_with_cart") > 0,
        "Browser": F.col("sessions_with_view") > 0,
    }
    users = user_activity.join(
        _aggregate_purchase_history(orders).hint("merge"), "user_id", "left"
    ).withColumns(
        {
            "total_orders": order_count,
            "total_revenue": F.zeroifnull("revenue"),
            "total_items_bought": F.zeroifnull("items"),
            "average_order_value": rounded_ratio("revenue", "orders", 2),
            "items_per_order": rounded_ratio("items", "orders", 2),
            "days_to_first_purchase": days_between(
                "first_seen_date", "first_purchase_date"
            ),
            "days_to_second_purchase": days_between(
                "first_purchase_date", "second_purchase_date"
            ),
            "is_returning_user": F.col("total_sessions") > 1,
            "is_customer": order_count > 0,
            "is_repeat_customer": order_count > 1,
            "lifecycle_segment": first_matching_label(lifecycle_rules, "Bounced"),
        }
    )
    return DIM_USERS.select(users)


def _first_touch_aggregates() -> list[Column]:
    first_seen = F.min("session_date")
    last_seen = F.max("session_date")
    return alias_columns(
        first_seen_date=first_seen,
        last_seen_date=last_seen,
        acquisition_week=week_start(first_seen),
        acquisition_month=F.trunc(first_seen, "month"),
        **{
            name: first_non_null_by(source_col, "session_start", "session_id")
            for name, source_col in FIRST_TOUCH_COLUMNS.items()
        },
        total_sessions=F.count("*"),
        # The set is bounded by the date range, and avoids the extra shuffle of a distinct count.
        active_days=F.size(F.collect_set("session_date")).cast("long"),
        **{name: F.sum(source_col) for name, source_col in ACTIVITY_TOTALS.items()},
        lifespan_days=days_between(first_seen, last_seen) + 1,
    )


def _aggregate_purchase_history(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        *alias_columns(
            orders=F.count("*"),
            revenue=round_to_cents(amount_sum("order_value")),
            items=F.sum("item_count"),
            first_purchase_date=F.min("order_date"),
            second_purchase_date=F.min(
                F.when(F.col("order_seq") == 2, F.col("order_date"))
            ),
            last_purchase_date=F.max("order_date"),
        )
    )
