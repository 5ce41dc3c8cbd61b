"""Personalization features and baseline metrics for the new-user welcome series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.dates import days_between, week_start
from footfall.functions.events import is_event
from footfall.functions.exact import amount_sum, amount_sum_or_zero
from footfall.operators.joins import SaltedJoin
from footfall.sources.scratch import stored

FIRST_WEEK_DAYS = 7
PURCHASE_WINDOW_DAYS = 14


def welcome_series(
    staged_events: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each user's first-week browsed categories and products left in the cart.

    The first week is the day of the first visit plus the next six days. ``retained_week_1`` is true
    if the user returned in the calendar week after their first visit. ``converted_14d`` and
    ``revenue_14d`` cover orders in the first 14 days. Each of these three is null until the data
    covers its full observation window, so recent users do not bias the baselines downward.
    """
    first_session_date = F.min("session_date")
    next_week_start = F.date_add(week_start(first_session_date), FIRST_WEEK_DAYS)
    users = stored(
        sessions.groupBy("user_id").agg(
            *alias_columns(
                first_seen_date=first_session_date,
                last_seen_date=F.max("session_date"),
                # The set size is bounded by the number of calendar weeks.
                returned=F.array_contains(
                    F.collect_set(week_start("session_date")), next_week_start
                ),
            )
        )
    )
    activity = stored(_daily_activity(staged_events, orders))
    salted_join = SaltedJoin.sized_by(activity, "user_id")
    early_activity = _aggregate_early_activity(
        salted_join(activity, users.select("user_id", "first_seen_date"))
    )
    last_observed_date = users.agg(F.max("last_seen_date")).scalar()

    def if_window_complete(start: Column, days: int, value: Column) -> Column:
        return F.when(F.date_add(start, days - 1) <= last_observed_date, value)

    first_seen = F.col("first_seen_date")
    empty_array = F.array().cast("array<string>")
    return users.join(early_activity, "user_id", "left").select(
        "user_id",
        first_seen,
        *alias_columns(
            browsed_categories=F.coalesce("categories", empty_array),
            cart_products=F.coalesce("products", empty_array),
            retained_week_1=if_window_complete(
                week_start(first_seen), 2 * FIRST_WEEK_DAYS, F.col("returned")
            ),
            converted_14d=if_window_complete(
                first_seen, PURCHASE_WINDOW_DAYS, F.zeroifnull("orders") > 0
            ),
            revenue_14d=if_window_complete(
                first_seen, PURCHASE_WINDOW_DAYS, F.zeroifnull("revenue")
            ),
        ),
    )


def _daily_activity(staged_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate by user and day: a row per viewed category, per cart product, and for order totals."""
    is_view = is_event("view_item")
    is_cart_add = is_event("add_to_cart")
    is_cart_exit = is_event("purchase") | is_event("remove_from_cart")
    event_time = F.col("event_timestamp")
    group_keys = alias_columns(
        day="event_date",
        category=F.when(is_view, F.col("product_category")),
        product=F.when(~is_view, F.col("product_id")),
    )
    item_activity = (
        staged_events.where(is_view | is_cart_add | is_cart_exit)
        .groupBy("user_id", *group_keys)
        .agg(
            *alias_columns(
                added=F.max(F.when(is_cart_add, event_time)),
                closed=F.max(F.when(is_cart_exit, event_time)),
            )
        )
    )
    daily_orders = orders.groupBy("user_id", F.col("order_date").alias("day")).agg(
        *alias_columns(orders=F.count("*"), revenue=amount_sum("order_value"))
    )
    return item_activity.unionByName(daily_orders, allowMissingColumns=True).dropna(
        subset="user_id"
    )


def _aggregate_early_activity(activity: DataFrame) -> DataFrame:
    window_days = F.when(F.isnotnull("orders"), PURCHASE_WINDOW_DAYS).otherwise(
        FIRST_WEEK_DAYS
    )
    is_in_cart = F.coalesce(
        F.max("added") > F.max("closed"), F.isnotnull(F.max("added"))
    )
    return (
        activity.where(
            days_between("first_seen_date", "day").between(0, window_days - 1)
        )
        .groupBy("user_id", "category", "product")
        .agg(
            *alias_columns(
                in_cart=is_in_cart, orders=F.sum("orders"), revenue=F.sum("revenue")
            )
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                categories=F.sort_array(F.collect_list("category")),
                products=F.sort_array(
                    F.collect_list(F.when(F.col("in_cart"), F.col("product")))
                ),
                orders=F.sum("orders"),
                revenue=amount_sum_or_zero("revenue"),
            )
        )
    )
