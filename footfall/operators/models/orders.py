"""Aggregate purchase events into one row per order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.dates import days_between, utc_hour, weekday_name
from footfall.functions.events import is_event
from footfall.functions.exact import amount_sum, rounded_ratio, round_to_cents
from footfall.layouts import FCT_ORDERS, ORDER_ROLLUP
from footfall.operators.windows import (
    dense_rank_descending,
    hash_block,
    is_first,
    row_number,
    previous,
    split_window,
)

ORDER_SORT_KEY = ("order_timestamp", "transaction_id")

ORDER_ATTRIBUTES = (
    "session_id",
    "user_id",
    "device_category",
    "country",
    "source",
    "medium",
    "campaign",
    "channel_group",
)


def order_lines(staged_df: DataFrame) -> DataFrame:
    """Filter staged rows to purchases with a transaction id. A user id is not required."""
    return staged_df.where(is_event("purchase") & F.isnotnull("transaction_id"))


def order_rollup(staged_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming order lines into one row per transaction id.

    The order value is the maximum reported amount, while item metrics are summed. A duplicate
    purchase event therefore causes a mismatch between the two, which reconciliation reports.
    """
    distinct_products = F.count_distinct("product_id")
    if staged_df.isStreaming:
        # Streaming does not support count_distinct. The set's state is bounded by the catalog size.
        distinct_products = F.size(F.collect_set("product_id"))
    categories = F.collect_set("product_category")
    aggregations = alias_columns(
        **{name: F.min(name) for name in ORDER_ATTRIBUTES},
        order_timestamp=F.min("event_timestamp"),
        order_date=F.min("event_date"),
        order_value=F.max("purchase_revenue"),
        item_revenue_sum=round_to_cents(amount_sum("item_revenue")),
        item_count=F.sum("quantity"),
        distinct_products=distinct_products,
        distinct_categories=F.size(categories),
        categories=F.sort_array(categories),
    )
    return ORDER_ROLLUP.select(
        order_lines(staged_df).groupBy("transaction_id").agg(*aggregations)
    )


def with_first_order_flag(orders: DataFrame) -> DataFrame:
    """Flag each customer's first order. Most reports need only this, not the full sequence."""
    block = hash_block("transaction_id")
    return split_window(
        orders, ["user_id"], ORDER_SORT_KEY, block, is_first_order=is_first()
    )


def with_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically. Orders with a null user share one sequence."""
    sequenced_df = split_window(
        orders,
        by=["user_id"],
        order=ORDER_SORT_KEY,
        order_seq=row_number(),
        is_first_order=is_first(),
        previous_date=previous("order_date"),
    )
    gap_days = days_between("previous_date", "order_date")
    return sequenced_df.withColumn("days_since_previous_order", gap_days).drop(
        "previous_date"
    )


def fct_orders(staged_df: DataFrame) -> DataFrame:
    """Build the orders fact table, with per-customer sequence numbers and a global value rank."""
    return numbered_orders(order_rollup(staged_df))


def numbered_orders(rollup: DataFrame) -> DataFrame:
    """Build ``fct_orders`` from the ``order_rollup`` of all orders."""
    ranked_df = split_window(
        with_order_sequence(rollup),
        by=[],
        order=[F.desc("order_value"), "transaction_id"],
        order_value_rank=dense_rank_descending("order_value"),
    )
    derived_cols = {
        "avg_item_value": rounded_ratio("order_value", "item_count", 2),
        "order_hour": utc_hour("order_timestamp"),
        "order_day_of_week": weekday_name("order_date"),
    }
    return FCT_ORDERS.select(ranked_df.withColumns(derived_cols))


def if_repeat_order(column: str) -> Column:
    """Return a ``fct_orders`` column for repeat orders, or null for a customer's first order."""
    return F.when(~F.col("is_first_order"), F.col(column))
