"""Measures for a filterable report, evaluated for all saved filters at once.

``filters`` has a ``filter_id``, the bounds ``date_from`` and ``date_to``, and lists of selected
values. ``segments`` is the ``funnel_daily_segments`` mart. ``by`` lists the columns that a visual
groups its measures by. Every ratio is an unrounded ratio of sums.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.exact import amount_sum, amount_sum_or_zero, ratio
from footfall.functions.steps import funnel_rates, unpivot_steps, sum_counts
from footfall.operators.models.orders import if_repeat_order
from footfall.operators.reports.funnel import STEP_LABELS
from footfall.operators.segments import SESSION_FILTER_COLUMNS, apply_saved_filters
from footfall.operators.windows import log_scale_block, running_sum, split_window, total
from footfall.sources.scratch import materialize

# The mart has no view-cart step, so the report's funnel omits it too.
MART_STEPS = tuple(step_col for step_col in STEP_LABELS if step_col != "viewed_cart")

# Orders have no user type, so the user type filter does not apply to them.
ORDER_FILTER_COLUMNS = {
    name: filter_col
    for name, filter_col in SESSION_FILTER_COLUMNS.items()
    if name != "user_type"
}


def funnel_measures(
    segments: DataFrame, filters: DataFrame, by: Sequence[str] = ("channel_group",)
) -> DataFrame:
    """Compute step counts, rates and the gap to site-wide conversion over the same date range."""
    null_filters = {
        filter_col: F.lit(None) for filter_col in SESSION_FILTER_COLUMNS.values()
    }
    scoped_filters = filters.withColumn("site_wide", F.lit(False)).unionByName(
        filters.withColumns({**null_filters, "site_wide": F.lit(True)})
    )
    is_site_wide = F.col("site_wide")
    counts = (
        apply_saved_filters(
            segments, scoped_filters, SESSION_FILTER_COLUMNS, "session_date"
        )
        .groupBy(
            "filter_id",
            is_site_wide,
            *(F.when(~is_site_wide, F.col(c)).alias(c) for c in by),
        )
        .agg(*sum_counts(MART_STEPS))
    )
    rates = funnel_rates()
    conversion = rates["session_conversion_rate"]
    site_conversion = F.max(F.when(is_site_wide, conversion)).over(
        Window.partitionBy("filter_id")
    )
    return (
        counts.withColumn("session_conversion_all_segments", site_conversion)
        .where(~is_site_wide)
        .withColumns(rates)
        .select(
            "filter_id",
            *by,
            *MART_STEPS,
            "product_view_rate",
            "view_to_cart_rate",
            "cart_to_checkout_rate",
            ratio("added_shipping", "began_checkout").alias(
                "checkout_to_shipping_rate"
            ),
            "shipping_to_payment_rate",
            ratio("purchased", "added_payment").alias("payment_to_purchase_rate"),
            "checkout_to_purchase_rate",
            "session_conversion_rate",
            "cart_abandonment_rate",
            "checkout_abandonment_rate",
            "session_conversion_all_segments",
            (conversion - F.col("session_conversion_all_segments")).alias(
                "session_conversion_gap"
            ),
        )
    )


def funnel_step_measures(
    segments: DataFrame, filters: DataFrame, by: Sequence[str] = ("device_category",)
) -> DataFrame:
    """Compute the report's seven-step funnel, with one row per step."""
    labels = {
        step_col: f"{number} {STEP_LABELS[step_col]}"
        for number, step_col in enumerate(MART_STEPS, 1)
    }
    return (
        apply_saved_filters(segments, filters, SESSION_FILTER_COLUMNS, "session_date")
        .groupBy("filter_id", *by)
        .agg(*sum_counts(MART_STEPS))
        .select("*", unpivot_steps(labels, first_number=1))
        .select(
            "filter_id",
            *by,
            "step_order",
            "step",
            *alias_columns(
                step_value="reached",
                step_conversion=ratio("reached", "reached_before"),
                cumulative_conversion=ratio("reached", "sessions"),
            ),
        )
    )


def order_measures(
    funnel: DataFrame,
    orders: DataFrame,
    filters: DataFrame,
    by: Sequence[str] = ("month_start",),
) -> DataFrame:
    """Compute order, customer and repeat-purchase measures.

    ``by`` may include ``day``, ``month_start``, device, channel and country. Repeat orders are
    identified across the whole log, and orders with a null user count as a single customer.
    """
    session_counts = funnel.groupBy(
        F.col("session_date").alias("day"), *ORDER_FILTER_COLUMNS
    ).count()
    facts = session_counts.unionByName(
        orders.withColumnRenamed("order_date", "day"), allowMissingColumns=True
    ).withColumn("month_start", F.trunc("day", "month"))
    per_customer = (
        apply_saved_filters(facts, filters, ORDER_FILTER_COLUMNS, "day")
        .groupBy("filter_id", *by, "user_id")
        .agg(
            *alias_columns(
                sessions=F.sum("count"),
                orders=F.count("transaction_id"),
                revenue=amount_sum("order_value"),
                items_sold=F.sum("item_count"),
                repeat_orders=F.count(if_repeat_order("transaction_id")),
                repeat_revenue=amount_sum(if_repeat_order("order_value")),
            )
        )
    )
    totals = per_customer.groupBy("filter_id", *by).agg(
        *sum_counts(["sessions", "orders"]),
        *alias_columns(
            revenue=amount_sum_or_zero("revenue"),
            items_sold=F.zeroifnull(F.sum("items_sold")),
            customers=F.count_if(F.col("orders") > 0),
            repeat_orders=F.sum("repeat_orders"),
            repeat_revenue=amount_sum_or_zero("repeat_revenue"),
            repeat_customers=F.count_if(F.col("repeat_orders") > 0),
        ),
    )
    return totals.withColumns(
        {
            "average_order_value": ratio("revenue", "orders"),
            "revenue_per_session": ratio("revenue", "sessions"),
            "items_per_order": ratio("items_sold", "orders"),
            "repeat_revenue_share": ratio("repeat_revenue", "revenue"),
            "repeat_purchase_rate": ratio("repeat_customers", "customers"),
        }
    )


def cohort_measures(
    cohorts: DataFrame, filters: DataFrame, by: Sequence[str] = ("acquisition_week",)
) -> DataFrame:
    """Compute retention and revenue per user by week index for each filter's selected channels."""
    retention = ratio(F.sum("active_users"), F.sum("cohort_users"))
    weeks_observed = F.max("weeks_observed")
    return (
        apply_saved_filters(cohorts, filters, {"acquisition_channel": "channel_groups"})
        .groupBy("filter_id", *by, "week_index")
        .agg(
            *sum_counts(["cohort_users", "active_users"]),
            *alias_columns(
                retention_rate=retention,
                revenue_per_user=ratio(amount_sum("revenue"), F.sum("cohort_users")),
                weeks_observed=weeks_observed,
                retention_shown=F.when(
                    F.col("week_index") <= weeks_observed, retention
                ),
            ),
        )
    )


def product_measures(products: DataFrame, filters: DataFrame) -> DataFrame:
    """Rank product names by revenue within each filter's selected categories.

    Ties get the same rank and cumulative share, and leave a gap in the ranking, as in SQL ``RANK``.
    """
    product_totals = materialize(
        apply_saved_filters(
            products, filters, {"product_category": "product_categories"}
        )
        .groupBy("filter_id", "product_name")
        .agg(
            amount_sum("revenue").alias("revenue"),
            *sum_counts(["sessions_viewed", "sessions_added"]),
        )
    )
    tie_aggregates = alias_columns(tied=F.count("*"), earned=F.sum("revenue"))
    running_totals = split_window(
        product_totals.groupBy("filter_id", "revenue").agg(*tie_aggregates),
        by=["filter_id"],
        order=[F.desc("revenue")],
        block=log_scale_block(-F.col("revenue")),
        names_so_far=running_sum("tied"),
        revenue_so_far=running_sum("earned"),
        all_revenue=total("earned"),
    )
    return product_totals.join(running_totals, ["filter_id", "revenue"]).select(
        "filter_id",
        "product_name",
        F.col("revenue").cast("double"),
        "sessions_viewed",
        *alias_columns(
            view_to_cart_rate=ratio("sessions_added", "sessions_viewed"),
            revenue_per_view_session=ratio("revenue", "sessions_viewed"),
            revenue_rank=F.col("names_so_far") - F.col("tied") + 1,
            cumulative_revenue_share=ratio("revenue_so_far", "all_revenue"),
        ),
    )
