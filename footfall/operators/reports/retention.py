"""Cohort retention and repeat purchase reports.

Rates across cohorts are ratios of sums, never averages of rates. A cohort with no row for a week is
excluded from both numerator and denominator; pass ``fill_inactive_weeks(cohorts)`` to include it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns, stack_records
from footfall.functions.exact import (
    amount_sum,
    amount_sum_or_zero,
    ratio,
    rounded_mean,
    rounded_ratio,
)
from footfall.functions.steps import sum_counts
from footfall.operators.medians import median, cumulative_value_counts
from footfall.operators.models.orders import if_repeat_order
from footfall.operators.windows import bounded_window, so_far, full_frame
from footfall.vocabulary import ALL_CHANNELS, validate_names

# Maps each cohort metric to its numerator column. The denominator is the cohort size.
COHORT_METRICS = {
    "retention_rate": "active_users",
    "purchase_rate": "purchasing_users",
    "revenue_per_cohort_user": "revenue",
}


def cohort_matrix(
    cohorts: DataFrame,
    metrics: str | Iterable[str] = tuple(COHORT_METRICS),
    channel: str | None = None,
    weeks: int = 14,
) -> DataFrame:
    """Pivot cohort metrics by week, for one ``channel`` or for every channel plus the total."""
    metrics = validate_names(metrics, COHORT_METRICS, "metric")
    channels = F.explode(F.array("acquisition_channel", F.lit(ALL_CHANNELS)))
    numerators = stack_records(
        {
            "metric": F.lit(metric),
            "numerator": F.col(COHORT_METRICS[metric]).cast("double"),
        }
        for metric in metrics
    )
    cells = cohorts.withColumn("channel", channels).select(numerators, "*")
    if channel is not None:
        cells = cells.where(F.col("channel") == channel)
    return (
        cells.groupBy("metric", "channel", "acquisition_week")
        .pivot("week_index", list(range(weeks)))
        .agg(ratio(amount_sum("numerator"), F.sum("cohort_users")))
        .withColumnsRenamed({str(week): f"week_{week}" for week in range(weeks)})
    )


def cohort_long(cohorts: DataFrame, weeks: int = 9) -> DataFrame:
    """Return the first ``weeks`` columns of the retention heat map in long format.

    The ``retention`` denominator excludes inactive channels; ``full_cohort_retention`` includes them.
    """
    cells = cohorts.groupBy("acquisition_week", "week_index").agg(
        *sum_counts(["active_users", "cohort_users"])
    )
    cohort_size = F.max("cohort_users").over(Window.partitionBy("acquisition_week"))
    week_rank = F.dense_rank().over(bounded_window("week_index"))
    return (
        cells.withColumns({"acquired": cohort_size, "column": week_rank})
        .where(F.col("column") <= weeks)
        .select(
            F.col("acquisition_week").cast("string"),
            "week_index",
            *alias_columns(
                retention=ratio("active_users", "cohort_users"),
                full_cohort_retention=ratio("active_users", "acquired"),
            ),
        )
    )


def retention_curve(
    cohorts: DataFrame, min_weeks_observed: int = 4, last_week: int = 6
) -> DataFrame:
    """Compute retention per channel through ``last_week``, using only mature cohorts."""
    is_mature = F.col("weeks_observed") >= min_weeks_observed
    return (
        cohorts.where(is_mature & (F.col("week_index") <= last_week))
        .groupBy("acquisition_channel", "week_index")
        .agg(*sum_counts(["active_users", "cohort_users"]))
        .withColumn("retention_rate", ratio("active_users", "cohort_users"))
    )


def lifecycle_mix(users: DataFrame) -> DataFrame:
    """Break down users and revenue by the six lifecycle segments."""
    user_count = F.count("*")
    return users.groupBy("lifecycle_segment").agg(
        *alias_columns(
            users=user_count,
            share=rounded_ratio(
                user_count, F.sum(user_count).over(bounded_window()), 4
            ),
            sessions_per_user=rounded_mean("total_sessions", 2),
            revenue=amount_sum_or_zero("total_revenue"),
        )
    )


def repeat_purchase_metrics(users: DataFrame) -> DataFrame:
    """Compute time to purchase, order frequency and repeat rate per acquisition channel."""
    customers = F.count_if("is_customer")
    repeat_customers = F.count_if("is_repeat_customer")
    return users.groupBy("acquisition_channel").agg(
        *alias_columns(
            customers=customers,
            repeat_customers=repeat_customers,
            days_to_first_purchase=rounded_mean("days_to_first_purchase", 1),
            days_to_second_purchase=rounded_mean("days_to_second_purchase", 1),
            orders_per_customer=rounded_ratio(F.sum("total_orders"), customers, 2),
            aov=rounded_mean("average_order_value", 2),
            revenue=amount_sum_or_zero("total_revenue"),
            repeat_rate=rounded_ratio(repeat_customers, customers, 4),
        )
    )


def repeat_order_summary(orders: DataFrame) -> DataFrame:
    """Summarize the repeat share of orders and revenue, and the median days between orders."""
    first_order_value = F.when(F.col("is_first_order"), F.col("order_value"))
    gap_histogram = cumulative_value_counts(
        orders,
        [],
        "days_since_previous_order",
        *alias_columns(
            orders=F.count("*"),
            repeat_orders=F.count(if_repeat_order("transaction_id")),
            revenue=amount_sum("order_value"),
            first_revenue=amount_sum(first_order_value),
            first_valued=F.count(first_order_value),
            repeat_revenue=amount_sum(if_repeat_order("order_value")),
            repeat_valued=F.count(if_repeat_order("order_value")),
        ),
    )
    return gap_histogram.agg(
        *sum_counts(["orders", "repeat_orders"]),
        *alias_columns(
            repeat_order_share=rounded_ratio(
                F.sum("repeat_orders"), F.sum("orders"), 4
            ),
            repeat_revenue_share=rounded_ratio(
                F.sum("repeat_revenue"), F.sum("revenue"), 4
            ),
            aov_first_order=rounded_ratio(
                F.sum("first_revenue"), F.sum("first_valued"), 2
            ),
            aov_repeat_order=rounded_ratio(
                F.sum("repeat_revenue"), F.sum("repeat_valued"), 2
            ),
            median_days_between_orders=median("days_since_previous_order"),
        ),
    )


def time_to_first_purchase(users: DataFrame) -> DataFrame:
    """Count customers by calendar days from first visit to first order."""
    customers_by_days = users.where("is_customer").groupBy("days_to_first_purchase")
    customers = F.count("*")
    window = bounded_window("days_to_first_purchase")
    share = ratio(
        F.sum(customers).over(so_far(window)), F.sum(customers).over(full_frame(window))
    )
    return customers_by_days.agg(
        *alias_columns(customers=customers, cumulative_share=share)
    )
