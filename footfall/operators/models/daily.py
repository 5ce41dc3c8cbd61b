"""Aggregate sessions and orders into daily KPIs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.dates import weekday_name
from footfall.functions.exact import (
    to_decimal_amount,
    amount_sum,
    rounded_ratio,
    round_to_cents,
)
from footfall.functions.steps import funnel_rates, step_counts, sum_counts
from footfall.layouts import FCT_DAILY_KPIS
from footfall.operators.models.orders import if_repeat_order
from footfall.operators.windows import bounded_window

# Maps each funnel step counted per day to its output column name.
DAILY_STEPS = {
    "viewed_product": "sessions_with_product_view",
    "added_to_cart": "sessions_with_cart",
    "began_checkout": "sessions_with_checkout",
    "purchased": "sessions_with_purchase",
}

SALES_AMOUNTS = ("revenue", "repeat_revenue")

DAYS_PER_WEEK = 7


def traffic_by_day(funnel: DataFrame, *sum_cols: str) -> DataFrame:
    """Count users, sessions and steps per day. Metrics are additive across disjoint user sets."""
    user_days = funnel.groupBy(
        F.col("session_date").alias("event_date"), "user_id"
    ).agg(
        *step_counts(DAILY_STEPS),
        *sum_counts(sum_cols),
        F.count_if(F.col("user_type") == "New").alias("first_visits"),
    )
    return user_days.groupBy("event_date").agg(
        *alias_columns(
            users=F.count("*"),
            new_users=F.sum("first_visits"),
            returning_users=F.count_if(F.col("sessions") > F.col("first_visits")),
            sessions=F.sum("sessions"),
            **{name: F.sum(flag) for flag, name in DAILY_STEPS.items()},
        ),
        *sum_counts(sum_cols),
    )


def sales_by_day(orders: DataFrame) -> DataFrame:
    """Sum orders and unrounded revenue per day. Metrics are additive across disjoint user sets."""
    metrics = {
        "transactions": F.count("*"),
        "revenue": amount_sum("order_value"),
        "items_sold": F.sum("item_count"),
        "first_orders": F.count_if("is_first_order"),
        "repeat_orders": F.count(if_repeat_order("transaction_id")),
        "repeat_revenue": amount_sum(if_repeat_order("order_value")),
    }
    return orders.groupBy(F.col("order_date").alias("event_date")).agg(
        *alias_columns(**metrics)
    )


def with_sales(traffic: DataFrame, sales: DataFrame) -> DataFrame:
    """Left-join ``sales_by_day``, rounded to cents, onto daily traffic.

    Days without sessions are omitted, even if they have orders.
    """
    rounded = sales.withColumns(
        {name: round_to_cents(F.col(name)) for name in SALES_AMOUNTS}
    )
    return traffic.join(rounded, "event_date", "left").fillna(
        0, sales.drop("event_date").columns
    )


def daily_totals(funnel: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate users, sessions, funnel steps, orders and revenue per day."""
    return with_sales(
        traffic_by_day(funnel, "pageviews", "products_viewed"), sales_by_day(orders)
    )


def kpi_ratios() -> dict[str, Column]:
    """Return the ratio expressions shared by the daily and overall KPI reports."""
    return {
        "sessions_per_user": rounded_ratio("sessions", "users", 3),
        **{
            name: rate
            for name, rate in funnel_rates(4).items()
            if name != "shipping_to_payment_rate"
        },
        "average_order_value": rounded_ratio("revenue", "transactions", 2),
        "revenue_per_user": rounded_ratio("revenue", "users", 2),
        "revenue_per_session": rounded_ratio("revenue", "sessions", 2),
        "items_per_order": rounded_ratio("items_sold", "transactions", 2),
        "repeat_revenue_share": rounded_ratio("repeat_revenue", "revenue", 4),
    }


def fct_daily_kpis(totals: DataFrame) -> DataFrame:
    """Add ratios, rolling averages and week-over-week growth to ``daily_totals``.

    Windows are row-based: a week is seven rows, not seven calendar days.
    """
    return _with_trends(_with_ratios(totals))


def recompute_daily_kpis(
    kpis: DataFrame, stale_dates: Collection[date], funnel: DataFrame, orders: DataFrame
) -> DataFrame:
    """Incrementally refresh ``fct_daily_kpis`` for ``stale_dates``.

    Only those dates' sessions and orders are read, so the totals in ``kpis`` must be correct for
    all other dates. Rolling averages and growth are recomputed for every date.
    """

    def is_stale(date_col: str) -> Column:
        return F.col(date_col).isin(sorted(stale_dates))

    sessions = funnel.where(is_stale("session_date"))
    sales = orders.where(is_stale("order_date"))
    recomputed_df = _with_ratios(daily_totals(sessions, sales))
    unchanged_df = kpis.where(~is_stale("event_date"))
    return _with_trends(
        unchanged_df.unionByName(recomputed_df, allowMissingColumns=True)
    )


def _with_ratios(totals: DataFrame) -> DataFrame:
    counts = totals.withColumnsRenamed(
        {name: flag for flag, name in DAILY_STEPS.items()}
    )
    return counts.withColumns(
        {"day_of_week": weekday_name("event_date"), **kpi_ratios()}
    )


def _with_trends(daily_df: DataFrame) -> DataFrame:
    date_window = bounded_window("event_date")
    rolling_window = date_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)

    def rolling_avg(name: str, scale: int) -> Column:
        return rounded_ratio(
            amount_sum(name).over(rolling_window),
            F.count("*").over(rolling_window),
            scale,
        )

    def wow_growth(name: str) -> Column:
        prior_value = F.lag(to_decimal_amount(name), DAYS_PER_WEEK).over(date_window)
        return rounded_ratio(to_decimal_amount(name) - prior_value, prior_value, 4)

    kpis = daily_df.withColumns(
        {
            "revenue_7d_avg": rolling_avg("revenue", 2),
            "sessions_7d_avg": rolling_avg("sessions", 1),
            **{
                f"{name}_wow_growth": wow_growth(name)
                for name in ("revenue", "users", "new_users")
            },
        }
    )
    return FCT_DAILY_KPIS.select(kpis)
