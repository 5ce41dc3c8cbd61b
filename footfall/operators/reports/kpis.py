"""Site-wide KPIs, overall and by date, promotion period, hour and weekday."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.exact import (
    amount_sum,
    rounded_mean,
    rounded_ratio,
    rounded_share,
    round_to_cents,
)
from footfall.functions.steps import step_counts, sum_counts
from footfall.operators.models.daily import DAILY_STEPS, kpi_ratios
from footfall.operators.models.orders import if_repeat_order
from footfall.vocabulary import PROMOTION_PERIOD, Period


def headline_kpis(funnel: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the twenty headline KPIs. Orders with a null user count towards sales, not customers."""
    session_totals = funnel.groupBy("user_id").agg(*step_counts(DAILY_STEPS))
    order_totals = orders.groupBy("user_id").agg(
        *alias_columns(
            transactions=F.count("*"),
            revenue=amount_sum("order_value"),
            repeat_revenue=amount_sum(if_repeat_order("order_value")),
            items_sold=F.sum("item_count"),
        )
    )
    customer_order_count = F.when(F.isnotnull("user_id"), F.col("transactions"))
    totals = session_totals.unionByName(order_totals, allowMissingColumns=True).agg(
        *sum_counts(["sessions", *DAILY_STEPS, "transactions", "repeat_revenue"]),
        *alias_columns(
            users=F.count("sessions"),
            returning_users=F.count_if(F.col("sessions") > 1),
            customers=F.count(customer_order_count),
            repeat_customers=F.count_if(customer_order_count > 1),
            revenue=F.sum("revenue"),
            items_sold=F.sum("items_sold"),
        ),
    )
    ratios = kpi_ratios()
    repeat_revenue_share = ratios.pop("repeat_revenue_share")
    return totals.select(
        "users",
        "sessions",
        "returning_users",
        "transactions",
        *alias_columns(
            revenue=round_to_cents("revenue"),
            **ratios,
            returning_user_rate=rounded_ratio("returning_users", "users", 4),
            repeat_purchase_rate=rounded_ratio("repeat_customers", "customers", 4),
            repeat_revenue_share=repeat_revenue_share,
        ),
    )


def daily_kpis(daily: DataFrame) -> DataFrame:
    """Return the daily KPIs sorted by date for charting."""
    return daily.orderBy("event_date")


def promo_period_split(
    daily: DataFrame, promotion: Period = PROMOTION_PERIOD
) -> DataFrame:
    """Compute unweighted averages of daily metrics inside and outside a promotion period."""
    metric_cols = (
        "sessions",
        "revenue",
        "session_conversion_rate",
        "average_order_value",
    )
    return daily.groupBy(
        F.col("event_date").between(*promotion).alias("is_promo_week")
    ).agg(
        *alias_columns(
            days=F.count("*"), **{name: rounded_mean(name, 3) for name in metric_cols}
        )
    )


def hourly_conversion(funnel: DataFrame) -> DataFrame:
    """Compute traffic and conversion by session start hour (UTC)."""
    return funnel.groupBy("session_hour").agg(
        *alias_columns(
            sessions=F.count("*"),
            purchases=F.count_if("purchased"),
            conversion_rate=rounded_share("purchased"),
        )
    )


def weekday_conversion(funnel: DataFrame) -> DataFrame:
    """Compute traffic, conversion and revenue per session by weekday."""
    return funnel.groupBy("day_of_week").agg(
        *alias_columns(
            sessions=F.count("*"),
            conversion_rate=rounded_share("purchased"),
            revenue_per_session=rounded_mean("session_revenue", 2),
        )
    )
