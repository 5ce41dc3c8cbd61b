"""Data quality checks on source data and warehouse models. Violations are counted, never fixed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns, stack_records
from footfall.functions.exact import to_decimal_amount, amount_sum, round_to_cents
from footfall.operators.reports.funnel import funnel_by, funnel_overall
from footfall.operators.reports.kpis import headline_kpis
from footfall.vocabulary import REPORTING_PERIOD, Period

# Exclusive bounds for headline KPIs. An out-of-range value indicates a broken model.
PLAUSIBLE_RANGES = {
    "session_conversion_rate": (0.001, 0.15),
    "view_to_cart_rate": (0.02, 0.5),
    "cart_to_checkout_rate": (0.1, 0.9),
    "average_order_value": (10, 500),
}

Checks = tuple[DataFrame, Mapping[str, Column]]


def quality_checks(
    staged: DataFrame, funnel: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the failing rows for each of six tracking data checks. Zero means the check passed."""
    is_uncategorised = F.isnotnull("product_id") & F.isnull("product_category")
    event_checks = {
        "events without a session id": F.count_if(F.isnull("ga_session_id")),
        "items missing a category": F.count_if(is_uncategorised),
    }
    session_checks = {
        "purchases without an add_to_cart in the same session": _count_without_cart(
            "purchased"
        ),
        "checkouts without an add_to_cart in the same session": _count_without_cart(
            "began_checkout"
        ),
    }
    per_transaction = orders.groupBy("transaction_id").agg(
        *alias_columns(
            count=F.count("*"), worthless=F.count_if(F.zeroifnull("order_value") <= 0)
        )
    )
    order_checks = {
        "duplicate transaction ids": _count_duplicate_keys(),
        "orders with zero or null value": F.sum("worthless"),
    }
    return _run_checks(
        "failing_rows",
        (staged, event_checks),
        (funnel, session_checks),
        (per_transaction, order_checks),
    )


def revenue_reconciliation(orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reconcile reported order revenue against the sum of line item revenue."""
    difference = F.abs(
        to_decimal_amount("order_value") - to_decimal_amount("item_revenue_sum")
    )
    reported_revenue = amount_sum("order_value")
    item_revenue = amount_sum("item_revenue_sum")
    return orders.agg(
        *alias_columns(
            orders=F.count("*"),
            orders_with_gap=F.count_if(
                difference > to_decimal_amount(F.lit(tolerance))
            ),
            reported_revenue=round_to_cents(reported_revenue),
            item_level_revenue=round_to_cents(item_revenue),
            gap=round_to_cents(reported_revenue - item_revenue),
        )
    )


def model_invariants(
    funnel: DataFrame,
    orders: DataFrame,
    daily: DataFrame,
    cohorts: DataFrame,
    period: Period = REPORTING_PERIOD,
    more_days_than: int = 80,
    kpi_ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Count the violations of each of the twelve warehouse invariants."""
    conditions = [
        *(
            (F.col(name) > low) & (F.col(name) < high)
            for name, (low, high) in kpi_ranges.items()
        ),
        F.col("sessions") >= F.col("users"),
    ]
    by_device = funnel_by(funnel, "device_category", min_sessions=0)
    kpis = headline_kpis(funnel, orders).withColumns(
        {
            "order_rows": orders.agg(F.count("*")).scalar(),
            "device_sessions": by_device.agg(F.zeroifnull(F.sum("sessions"))).scalar(),
        }
    )
    kpi_checks = {
        "orders_reconcile": F.sum(F.abs(F.col("order_rows") - F.col("transactions"))),
        "segments_add_up": F.sum(F.abs(F.col("device_sessions") - F.col("sessions"))),
        "kpis_plausible": len(conditions) - sum(map(F.count_if, conditions)),
    }
    session_checks = {
        "purchase_has_cart": _count_without_cart("purchased"),
        "checkout_has_cart": _count_without_cart("began_checkout"),
    }
    daily_checks = {
        "days_in_window": F.count_if(~F.col("event_date").between(*period)),
        "enough_days": F.count("*") <= more_days_than,
    }
    is_invalid_week0 = (F.col("week_index") == 0) & ~F.col("retention_rate").eqNullSafe(
        1
    )
    return _run_checks(
        "violations",
        (funnel_overall(funnel), {"funnel_shrinks": F.count_if(F.col("dropped") < 0)}),
        (funnel, session_checks),
        (
            funnel.groupBy("session_id").count(),
            {"sessions_unique": _count_duplicate_keys()},
        ),
        (
            orders.groupBy("transaction_id").count(),
            {"orders_unique": _count_duplicate_keys()},
        ),
        (orders, {"no_negative_order": F.count_if(F.col("order_value") < 0)}),
        (daily, daily_checks),
        (cohorts, {"week0_retention": F.count_if(is_invalid_week0)}),
        (kpis, kpi_checks),
    ).withColumn("passed", F.col("violations") == 0)


def _count_without_cart(flag_col: str) -> Column:
    return F.count_if(F.col(flag_col) & ~F.col("added_to_cart"))


def _count_duplicate_keys() -> Column:
    return F.count_if(F.col("count") > 1)


def _run_checks(count_col: str, *check_suites: Checks) -> DataFrame:
    """Return one row per check, evaluating all checks on a table in a single aggregation."""

    def run_suite(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
        counts = {
            name: F.zeroifnull(count.cast("long")) for name, count in checks.items()
        }
        records = ({"check_name": F.lit(name), count_col: name} for name in checks)
        return df.agg(*alias_columns(**counts)).select(stack_records(records))

    return reduce(DataFrame.unionByName, (run_suite(*suite) for suite in check_suites))
