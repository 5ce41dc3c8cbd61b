"""Lower-funnel reports: cart abandonment, checkout timing and revenue opportunity by device."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.exact import (
    amount_sum,
    ratio,
    rounded_mean,
    rounded_ratio,
    rounded_share,
    round_float_noise,
)
from footfall.functions.steps import step_counts
from footfall.operators.medians import median, cumulative_value_counts
from footfall.operators.windows import with_group_totals
from footfall.vocabulary import STEP_TRANSITIONS

CHECKOUT_MEDIANS = {
    "median_cart_to_checkout": "sec_cart_to_checkout",
    "median_shipping_to_payment": "sec_shipping_to_payment",
    "median_checkout_to_purchase": "sec_checkout_to_purchase",
}
DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}


def cart_abandonment_profile(funnel: DataFrame) -> DataFrame:
    """Compare sessions that abandon their cart with those that proceed to checkout."""
    began_checkout = F.col("began_checkout")
    products_viewed = F.col("products_viewed")
    duration_sec = F.col("session_duration_sec")
    return funnel.where("added_to_cart").agg(
        *alias_columns(
            cart_sessions=F.count("*"),
            abandoned_before_checkout=F.count_if(~began_checkout),
            cart_abandonment_rate=rounded_share(~began_checkout),
            products_viewed_abandoners=rounded_mean(
                F.when(~began_checkout, products_viewed), 2
            ),
            products_viewed_continuers=rounded_mean(
                F.when(began_checkout, products_viewed), 2
            ),
            seconds_abandoners=rounded_mean(F.when(~began_checkout, duration_sec), 0),
            seconds_continuers=rounded_mean(F.when(began_checkout, duration_sec), 0),
        )
    )


def abandonment_matrix(funnel: DataFrame, more_sessions_than: int = 200) -> DataFrame:
    """Compute cart abandonment by channel and user type. Rates are null for small samples."""
    counts, rates = {}, {}
    for user_type in ("New", "Returning"):
        is_user_type = F.col("user_type") == user_type
        carts = F.count_if(is_user_type)
        abandoned = F.count_if(is_user_type & ~F.col("began_checkout"))
        counts[f"{user_type.lower()}_cart_sessions"] = carts
        rates[f"{user_type.lower()}_abandonment_rate"] = F.when(
            carts > more_sessions_than, rounded_ratio(abandoned, carts, 4)
        )
    return (
        funnel.where("added_to_cart")
        .groupBy("channel_group")
        .agg(*alias_columns(**counts, **rates))
    )


def checkout_timing(funnel: DataFrame) -> DataFrame:
    """Compute the exact median duration in seconds of each checkout transition, by device."""
    duration_cols = list(CHECKOUT_MEDIANS.values())
    durations = funnel.unpivot(
        ["device_category", "began_checkout"], duration_cols, "move", "seconds"
    )
    checkouts = F.count_if("began_checkout").alias("checkouts")
    per_transition = (
        cumulative_value_counts(
            durations, ["device_category", "move"], "seconds", checkouts
        )
        .groupBy("device_category", "move")
        .agg(*alias_columns(checkouts=F.sum("checkouts"), median=median("seconds")))
    )
    medians = {
        name: F.max(F.when(F.col("move") == duration_col, F.col("median")))
        for name, duration_col in CHECKOUT_MEDIANS.items()
    }
    return per_transition.groupBy("device_category").agg(
        *alias_columns(checkouts=F.max("checkouts"), **medians)
    )


def approx_checkout_timing(funnel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate duration percentiles per transition and device, in one pass with bounded memory.

    Each estimate is an observed value with a relative rank error of at most 1 / ``accuracy``.
    """
    durations = funnel.unpivot(
        "device_category", list(STEP_TRANSITIONS), "duration", "seconds"
    )
    percentiles = F.percentile_approx(
        "seconds", list(DURATION_QUANTILES.values()), accuracy
    )
    metrics = alias_columns(
        sessions=F.count("*"),
        min_sec=F.min("seconds"),
        **{name: percentiles[index] for index, name in enumerate(DURATION_QUANTILES)},
        max_sec=F.max("seconds"),
    )
    return (
        durations.dropna(subset="seconds")
        .groupBy("device_category", "duration")
        .agg(*metrics)
    )


def gap_opportunity(
    funnel: DataFrame, orders: DataFrame, benchmark: str = "desktop"
) -> DataFrame:
    """Estimate each device's uplift if it matched the benchmark's shipping-to-payment rate.

    Extra payments convert to orders at the device's own payment-to-purchase rate, and those orders
    are valued at the site-wide average order value.
    """
    device_counts = funnel.groupBy("device_category").agg(*step_counts())
    is_benchmark = F.col("device_category") == benchmark
    device_rate = ratio("added_payment", "added_shipping")
    avg_order_value = orders.agg(
        rounded_ratio(amount_sum("order_value"), F.count("*"), 2)
    ).scalar()

    extra_payments = F.col("added_shipping") * F.col("rate_gap")
    extra_orders = extra_payments * ratio("purchased", "added_payment")
    return (
        with_group_totals(
            device_counts,
            [],
            "device_category",
            benchmark_rate=F.when(is_benchmark, device_rate),
        )
        .withColumn("rate_gap", F.col("benchmark_rate") - device_rate)
        .where(~is_benchmark)
        .select(
            "device_category",
            *alias_columns(
                reached_shipping="added_shipping",
                rate_gap="rate_gap",
                extra_payments=_round_half_even(extra_payments),
                extra_orders=_round_half_even(extra_orders),
                extra_revenue=_round_half_even(extra_orders * avg_order_value),
            ),
        )
    )


def _round_half_even(estimate: Column) -> Column:
    """Round to an integer using banker's rounding, to avoid biasing a forecast upwards."""
    return F.bround(round_float_noise(estimate)).cast("long")
