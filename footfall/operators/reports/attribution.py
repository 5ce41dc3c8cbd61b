"""Multi-touch attribution of orders and revenue to channels.

An order's touchpoints are all of its user's earlier sessions. Enumerating those pairs would be
quadratic for a high-volume user, so each order is assigned to its last touch only, and running
sums propagate its credit back to the earlier ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.exact import amount_sum, ratio
from footfall.functions.steps import sum_counts
from footfall.operators.segments import unpivot_dimensions
from footfall.operators.windows import running_sum, split_window

LEVELS = ("channel_group", "source_medium")
UNATTRIBUTED = "(unattributed)"

_TOUCHES_PER_BLOCK = 100_000


def multi_touch_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute orders and revenue to each channel and source, and count assisted orders.

    Uses first-touch, last-touch and linear models. A segment assists an order if it has a touch
    before the last one. Orders without any touch are assigned to ``UNATTRIBUTED``.
    """
    touch_number = F.greatest("touch", F.lit(1))
    with_running_totals = split_window(
        _build_touchpoints(sessions, orders).withColumn(
            "attributed", F.col("touch") > 0
        ),
        by=["user_id", "attributed"],
        order=[F.desc("touch")],
        block=-F.floor(touch_number / _TOUCHES_PER_BLOCK),
        later_orders=running_sum("orders"),
        later_revenue=running_sum("revenue"),
        linear_orders=running_sum(ratio("orders", touch_number)),
        linear_revenue=running_sum(ratio("revenue", touch_number)),
    ).where(F.col("later_orders") > 0)
    credits = {
        "first_touch_orders": F.when(touch_number == 1, F.col("later_orders")),
        "first_touch_revenue": F.when(touch_number == 1, F.col("later_revenue")),
        "last_touch_orders": "orders",
        "last_touch_revenue": "revenue",
        "linear_orders": "linear_orders",
        "linear_revenue": "linear_revenue",
    }
    # Use max: a user's first touch in a segment assists every order that their later touches do.
    assisted_orders = F.max(F.col("later_orders") - F.col("orders")).alias(
        "assisted_orders"
    )
    return (
        unpivot_dimensions(with_running_totals, LEVELS)
        .groupBy("dimension", "segment", "user_id")
        .agg(
            *(F.sum(credit).alias(name) for name, credit in credits.items()),
            assisted_orders,
        )
        .groupBy(F.col("dimension").alias("level"), "segment")
        .agg(*sum_counts([*credits, "assisted_orders"]))
        .withColumns(
            {name: F.col(name).cast("double") for name in credits if "revenue" in name}
        )
    )


def _build_touchpoints(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Number each user's sessions and aggregate orders onto their last-touch session.

    Touch 0 holds the orders that have no preceding session.
    """

    def build_timeline_columns(
        time_col: str, is_order: bool, key_col: str
    ) -> list[Column]:
        return alias_columns(
            user_id="user_id", at=time_col, is_order=F.lit(is_order), key=key_col
        )

    timeline = sessions.select(
        *build_timeline_columns("session_start", False, "session_id"), *LEVELS
    ).unionByName(
        orders.select(
            *build_timeline_columns("order_timestamp", True, "transaction_id"),
            "order_value",
        ),
        allowMissingColumns=True,
    )
    touch_number = running_sum((~F.col("is_order")).cast("long"))
    numbered = split_window(
        timeline, ["user_id"], ["at", "is_order", "key"], touch=touch_number
    )
    return numbered.groupBy("user_id", "touch").agg(
        *(
            F.coalesce(F.max(level), F.lit(UNATTRIBUTED)).alias(level)
            for level in LEVELS
        ),
        *alias_columns(
            orders=F.count_if("is_order"),
            revenue=F.zeroifnull(amount_sum("order_value")),
        ),
    )
