"""Compare order values by device, using bootstrap and rank methods.

Order values are too long-tailed for a t-test.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.distributions import two_sided_p_value
from footfall.functions.exact import to_decimal_amount, ratio
from footfall.functions.proportions import DEFAULT_ALPHA
from footfall.operators.joins import SaltedJoin
from footfall.operators.medians import (
    with_cumulative_counts,
    median,
    cumulative_value_counts,
)
from footfall.operators.statistics.bootstrap import bootstrap_mean_intervals
from footfall.sources.scratch import materialize

CONTINUITY_CORRECTION = 0.5

# Products of two or three counts overflow a bigint long before the counts do.
WIDE_COUNT_TYPE = "decimal(38,0)"


def order_values_by(
    funnel: DataFrame, orders: DataFrame, dimension: str = "device_category"
) -> DataFrame:
    """Join each order's value to its session's segment, dropping orders with no session or segment.

    The join is salted to handle skew: all orders from a kiosk that sends no session id belong to
    one session.
    """
    purchase_sessions = (
        funnel.where("purchased").select("session_id", dimension).dropna()
    )
    order_values = orders.select("session_id", "transaction_id", "order_value")
    salted_join = SaltedJoin.sized_by(order_values, "session_id")
    return salted_join(order_values, purchase_sessions).select(dimension, "order_value")


def bootstrap_mean_ci(
    rows: DataFrame,
    group_col: str = "device_category",
    value_col: str = "order_value",
    resamples: int = 5000,
    alpha: float = DEFAULT_ALPHA,
    seed: int = 42,
) -> DataFrame:
    """Return each group's order count, mean and median value, and a bootstrap CI for the mean."""
    histogram = materialize(
        cumulative_value_counts(
            rows, [group_col], value_col, F.count("*").alias("orders")
        )
    )
    summary = histogram.groupBy(group_col).agg(
        *alias_columns(
            orders=F.sum("orders"),
            mean_aov=ratio(
                F.sum(to_decimal_amount(value_col) * F.col("copies")), F.sum("copies")
            ),
            median_aov=median(value_col),
        )
    )
    intervals = bootstrap_mean_intervals(
        histogram, group_col, value_col, resamples, alpha, seed
    )
    return summary.join(
        intervals.withColumnRenamed(group_col, "_group"),
        F.equal_null(group_col, "_group"),
        "left",
    ).drop("_group")


def mann_whitney(
    rows: DataFrame,
    group_col: str = "device_category",
    value_col: str = "order_value",
    group_a: object = "desktop",
    group_b: object = "mobile",
) -> DataFrame:
    """Return the Mann-Whitney U for ``group_a``, two-sided p-value, effect size and both medians.

    U is computed from the cumulative ``group_b`` count at each distinct value, which avoids ranking
    individual rows. The p-value uses the normal approximation with tie and continuity corrections.
    """
    histogram = (
        rows.where(F.col(group_col).isin(group_a, group_b) & F.isnotnull(value_col))
        .groupBy(value_col)
        .agg(
            *alias_columns(
                a=F.count_if(F.col(group_col) == group_a),
                b=F.count_if(F.col(group_col) == group_b),
            )
        )
    )
    tie_size = (F.col("a") + F.col("b")).cast(WIDE_COUNT_TYPE)
    totals = with_cumulative_counts(histogram, [], value_col, "a", "b").agg(
        *alias_columns(
            n_a=F.zeroifnull(F.sum("a")),
            n_b=F.zeroifnull(F.sum("b")),
            twice_u=F.sum(
                F.col("a").cast(WIDE_COUNT_TYPE) * (2 * F.col("b_so_far") - F.col("b"))
            ),
            untied=F.sum(tie_size) * F.sum(tie_size) * F.sum(tie_size)
            - F.sum(tie_size * tie_size * tie_size),
            median_a=median(value_col, "a"),
            median_b=median(value_col, "b"),
        )
    )
    n_a = F.col("n_a").cast("double")
    n_b = F.col("n_b").cast("double")
    n_pairs = n_a * n_b
    n_total = n_a + n_b
    u_stat = F.col("twice_u").cast("double") / 2
    variance = n_pairs / 12 * ratio("untied", n_total * (n_total - 1))
    deviation = F.greatest(
        F.abs(u_stat - n_pairs / 2) - CONTINUITY_CORRECTION, F.lit(0)
    )
    results = {
        "u_stat": u_stat,
        "p_value": two_sided_p_value(ratio(deviation, F.sqrt(variance))),
        "rank_biserial": 1 - ratio(2 * u_stat, n_pairs),
        "median_a": F.col("median_a"),
        "median_b": F.col("median_b"),
    }
    return totals.select(
        "n_a",
        "n_b",
        *(F.when(n_pairs > 0, result).alias(name) for name, result in results.items())
    )
