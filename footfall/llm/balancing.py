"""Fit sampling rates by entropy balancing (Hainmueller, 2012) and round them to copy counts.

Both steps use only built-in Spark functions and operate on a document length histogram: one row per
``group`` and ``size``, with the document count in ``n_rows``. A group with W words has fewer than
sqrt(2W) distinct sizes, regardless of its document count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.steps import Materialiser
from footfall.operators.joins import fits_broadcast
from footfall.operators.windows import so_far

TOLERANCE = 1e-7
MAX_ITERATIONS = 200
CORRECTIONS = 3


def fit_sampling_rates(
    histogram_df: DataFrame,
    targets_df: DataFrame,
    max_rate: int,
    materialise: Materialiser,
) -> DataFrame:
    """Add a sampling ``rate``, plus each group's ``total`` and ``target`` from ``targets_df``.

    The rates minimise relative entropy from a uniform rate of 1, subject to each group's target
    word count and the ``max_rate`` cap. They have the form min(max_rate, exp(multiplier * size)).
    The multipliers minimise the convex dual, whose gradient is the sampled word count minus the
    target. Groups are disjoint, so the Hessian is diagonal and a single aggregation computes the
    Newton step for every group.
    """
    total = F.col("total")
    target = F.col("target")
    multiplier = F.col("multiplier")
    log_max_rate = math.log(max_rate)
    is_on_target = F.abs(target - total) <= TOLERANCE * total
    is_saturated = target >= max_rate * total * (1 - TOLERANCE)
    # Sizes are at least 1, so the multiplier lies between lower_bound and log_max_rate.
    lower_bound = F.when(
        (target > 0) & (target < total), F.log(target / total)
    ).otherwise(0.0)
    duals_df = materialise(
        targets_df.select(
            "group",
            total,
            target,
            F.when(is_saturated, log_max_rate).otherwise(0.0).alias("multiplier"),
            lower_bound.alias("low"),
            F.lit(log_max_rate).alias("high"),
            (is_on_target | is_saturated | (target <= 0)).alias("solved"),
        )
    )
    maybe_broadcast = F.broadcast if fits_broadcast(duals_df) else lambda df: df
    is_below_cap = multiplier * F.col("size") < log_max_rate
    rate = F.when(is_below_cap, F.exp(multiplier * F.col("size"))).otherwise(
        float(max_rate)
    )
    expected_words = F.col("n_rows") * F.col("size") * rate
    for _ in range(MAX_ITERATIONS):
        joined_df = histogram_df.join(maybe_broadcast(duals_df), "group")
        if duals_df.where(~F.col("solved")).isEmpty():
            final_rate = F.when((target > 0) & (F.col("size") > 0), rate).otherwise(0.0)
            return joined_df.select(
                *histogram_df.columns, total, target, final_rate.alias("rate")
            )
        moments_df = joined_df.groupBy(*duals_df.columns).agg(
            F.sum(expected_words).alias("taken"),
            F.sum(F.when(is_below_cap, expected_words * F.col("size"))).alias(
                "curvature"
            ),
        )
        duals_df = materialise(
            moments_df.withColumns(_newton_step()).select(*duals_df.columns)
        )
    raise ArithmeticError(f"the rates did not converge in {MAX_ITERATIONS} iterations")


def _newton_step() -> dict[str, Column]:
    """Build a Newton update on log(taken / target), which is far more linear than taken - target.

    Falls back to bisection if the step would leave the current bracket, so it always converges.
    """
    multiplier = F.col("multiplier")
    sampled_words = F.col("taken")
    target = F.col("target")
    has_converged = F.col("solved") | (
        F.abs(sampled_words - target) <= TOLERANCE * target
    )
    low = F.when(sampled_words < target, multiplier).otherwise(F.col("low"))
    high = F.when(sampled_words > target, multiplier).otherwise(F.col("high"))
    log_ratio = F.log(F.try_divide(sampled_words, target))
    candidate = multiplier - F.try_divide(log_ratio * sampled_words, F.col("curvature"))
    next_multiplier = F.when(candidate.between(low, high), candidate).otherwise(
        (low + high) / 2
    )
    return {
        "multiplier": F.when(has_converged, multiplier).otherwise(next_multiplier),
        "low": low,
        "high": high,
        "solved": has_converged,
    }


def allocate_copies(histogram_df: DataFrame) -> DataFrame:
    """Round fitted rates to ``base`` (copies per document) and ``extras`` (documents with one more).

    The cumulative sum of expected extra copies is rounded in descending size order, so that every
    size range gets a proportional share. A few greedy corrections then each add or remove the
    single extra copy that brings the group's word count closest to the target. Each document's
    copy count is the floor or ceiling of its rate.
    """
    size = F.col("size")
    rate = F.col("rate")
    extras = F.col("extras")
    group_window = Window.partitionBy("group")
    size_desc_window = group_window.orderBy(F.desc("size"))
    fraction = rate - F.floor(rate)
    cumulative_extras = F.floor(
        F.sum(F.col("n_rows") * fraction).over(so_far(size_desc_window)) + 0.5
    )
    histogram_df = histogram_df.withColumns(
        {"base": F.floor(rate), "due": cumulative_extras}
    )
    histogram_df = histogram_df.withColumn(
        "extras", F.col("due") - F.lag("due", 1, 0).over(size_desc_window)
    )
    sampled_words = F.sum((F.col("n_rows") * F.col("base") + extras) * size).over(
        group_window
    )
    gap, gain = F.col("gap"), F.col("gain")
    can_adjust = F.when(gap > 0, (fraction > 0) & (extras < F.col("n_rows"))).otherwise(
        extras > 0
    )
    for _ in range(CORRECTIONS):
        is_best = (gain > 0) & (
            size == F.max(F.struct(gain, size)).over(group_window)["size"]
        )
        histogram_df = (
            histogram_df.withColumn("gap", F.col("target") - sampled_words)
            .withColumn(
                "gain", F.when(can_adjust, F.abs(gap) - F.abs(F.abs(gap) - size))
            )
            .withColumn(
                "extras",
                extras + F.when(is_best, F.signum(gap).cast("long")).otherwise(0),
            )
        )
    return histogram_df.drop("due", "gap", "gain")
