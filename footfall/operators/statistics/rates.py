"""Significance tests for differences in funnel rates between segments.

Sessions are aggregated to counts first. All later steps work on one row per segment and rate.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns, stack_records
from footfall.functions.proportions import (
    DEFAULT_ALPHA,
    difference_test,
    wilson_interval,
)
from footfall.functions.steps import step_counts
from footfall.operators.segments import unpivot_dimensions
from footfall.operators.windows import so_far, full_frame
from footfall.vocabulary import DIMENSIONS, MAIN_DIMENSIONS, RATES, validate_names

# Dimensions with a fixed baseline. All others use their largest segment as the baseline.
BASELINES = {"device_category": "desktop"}

FAMILY = ("dimension", "metric")
FUNNEL_STAGES = {"top": "view_to_cart_rate", "bottom": "checkout_to_purchase_rate"}


def rate_counts(
    funnel: DataFrame,
    dimensions: str | Iterable[str] = MAIN_DIMENSIONS,
    metrics: str | Iterable[str] = tuple(RATES),
) -> DataFrame:
    """Count ``successes`` and ``trials`` per ``dimension``, ``segment`` and ``metric``."""
    dimensions = validate_names(dimensions, DIMENSIONS, "dimension")
    metrics = validate_names(metrics, RATES, "metric")
    counts = (
        unpivot_dimensions(funnel, dimensions)
        .groupBy("dimension", "segment")
        .agg(*step_counts())
    )
    rates = stack_records(
        {"metric": F.lit(metric), **RATES[metric]._asdict()} for metric in metrics
    )
    return counts.select("dimension", "segment", rates)


def segment_rate_intervals(
    counts: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Add the rate and its Wilson interval to the output of ``rate_counts``."""
    return counts.withColumns(
        wilson_interval(F.col("successes"), F.col("trials"), alpha)
    )


def two_proportion_test(
    funnel: DataFrame,
    metric: str = "shipping_to_payment_rate",
    dimension: str = "device_category",
    segment_a: object = "desktop",
    segment_b: object = "mobile",
    stratify_by: Sequence[str] = ("channel_group",),
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Test one segment's rate against another's in each stratum, to control for ``stratify_by``."""
    validate_names(dimension, DIMENSIONS, "dimension")
    rate = RATES[validate_names(metric, RATES, "metric")[0]]

    def count_sessions(step: str, segment: object) -> Column:
        reached = F.lit(True) if step == "sessions" else F.col(step)
        return F.count_if(reached & (F.col(dimension) == segment))

    counts = {
        "successes_a": count_sessions(rate.successes, segment_a),
        "n_a": count_sessions(rate.trials, segment_a),
        "successes_b": count_sessions(rate.successes, segment_b),
        "n_b": count_sessions(rate.trials, segment_b),
    }
    stratum_counts = funnel.groupBy(*stratify_by).agg(*alias_columns(**counts))
    return stratum_counts.withColumns(difference_test(*map(F.col, counts), alpha))


def holm_adjust(
    tests: DataFrame, family: Sequence[str], alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Add ``p_adjusted`` and ``significant``, controlling the family-wise error rate at ``alpha``.

    A test with a null ``p_value`` does not count towards the family size and is not significant.
    """
    window = Window.partitionBy(*family).orderBy(F.asc_nulls_last("p_value"))
    n_remaining = (
        F.count("p_value").over(full_frame(window)) - F.row_number().over(window) + 1
    )
    step_down_p = F.max(n_remaining * F.col("p_value")).over(so_far(window))
    adjusted = F.when(F.isnotnull("p_value"), F.least(step_down_p, F.lit(1.0)))
    return tests.withColumn("p_adjusted", adjusted).withColumn(
        "significant", F.coalesce(F.col("p_adjusted") < alpha, F.lit(False))
    )


def baseline_tests(
    counts: DataFrame,
    baselines: Mapping[str, str] = BASELINES,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Like ``compare_segments``, but keep each segment's ``trials`` for sizing calculations."""
    segment = F.col("segment")
    dimension = F.col("dimension")
    is_baseline_candidate = F.lit(True)
    for name, fixed_baseline in baselines.items():
        is_baseline_candidate &= (dimension != name) | (segment == fixed_baseline)
    candidate = F.when(
        is_baseline_candidate,
        F.struct(-F.col("trials"), "segment", "successes", "trials"),
    )
    comparisons = (
        counts.where(segment.isNotNull())
        .withColumn("base", F.min(candidate).over(Window.partitionBy(*FAMILY)))
        .where(segment != F.col("base.segment"))
    )
    count_cols = map(F.col, ["base.successes", "base.trials", "successes", "trials"])
    test_cols = alias_columns(
        baseline="base.segment", **difference_test(*count_cols, alpha)
    )
    return holm_adjust(
        comparisons.select(*FAMILY, "segment", "trials", *test_cols), FAMILY, alpha
    )


def compare_segments(
    counts: DataFrame,
    baselines: Mapping[str, str] = BASELINES,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Test every segment of ``rate_counts`` against its baseline, with Holm's correction.

    Each dimension and metric pair is a test family. Families missing their fixed baseline are
    omitted.
    """
    return baseline_tests(counts, baselines, alpha).drop("trials")


def funnel_stage_comparison(
    funnel: DataFrame, dimension: str = "channel_group"
) -> DataFrame:
    """Compare each segment with the baseline at the top and bottom of the funnel.

    The baseline is chosen per stage. A segment that is the baseline of either stage is excluded.
    """
    tests = compare_segments(rate_counts(funnel, dimension, FUNNEL_STAGES.values()))
    output_cols = {
        "baseline": "baseline",
        "rate": "rate_b",
        "diff": "absolute_diff",
        "p_adjusted": "p_adjusted",
        "significant": "significant",
    }
    pivot_cols = {
        f"{stage}_{name}": F.max(F.when(F.col("metric") == metric, F.col(column)))
        for stage, metric in FUNNEL_STAGES.items()
        for name, column in output_cols.items()
    }
    return (
        tests.groupBy(F.col("segment").alias(dimension))
        .agg(*alias_columns(stages=F.count("*"), **pivot_cols))
        .where(F.col("stages") == len(FUNNEL_STAGES))
        .drop("stages")
    )
