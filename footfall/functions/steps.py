"""Funnel counts and rates as expressions, so that every report defines them the same way."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import stack_records
from footfall.functions.exact import ratio, rounded_ratio
from footfall.vocabulary import ABANDONMENT_RATES, RATES, STEP_FLAGS


def step_counts(flag_cols: Iterable[str] = STEP_FLAGS) -> list[Column]:
    """Return aggregates for total ``sessions`` and the session count per flag, named after it."""
    return [
        F.count("*").alias("sessions"),
        *(F.count_if(flag).alias(flag) for flag in flag_cols),
    ]


def sum_counts(count_cols: Iterable[str]) -> list[Column]:
    """Return aggregates that sum each count column under the same name, or 0 for empty input."""
    return [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]


def funnel_rates(places: int | None = None) -> dict[str, Column]:
    """Compute all conversion and abandonment rates from ``step_counts``, unrounded by default."""

    def divide(numerator: Column, denominator: str) -> Column:
        if places is None:
            return ratio(numerator, denominator)
        return rounded_ratio(numerator, denominator, places)

    return {
        **{
            name: divide(F.col(rate.successes), rate.trials)
            for name, rate in RATES.items()
        },
        **{
            name: divide(F.col(rate.trials) - F.col(rate.successes), rate.trials)
            for name, rate in ABANDONMENT_RATES.items()
        },
    }


def unpivot_steps(labels: Mapping[str, str], first_number: int) -> Column:
    """Unpivot the count columns in ``labels`` to rows, each including the previous step's count."""
    previous_counts = [F.lit(None).cast("long"), *labels]
    return stack_records(
        {
            "step_order": F.lit(first_number + index).cast("long"),
            "step": F.lit(label),
            "reached": count_col,
            "reached_before": previous_counts[index],
        }
        for index, (count_col, label) in enumerate(labels.items())
    )
