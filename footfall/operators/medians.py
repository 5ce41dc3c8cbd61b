"""Exact medians without collecting a group's values in a single task.

Spark's built-in ``median`` merges all distinct values of a group in one task's memory. Here the
caller counts each distinct value, ``with_cumulative_counts`` adds running totals, and ``median``
selects the values whose cumulative range covers the midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.windows import log_scale_block, running_sum, split_window, total


def with_cumulative_counts(
    histogram: DataFrame, by: Sequence[str], value_col: str, *count_cols: str
) -> DataFrame:
    """Add ``<count>_so_far`` and ``<count>_total`` to a table with one row per group and value."""
    measures = {
        **{f"{count_col}_so_far": running_sum(count_col) for count_col in count_cols},
        **{f"{count_col}_total": total(count_col) for count_col in count_cols},
    }
    return split_window(
        histogram, by, [value_col], log_scale_block(value_col), **measures
    )


def cumulative_value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count each value per group as ``copies`` and add cumulative counts.

    Null has a count of zero, but keeps its row for ``extra_aggs``.
    """
    histogram = df.groupBy(*by, value_col).agg(
        F.count(value_col).alias("copies"), *extra_aggs
    )
    return with_cumulative_counts(histogram, by, value_col, "copies")


def median(value_col: str, count_col: str = "copies") -> Column:
    """Aggregate cumulative counts to the middle value, or the mean of the two middle values."""
    frequency = F.col(count_col)
    cumulative = F.col(f"{count_col}_so_far")
    group_size = F.col(f"{count_col}_total")
    covers_midpoint = (
        (frequency > 0)
        & (2 * (cumulative - frequency) <= group_size)
        & (2 * cumulative >= group_size)
    )
    return F.avg(F.when(covers_midpoint, F.col(value_col)))
