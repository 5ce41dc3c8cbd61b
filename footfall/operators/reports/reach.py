"""Approximate distinct users for any filter. Distinct counts are not additive; sketches merge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.dates import week_start
from footfall.operators.reports.funnel import DAILY_SEGMENT_KEY
from footfall.operators.segments import SESSION_FILTER_COLUMNS, apply_saved_filters
from footfall.operators.windows import so_far

# 2**14 registers give a standard error of 0.8% and use at most 16 KiB regardless of cardinality.
HLL_PRECISION_BITS = 14


def user_sketches(funnel: DataFrame) -> DataFrame:
    """Build session counts and HyperLogLog user sketches at the ``funnel_daily_segments`` grain."""
    # Hash the user id first: the sketch ignores empty strings, which are valid user ids.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), HLL_PRECISION_BITS)
    return funnel.groupBy(*DAILY_SEGMENT_KEY).agg(
        *alias_columns(sessions=F.count("*"), user_sketch=sketch)
    )


def approx_active_users(sketches: DataFrame, filters: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct users per saved filter from ``user_sketches``."""
    weekly_sketches = (
        apply_saved_filters(sketches, filters, SESSION_FILTER_COLUMNS, "session_date")
        .groupBy("filter_id", week_start("session_date").alias("week_start"))
        .agg(
            *alias_columns(
                sessions=F.sum("sessions"), user_sketch=F.hll_union_agg("user_sketch")
            )
        )
    )
    cumulative_window = so_far(Window.partitionBy("filter_id").orderBy("week_start"))
    return weekly_sketches.withColumns(
        {
            "users": F.hll_sketch_estimate("user_sketch"),
            "users_to_date": F.hll_sketch_estimate(
                F.hll_union_agg("user_sketch").over(cumulative_window)
            ),
        }
    ).drop("user_sketch")
