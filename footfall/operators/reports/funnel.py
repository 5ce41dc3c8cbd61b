"""Funnel drop-off reports, overall and by segment. ``funnel`` is always ``fct_funnel``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.exact import amount_sum_or_zero, ratio, rounded_share
from footfall.functions.steps import (
    funnel_rates,
    step_counts,
    unpivot_steps,
    sum_counts,
)
from footfall.layouts import FUNNEL_BY, FUNNEL_DAILY_SEGMENTS
from footfall.operators.groups import GatherFn, SkewAwareGroups
from footfall.operators.models.funnel import is_only_session
from footfall.operators.segments import (
    SESSION_FILTER_COLUMNS,
    unpivot_dimensions,
    apply_saved_filters,
)
from footfall.operators.windows import bounded_window, row_number, split_window
from footfall.vocabulary import DIMENSIONS, NO_PRICE_BAND, STEPS, validate_names

STEP_LABELS = {"sessions": "Session", **{step.flag: step.label for step in STEPS}}
DAILY_SEGMENT_KEY = (
    "session_date",
    "device_category",
    "channel_group",
    "country",
    "user_type",
)


def funnel_overall(funnel: DataFrame, predicate: Column | str = "true") -> DataFrame:
    """Count sessions at each of the eight steps, with step-to-step conversion and drop-off.

    ``predicate`` filters the sessions. Use ``segments.build_filter_predicate`` to build one from a
    multi-select filter.
    """
    return _unpivot_steps(funnel.where(predicate).agg(*step_counts()))


def funnel_loss_ranking(steps: DataFrame) -> DataFrame:
    """Add each step's drop-off share and rank to the eight rows of ``funnel_overall``."""
    loss_window = bounded_window(F.desc_nulls_last("dropped"), "step_order")
    return steps.withColumns(
        {
            "share_of_total_loss": ratio(
                "dropped", F.sum("dropped").over(bounded_window())
            ),
            "loss_rank": F.when(
                F.isnotnull("dropped"), F.row_number().over(loss_window)
            ).cast("long"),
        }
    ).orderBy("step_order")


def filtered_funnel(funnel: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the eight-step funnel per saved filter, with zero counts if no sessions match."""
    daily_segments = funnel.groupBy(*DAILY_SEGMENT_KEY).agg(*step_counts())
    counts = (
        apply_saved_filters(
            daily_segments, filters, SESSION_FILTER_COLUMNS, "session_date"
        )
        .unionByName(filters.select("filter_id"), allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(*sum_counts(STEP_LABELS))
    )
    return _unpivot_steps(counts, "filter_id")


def funnel_by(
    funnel: DataFrame,
    dimensions: str | Iterable[str] = DIMENSIONS,
    min_sessions: int = 500,
    *,
    users: SkewAwareGroups | None = None,
) -> DataFrame:
    """Compute step counts, rates and revenue per dimension and segment, including null segments.

    If ``users`` is given, returning users' rows are co-located before their segments are
    deduplicated. Otherwise, each task holds every segment of every returning user in its input split.
    """
    dimensions = validate_names(dimensions, DIMENSIONS, "dimension")
    if users is None:
        return _segment_rates(_segment_counts(funnel, dimensions), min_sessions)
    return _segment_rates(
        _low_shuffle_segment_counts(funnel, dimensions, users), min_sessions
    )


def low_shuffle_funnel_by(
    funnel: DataFrame,
    dimensions: str | Iterable[str] = DIMENSIONS,
    min_sessions: int = 500,
) -> DataFrame:
    """Run ``funnel_by`` with a plan optimised for a materialized table and multiple dimensions.

    This scans the table more often, but shuffles each returning user once, not once per dimension.
    """
    dimensions = validate_names(dimensions, DIMENSIONS, "dimension")
    users = SkewAwareGroups(
        funnel.where(~is_only_session(funnel)), "user_id", copies=len(dimensions)
    )
    return funnel_by(funnel, dimensions, min_sessions, users=users)


def top_segments(
    funnel: DataFrame, max_countries: int = 8, min_sessions: int = 500
) -> DataFrame:
    """Rank the top countries, and all known categories and price bands, by session count."""
    dimension = F.col("dimension")
    segment = F.col("segment")
    segments = funnel_by(
        funnel, ["country", "primary_category", "price_band"], min_sessions
    ).where(
        ((dimension != "primary_category") | segment.isNotNull())
        & ((dimension != "price_band") | (segment != NO_PRICE_BAND))
    )
    sort_order = [F.desc("sessions"), F.asc_nulls_last("segment")]
    rate_cols = ("view_to_cart_rate", "session_conversion_rate", "revenue_per_session")
    return (
        split_window(segments, ["dimension"], sort_order, size_rank=row_number())
        .where((dimension != "country") | (F.col("size_rank") <= max_countries))
        .select("dimension", "segment", "size_rank", "sessions", *rate_cols)
    )


def dimension_values(
    funnel: DataFrame, dimensions: str | Iterable[str] = DIMENSIONS
) -> DataFrame:
    """Return each dimension's distinct non-null values, numbered in filter display order."""
    dimensions = validate_names(dimensions, DIMENSIONS, "dimension")
    values = (
        unpivot_dimensions(funnel, dimensions)
        .select("dimension", "segment")
        .distinct()
        .dropna()
    )
    padded_hour = F.when(
        F.col("dimension") == "session_hour", F.lpad("segment", 2, "0")
    )
    sort_order = [F.coalesce(padded_hour, "segment")]
    return split_window(values, ["dimension"], sort_order, sort_order=row_number())


def funnel_daily_segments(funnel: DataFrame) -> DataFrame:
    """Build an additive mart of step counts and revenue by day, device, channel, country and user type."""
    daily_segments = funnel.groupBy(*DAILY_SEGMENT_KEY).agg(
        *step_counts(), _sum_revenue()
    )
    return FUNNEL_DAILY_SEGMENTS.select(daily_segments)


def browse_depth_conversion(
    funnel: DataFrame, more_sessions_than: int = 500
) -> DataFrame:
    """Compute cart and purchase rates by number of products viewed, for sessions with a view."""
    metrics = alias_columns(
        sessions=F.count("*"),
        view_to_cart_rate=rounded_share("added_to_cart"),
        session_conversion_rate=rounded_share("purchased"),
    )
    per_depth = funnel.where("viewed_product").groupBy("products_viewed").agg(*metrics)
    return per_depth.where(F.col("sessions") > more_sessions_than)


def conversion_matrix(funnel: DataFrame, more_sessions_than: int = 1000) -> DataFrame:
    """Compute the conversion rate by channel and device. Rates are null for small samples."""
    session_count = F.count("*")
    rate = F.when(session_count > more_sessions_than, rounded_share("purchased"))
    return funnel.groupBy("channel_group", "device_category").agg(
        *alias_columns(sessions=session_count, conversion_rate=rate)
    )


def _sum_revenue() -> Column:
    # Most sessions have zero revenue; nulling those values avoids their decimal conversion.
    return amount_sum_or_zero(F.nullifzero("session_revenue")).alias("revenue")


def _segment_counts(funnel: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    # Most users have a single session, so they need no deduplication or per-dimension shuffle.
    is_single_session = is_only_session(funnel)
    user_count = F.count_if(is_single_session) + F.count_distinct(
        F.when(~is_single_session, F.col("user_id"))
    )
    return (
        unpivot_dimensions(funnel, dimensions)
        .groupBy("dimension", "segment")
        .agg(*step_counts(), user_count.alias("users"), _sum_revenue())
    )


def _low_shuffle_segment_counts(
    funnel: DataFrame, dimensions: Sequence[str], users: SkewAwareGroups
) -> DataFrame:
    segment_key = ("dimension", "segment")
    is_single_session = is_only_session(funnel)
    returning_sessions = funnel.where(~is_single_session)

    def deduplicate_user_segments(gather: GatherFn) -> DataFrame:
        return (
            unpivot_dimensions(gather(returning_sessions), dimensions)
            .select("user_id", *segment_key)
            .distinct()
        )

    grouped_sessions = unpivot_dimensions(funnel, dimensions).groupBy(*segment_key)
    grouped_returning_users = users.each(deduplicate_user_segments).groupBy(
        *segment_key
    )
    return (
        grouped_sessions.agg(
            *step_counts(), F.count_if(is_single_session).alias("users"), _sum_revenue()
        )
        .unionByName(
            grouped_returning_users.agg(F.count("user_id").alias("users")),
            allowMissingColumns=True,
        )
        .groupBy(*segment_key)
        .agg(*sum_counts([*STEP_LABELS, "users", "revenue"]))
    )


def _segment_rates(counts: DataFrame, min_sessions: int) -> DataFrame:
    rates = {**funnel_rates(), "revenue_per_session": ratio("revenue", "sessions")}
    return FUNNEL_BY.select(
        counts.where(F.col("sessions") >= min_sessions).withColumns(rates)
    )


def _unpivot_steps(counts: DataFrame, *keys: str) -> DataFrame:
    conversion = ratio("reached", "reached_before")
    return counts.select(
        *keys, "sessions", unpivot_steps(STEP_LABELS, first_number=0)
    ).select(
        *keys,
        "step_order",
        "step",
        *alias_columns(
            sessions="reached",
            step_conversion=conversion,
            cumulative_conversion=ratio("reached", "sessions"),
            dropped=F.col("reached_before") - F.col("reached"),
            drop_off_rate=1 - conversion,
        ),
    )
