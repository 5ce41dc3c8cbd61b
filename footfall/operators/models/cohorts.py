"""Weekly cohort retention by acquisition week and channel."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.dates import week_start, weeks_between
from footfall.functions.exact import amount_sum, rounded_ratio, round_to_cents
from footfall.layouts import FCT_COHORT_RETENTION
from footfall.operators.groups import SkewAwareGroups
from footfall.operators.windows import bounded_window

COHORT_KEY = ("acquisition_week", "acquisition_channel")
CELL_METRICS = ("active_users", "purchasing_users", "orders", "revenue")


def fct_cohort_retention(
    sessions: DataFrame, orders: DataFrame, user_groups: SkewAwareGroups | None = None
) -> DataFrame:
    """Build the retention table, with one row per cohort and week in which a member had a session.

    An order only counts if its user had a session that week. With ``user_groups``, non-skewed users
    are repartitioned first, and are not shuffled again under ``COPARTITIONED_JOIN_CONF``.
    """
    if user_groups is None:
        return _with_cohort_sizes(
            _aggregate_cohort_weeks(_assign_cohorts(sessions, orders))
        )
    return _with_cohort_sizes(
        _aggregate_cohort_weeks(
            user_groups.each(
                lambda repartition: _assign_cohorts(
                    repartition(sessions), repartition(orders)
                )
            )
        )
    )


def recompute_cohort_weeks(
    cohorts: DataFrame,
    stale_dates: Collection[date],
    sessions: DataFrame,
    orders: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Incrementally refresh ``fct_cohort_retention`` for the weeks containing ``stale_dates``.

    Only those weeks' sessions and orders are read, so ``cohorts`` must be correct for all other
    weeks. Cohort membership comes from the current ``dim_users``. Cohort sizes and rates are
    recomputed for every week.
    """
    dates = sorted(
        {day + timedelta(n - day.weekday()) for day in stale_dates for n in range(7)}
    )
    user_weeks = _aggregate_user_weeks(
        sessions.where(F.col("session_date").isin(dates)),
        orders.where(F.col("order_date").isin(dates)),
    )
    recomputed_df = _aggregate_cohort_weeks(
        user_weeks.join(users.select("user_id", *COHORT_KEY).hint("merge"), "user_id")
    )
    week = F.date_add("acquisition_week", (7 * F.col("week_index")).cast("int"))
    unchanged_df = cohorts.withColumn("week", week).where(~F.col("week").isin(dates))
    return _with_cohort_sizes(
        unchanged_df.select(recomputed_df.columns).union(recomputed_df)
    )


def fill_inactive_weeks(cohorts: DataFrame) -> DataFrame:
    """Add a zero-filled row for each observed week in which a cohort had no active users.

    Ratios of sums over ``fct_cohort_retention`` omit inactive cohorts from the denominator and
    so overstate retention. Filling the gaps removes that bias.
    """
    cohort_window = Window.partitionBy(*COHORT_KEY).orderBy("week_index")
    gap_end_week = F.coalesce(
        F.lead("week_index").over(cohort_window) - 1, "weeks_observed"
    )
    weeks = cohorts.withColumn("until", gap_end_week).withColumn(
        "week", F.explode(F.sequence("week_index", "until"))
    )
    is_inactive = F.col("week") > F.col("week_index")
    metrics = {
        name: F.when(is_inactive, 0).otherwise(F.col(name)) for name in CELL_METRICS
    }
    return _with_rates(weeks.withColumns({**metrics, "week_index": F.col("week")}))


def _assign_cohorts(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    # Each user's window is bounded at one row per week, regardless of traffic volume.
    user_window = Window.partitionBy("user_id")
    return _aggregate_user_weeks(sessions, orders).withColumns(
        {
            "acquisition_week": F.min("week").over(user_window),
            "acquisition_channel": F.min("first_visit")
            .over(user_window)
            .getField("channel_group"),
        }
    )


def _aggregate_user_weeks(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    weekly_sessions = sessions.groupBy(
        "user_id", week_start("session_date").alias("week")
    ).agg(
        F.min(F.struct("session_start", "session_id", "channel_group")).alias(
            "first_visit"
        )
    )
    weekly_orders = orders.groupBy(
        "user_id", week_start("order_date").alias("week")
    ).agg(*alias_columns(orders=F.count("*"), revenue=amount_sum("order_value")))
    return weekly_sessions.join(
        weekly_orders.hint("merge"), ["user_id", "week"], "left"
    )


def _aggregate_cohort_weeks(user_weeks: DataFrame) -> DataFrame:
    return user_weeks.groupBy(*COHORT_KEY, "week").agg(
        *alias_columns(
            active_users=F.count("*"),
            purchasing_users=F.count("orders"),
            orders=F.zeroifnull(F.sum("orders")),
            revenue=round_to_cents(F.zeroifnull(F.sum("revenue"))),
        )
    )


def _with_cohort_sizes(cohort_weeks: DataFrame) -> DataFrame:
    # Bounded at one row per acquisition week, activity week and channel, regardless of traffic.
    last_week = F.max("week").over(bounded_window())
    enriched_df = cohort_weeks.withColumns(
        {
            "week_index": weeks_between("acquisition_week", "week"),
            # All members are active in their first week, so the maximum is the cohort size.
            "cohort_users": F.max("active_users").over(Window.partitionBy(*COHORT_KEY)),
            "weeks_observed": weeks_between("acquisition_week", last_week),
        }
    )
    return _with_rates(enriched_df)


def _with_rates(cohort_weeks: DataFrame) -> DataFrame:
    rates = {
        "retention_rate": rounded_ratio("active_users", "cohort_users", 4),
        "purchase_rate": rounded_ratio("purchasing_users", "cohort_users", 4),
        "revenue_per_cohort_user": rounded_ratio("revenue", "cohort_users", 2),
    }
    return FCT_COHORT_RETENTION.select(cohort_weeks.withColumns(rates))
