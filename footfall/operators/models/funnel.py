"""Session-level funnel: the steps reached and each session's position in the user's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import cached_expression, first_matching_label
from footfall.functions.dates import days_between
from footfall.functions.events import is_event
from footfall.layouts import FCT_FUNNEL
from footfall.operators.joins import MAX_HOT_KEYS, count_rows_by_key
from footfall.operators.windows import (
    hash_block,
    is_only_row,
    is_first,
    row_number,
    previous,
    split_window,
    total,
    full_frame,
)
from footfall.vocabulary import (
    STEP_TRANSITIONS,
    NO_PRICE_BAND,
    PRICE_BANDS,
    STEP_FLAGS,
    STEPS,
)

SEQUENCE_COLUMNS = (
    "session_seq",
    "user_total_sessions",
    "days_since_previous_session",
    "user_type",
)
BUSY_USER_SESSIONS = 20_000
SESSION_ORDER = ("session_start", "session_id")
STEP_TIMES = {flag: f"{flag}_at" for flag in STEP_FLAGS}


def step_times() -> dict[str, Column]:
    """Return a column per step: a staged row's epoch seconds if its event matches, else null."""
    epoch_seconds = F.unix_seconds("event_timestamp")
    return {
        STEP_TIMES[step.flag]: F.when(is_event(step.event), epoch_seconds)
        for step in STEPS
    }


def with_steps(sessions: DataFrame) -> DataFrame:
    """Convert each session's earliest ``step_times`` into flags and durations.

    Flags reflect observed events only, so a later step does not imply an earlier one. Out-of-order
    steps produce a negative duration.
    """
    return sessions.withColumns(_step_columns()).drop(*STEP_TIMES.values())


def furthest_step() -> Column:
    """Return the number of the highest step reached, or 0 if the session reached none."""
    conditions = {number: F.col(flag) for number, flag in enumerate(STEP_FLAGS, 1)}
    return first_matching_label(dict(reversed(conditions.items())), 0).cast("long")


def with_sequence(sessions: DataFrame) -> DataFrame:
    """Number each user's sessions by start time and label them New or Returning.

    Uses the observed order, not the session number reported by the browser.
    """
    sequenced_df = split_window(
        sessions,
        by=["user_id"],
        order=SESSION_ORDER,
        session_seq=row_number(),
        user_total_sessions=total(F.lit(1)),
        previous_date=previous("session_date"),
        is_first_visit=is_first(),
    )
    return _with_session_gap_and_user_type(sequenced_df)


def with_single_window_sequence(sessions: DataFrame) -> DataFrame:
    """Compute ``with_sequence`` with a single window, for users whose sessions fit in one task."""
    user_window = Window.partitionBy("user_id").orderBy(*SESSION_ORDER)
    sequence_cols = {
        "session_seq": F.row_number().over(user_window),
        "user_total_sessions": F.count("*").over(full_frame(user_window)),
        "previous_date": F.lag("session_date").over(user_window),
        "is_first_visit": F.row_number().over(user_window) == 1,
    }
    return _with_session_gap_and_user_type(sessions.withColumns(sequence_cols))


def with_user_type(sessions: DataFrame) -> DataFrame:
    """Add only ``user_type`` and ``is_only_visit``, at half the cost of full sequencing."""
    measures = {"is_first_visit": is_first(), "is_only_visit": is_only_row()}
    flagged_df = split_window(
        sessions, ["user_id"], SESSION_ORDER, hash_block("session_id"), **measures
    )
    return flagged_df.withColumn("user_type", _user_type()).drop("is_first_visit")


def is_only_session(sessions: DataFrame) -> Column:
    """Check if a session is its user's only one. Requires ``with_sequence`` or ``with_user_type``."""
    has_sequence = "user_total_sessions" in sessions.columns
    return F.col("user_total_sessions") == 1 if has_sequence else F.col("is_only_visit")


def session_sequence(sessions: DataFrame) -> DataFrame:
    """Return only the ids, date and sequence columns of each session."""
    sequenced_df = with_sequence(sessions)
    return sequenced_df.select(
        "session_id", "user_id", "session_date", *SEQUENCE_COLUMNS
    )


def with_labels(facts: DataFrame) -> DataFrame:
    """Add the price band and the number and name of the furthest step."""
    return facts.withColumns(_label_columns())


def fct_funnel(facts: DataFrame) -> DataFrame:
    """Build the funnel table (steps, sequence and dimensions) from materialized ``session_facts``.

    A row count detects skewed users with too many sessions for one task. Only their sessions are
    numbered with a split window; all others need a single shuffle.
    """
    session_counts = count_rows_by_key(facts, ["user_id"]).where(
        F.col("n_rows") > BUSY_USER_SESSIONS
    )
    hot_user_ids = [
        user_id
        for user_id, _ in session_counts.orderBy(F.desc("n_rows")).take(MAX_HOT_KEYS)
    ]
    is_hot_user = F.col("user_id").isin(hot_user_ids)
    sequenced_df = with_single_window_sequence(facts.where(~is_hot_user))
    if hot_user_ids:
        sequenced_df = sequenced_df.unionByName(with_sequence(facts.where(is_hot_user)))
    return FCT_FUNNEL.select(with_labels(sequenced_df))


def with_cumulative_steps(sessions: DataFrame) -> DataFrame:
    """Backfill the flags before the furthest step reached, e.g. for a checkout from a saved cart.

    The resulting step totals are non-increasing. ``implied_steps`` counts the backfilled flags.
    """
    furthest = furthest_step()
    observed_count = sum(F.col(flag).cast("int") for flag in STEP_FLAGS)
    flags = {flag: furthest >= number for number, flag in enumerate(STEP_FLAGS, 1)}
    return sessions.withColumns(
        {"furthest_step": furthest, **flags, "implied_steps": furthest - observed_count}
    )


def cumulative_funnel(sessions: DataFrame) -> DataFrame:
    """Return only the ids and cumulative step columns of each session."""
    step_cols = ("furthest_step", *STEP_FLAGS, "implied_steps")
    return with_cumulative_steps(sessions).select("session_id", "user_id", *step_cols)


def _with_session_gap_and_user_type(sequenced_df: DataFrame) -> DataFrame:
    gap_days = days_between("previous_date", "session_date")
    columns = {"days_since_previous_session": gap_days, "user_type": _user_type()}
    return sequenced_df.withColumns(columns).drop("previous_date", "is_first_visit")


def _user_type() -> Column:
    return F.when(F.col("is_first_visit"), "New").otherwise("Returning")


@cached_expression
def _step_columns() -> dict[str, Column]:
    times = {flag: F.col(time_col) for flag, time_col in STEP_TIMES.items()}
    return {
        **{flag: times[flag].isNotNull() for flag in STEP_FLAGS},
        **{
            name: times[end] - times[start]
            for name, (start, end) in STEP_TRANSITIONS.items()
        },
    }


@cached_expression
def _label_columns() -> dict[str, Column]:
    price = F.col("avg_viewed_price")
    furthest = furthest_step()
    bands = {band: price < limit for band, limit in PRICE_BANDS.items()}
    names = [
        "0 Session only",
        *(f"{number} {step.label}" for number, step in enumerate(STEPS, 1)),
    ]
    return {
        "price_band": first_matching_label(bands, NO_PRICE_BAND),
        "session_started": F.lit(True),
        "furthest_step": furthest,
        "furthest_step_name": F.get(F.lit(names), furthest.cast("int")),
    }
