"""Gives events without a session id one from their user's nearby activity.

The models put all of a user's events that lack the id, or have the id 0, into one endless session.
Here such a loose event is ``attached`` to the session of the user's nearest event that has an id,
if that anchor is close enough. The others form sessions of their own, ``inferred`` from pauses.

Only distinct moments of the users with loose events are put in order, in blocks, so a kiosk with a
third of the log is spread over all tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.events import event_param, visit_id
from footfall.operators.joins import lookup_join, filter_by_keys
from footfall.operators.models.staging import event_keys
from footfall.operators.windows import (
    reverse_running_min,
    previous,
    running_min,
    split_window,
    with_range_blocks,
)
from footfall.sources.scratch import stored, temporary_tables

SESSION_TIMEOUT = timedelta(minutes=30)

_SESSION_PARAMETER = "ga_session_id"
_USER, _TIME = _MOMENT = ("user_pseudo_id", "event_timestamp")


def session_repairs(
    events: DataFrame, longest_pause: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Materialize the ``method`` and ``ga_session_id`` per user and timestamp with orphan events.

    An anchor may be up to ``longest_pause`` before or after the event. Ties are broken by earlier
    timestamp, then smaller id. Attached events never become anchors. An inferred session ends at a
    gap longer than ``longest_pause``, and its id is its first event's timestamp in microseconds.
    """
    max_gap_micros = longest_pause // timedelta(microseconds=1)
    timestamp = F.col(_TIME)
    with temporary_tables(events.sparkSession) as store_temp:
        affected_users = store_temp(
            events.where(_is_orphan_event()).select(_USER).distinct()
        )
        session_ids = events.select(
            *_MOMENT, F.nullifzero(_original_session_id()).alias("anchor")
        )
        aggregates = alias_columns(
            n_rows=F.count_if(F.isnull("anchor")), anchor=F.min("anchor")
        )
        timeline = (
            filter_by_keys(session_ids, affected_users)
            .groupBy(*_MOMENT)
            .agg(*aggregates)
        )
        orphans = store_temp(
            _with_nearest_anchor(
                with_range_blocks(timeline, _MOMENT, "block"), max_gap_micros
            )
        )

        unanchored = _apply_user_time_window(
            orphans.where(F.isnull("anchor")), before=previous(timestamp)
        )
        is_session_start = F.isnull("before") | (
            timestamp - F.col("before") > max_gap_micros
        )
        sessionized = _apply_user_time_window(
            unanchored, negated_start=running_min(F.when(is_session_start, -timestamp))
        )
        repairs_by_method = {
            "attached": orphans.where(F.isnotnull("anchor")),
            "inferred": sessionized.withColumn("anchor", -F.col("negated_start")),
        }
        attached, inferred = (
            df.select(
                *_MOMENT,
                "n_rows",
                *alias_columns(method=F.lit(method), ga_session_id="anchor"),
            )
            for method, df in repairs_by_method.items()
        )
        return stored(attached.union(inferred))


def repaired_events(events: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return one row per orphan event, with its original ``event_id`` and new session id."""
    orphans = events.where(_is_orphan_event()).select(
        *_MOMENT, event_keys()["event_id"].alias("event_id")
    )
    return lookup_join(orphans.distinct(), repairs, *_MOMENT).select(
        *alias_columns(
            event_id="event_id",
            user_id=_USER,
            event_timestamp=F.timestamp_micros(_TIME),
        ),
        *("method", "ga_session_id"),
    )


def repaired_export(events: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return all ``events`` with orphans' session ids backfilled. Only orphan rows are shuffled."""
    repaired = lookup_join(events.where(_is_orphan_event()), repairs, *_MOMENT)
    repaired = repaired.withColumn(
        "event_params", _event_params_with_session_id(F.col("ga_session_id"))
    )
    rebalanced = repaired.select(events.columns).hint("rebalance", "event_date")
    return events.where(~_is_orphan_event()).union(rebalanced)


def _original_session_id() -> Column:
    return visit_id(event_param(_SESSION_PARAMETER, "int_value"))


def _is_orphan_event() -> Column:
    return F.isnotnull(_USER) & (_original_session_id() == 0)


def _apply_user_time_window(timeline: DataFrame, **measures) -> DataFrame:
    return split_window(timeline, [_USER], [_TIME], F.col("block"), **measures)


def _with_nearest_anchor(timeline: DataFrame, max_gap_micros: int) -> DataFrame:
    """Keep rows with orphan events and set ``anchor`` to the nearest within ``max_gap_micros``."""
    timestamp = F.col(_TIME)

    def build_anchor_struct(sort_key: Column) -> Column:
        return F.when(F.isnotnull("anchor"), F.struct(sort_key.alias("at"), "anchor"))

    with_neighbors = _apply_user_time_window(
        timeline,
        behind=running_min(build_anchor_struct(-timestamp)),
        ahead=reverse_running_min(build_anchor_struct(timestamp), _TIME),
    )
    gap_before = timestamp + F.col("behind.at")
    gap_after = F.col("ahead.at") - timestamp
    nearest = F.coalesce(
        F.when(
            gap_before <= F.least(gap_after, F.lit(max_gap_micros)),
            F.col("behind.anchor"),
        ),
        F.when(gap_after <= max_gap_micros, F.col("ahead.anchor")),
    )
    return with_neighbors.where("n_rows > 0").select(
        *_MOMENT, "block", "n_rows", nearest.alias("anchor")
    )


def _event_params_with_session_id(session_id: Column) -> Column:
    """Upsert the session id into the ``event_params`` entry that staging reads."""

    def build_param(existing: Column | None = None) -> Column:
        def get_existing_value(field: str, data_type: str) -> Column:
            return (
                F.lit(None).cast(data_type)
                if existing is None
                else existing["value"][field]
            )

        value_fields = alias_columns(
            string_value=get_existing_value("string_value", "string"),
            int_value=session_id,
            double_value=get_existing_value("double_value", "double"),
        )
        return F.struct(
            *alias_columns(key=F.lit(_SESSION_PARAMETER), value=F.struct(*value_fields))
        )

    param_index = F.array_position("event_params.key", _SESSION_PARAMETER) - 1
    updated = F.transform(
        "event_params",
        lambda p, i: F.when(i == param_index, build_param(p)).otherwise(p),
    )
    appended = F.coalesce(
        F.array_append("event_params", build_param()), F.array(build_param())
    )
    return F.when(param_index >= 0, updated).otherwise(appended)
