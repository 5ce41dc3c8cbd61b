"""Event-level expressions for parameters, keys and marketing channels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import first_matching_label
from footfall.vocabulary import CHANNEL_MEDIA, DIRECT_SOURCE


def event_param(key: str, field: str) -> Column:
    """Return ``field`` from the first ``event_params`` entry matching ``key``, or null if missing.

    An index lookup, unlike filtering with a lambda, supports codegen and lets the Parquet reader
    prune unused nested value fields.
    """
    index = F.array_position("event_params.key", key).cast("int") - 1
    return F.get(f"event_params.value.{field}", index)


def visit_id(ga_session_id: Column) -> Column:
    """Return the user-scoped session id, defaulting to 0 for all events without one."""
    return F.coalesce(ga_session_id, F.lit(0))


def session_key(user_id: Column, ga_session_id: Column) -> Column:
    """Build the session key ``<user_id>.<ga_session_id>``; null if ``user_id`` is null."""
    return F.concat(user_id, F.lit("."), ga_session_id.cast("string"))


def event_key(
    user_id: Column, timestamp_micros: Column, name: Column, ga_session_id: Column
) -> Column:
    """Build an event key that is stable across redeliveries; null if ``user_id`` is null."""
    key_suffix = F.concat_ws(
        "|", timestamp_micros.cast("string"), name, ga_session_id.cast("string")
    )
    return F.md5(F.concat(user_id, F.lit("|"), key_suffix))


def is_event(name: str) -> Column:
    return F.col("event_name") == name


def source_medium(source: Column, medium: Column) -> Column:
    return F.concat(source, F.lit(" / "), medium)


def channel_group(source: Column, medium: Column) -> Column:
    """Derive the marketing channel by exact match. Medium takes precedence over source."""
    medium_cases = {
        channel: medium.isin(*media) for channel, media in CHANNEL_MEDIA.items()
    }
    return first_matching_label(
        {**medium_cases, "Direct": source == DIRECT_SOURCE}, "Other"
    )
