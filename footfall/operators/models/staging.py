"""Flatten the nested export. No step shuffles, so this supports both batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import cached_expression, alias_columns
from footfall.functions.dates import parse_day, utc_hour, weekday_name
from footfall.functions.events import (
    channel_group,
    event_key,
    event_param,
    session_key,
    source_medium,
    visit_id,
)
from footfall.functions.exact import to_decimal_amount
from footfall.layouts import STG_EVENTS
from footfall.vocabulary import DIRECT_SOURCE, NO_CAMPAIGN, NO_MEDIUM

# Staged columns mapped to the export or item fields they are copied from.
CONTEXT_FIELDS = {
    "event_name": "event_name",
    "user_id": "user_pseudo_id",
    "device_category": "device.category",
    "operating_system": "device.operating_system",
    "browser": "device.web_info.browser",
    "country": "geo.country",
    "region": "geo.region",
    "city": "geo.city",
    "transaction_id": "ecommerce.transaction_id",
    "purchase_revenue": "ecommerce.purchase_revenue",
    "total_item_quantity": "ecommerce.total_item_quantity",
}
ITEM_FIELDS = {
    "product_id": "item_id",
    "product_name": "item_name",
    "product_category": "item_category",
    "price": "price",
    "quantity": "quantity",
}


def stg_events(events: DataFrame) -> DataFrame:
    """Return one row per event and item, with parameter, key, channel and time columns.

    Nothing is dropped, deduplicated or cleaned. Event-level columns are computed before the
    items are exploded.
    """
    return STG_EVENTS.select(explode_items(flatten_context(events)))


def flatten_context(events: DataFrame) -> DataFrame:
    """Flatten the event-level fields of each export row, leaving ``items`` as an array."""
    return events.select(*_event_columns(), "items")


def explode_items(events: DataFrame) -> DataFrame:
    """Explode ``items`` to one row each. Events without items keep one row with null item columns.

    Exploding the structs would force the reader to fetch all their fields. Instead, one narrow
    field is exploded with positions, and the others are looked up only if a query uses them.
    """
    with_arrays = events.withColumns(
        {name: F.col(f"items.{field}") for name, field in ITEM_FIELDS.items()}
    )
    exploded = with_arrays.select(
        "*", F.posexplode_outer("quantity").alias("_line", "_entry")
    )
    return exploded.withColumns(_item_columns()).drop("items", "_line", "_entry")


def event_time() -> dict[str, Column]:
    """Return the time columns. The shard date and timestamp can disagree; neither is corrected."""
    event_date = parse_day("event_date")
    timestamp = F.timestamp_micros("event_timestamp")
    return {
        "event_date": event_date,
        "event_timestamp": timestamp,
        "event_hour": utc_hour(timestamp),
        "day_of_week": weekday_name(event_date),
    }


def event_params() -> dict[str, Column]:
    """Extract the five event parameters used by the models."""
    return {
        "ga_session_id": event_param("ga_session_id", "int_value"),
        "session_number": event_param("ga_session_number", "int_value"),
        "engagement_time_msec": event_param("engagement_time_msec", "int_value"),
        "page_location": event_param("page_location", "string_value"),
        "page_title": event_param("page_title", "string_value"),
    }


def event_keys() -> dict[str, Column]:
    """Derive the ``event_id`` and ``session_id`` of an export row."""
    user_id = F.col("user_pseudo_id")
    ga_session_id = visit_id(event_param("ga_session_id", "int_value"))
    return {
        "event_id": event_key(
            user_id, F.col("event_timestamp"), F.col("event_name"), ga_session_id
        ),
        "session_id": session_key(user_id, ga_session_id),
    }


def traffic_source_columns() -> dict[str, Column]:
    """Return the traffic source columns, with defaults so that they are never null."""
    source = F.coalesce("traffic_source.source", F.lit(DIRECT_SOURCE))
    medium = F.coalesce("traffic_source.medium", F.lit(NO_MEDIUM))
    return {
        "source": source,
        "medium": medium,
        "campaign": F.coalesce("traffic_source.name", F.lit(NO_CAMPAIGN)),
        "source_medium": source_medium(source, medium),
        "channel_group": channel_group(source, medium),
    }


@cached_expression
def _event_columns() -> list[Column]:
    return alias_columns(
        **event_keys(),
        **event_time(),
        **event_params(),
        **traffic_source_columns(),
        **CONTEXT_FIELDS,
    )


@cached_expression
def _item_columns() -> dict[str, Column]:
    fields = {name: F.get(name, "_line") for name in ITEM_FIELDS}
    item_revenue = to_decimal_amount(fields["price"]) * F.zeroifnull(fields["quantity"])
    return {**fields, "item_revenue": item_revenue.cast("double")}
