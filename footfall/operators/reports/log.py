"""Event log profiling reports: shards, traffic sources, date coverage and event mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, alias_columns
from footfall.functions.events import is_event, visit_id
from footfall.functions.exact import amount_sum, amount_sum_or_zero, rounded_ratio
from footfall.operators.groups import GatherFn, SkewAwareGroups
from footfall.operators.models.sessions import EVENT_KEY, SESSION_KEY
from footfall.operators.models.staging import traffic_source_columns
from footfall.operators.windows import with_group_totals


def shard_inventory(events: DataFrame) -> DataFrame:
    """Report the size and time range of each daily shard of the nested export, to validate ingestion."""
    return events.groupBy("event_date").agg(
        *alias_columns(
            event_rows=F.count("*"),
            item_lines=F.sum(_array_size_or_zero("items")),
            param_entries=F.sum(_array_size_or_zero("event_params")),
            first_timestamp=F.min("event_timestamp"),
            last_timestamp=F.max("event_timestamp"),
        )
    )


def field_coverage(events: DataFrame) -> DataFrame:
    """Measure completeness of optional export fields by day and event, to detect schema drift."""
    return events.groupBy("event_date", "event_name").agg(
        *alias_columns(
            event_rows=F.count("*"),
            rows_with_first_touch=F.count("user_first_touch_timestamp"),
            rows_with_country=F.count("geo.country"),
            item_lines=F.sum(_array_size_or_zero("items")),
            double_params=F.sum(
                _array_size_or_zero(F.array_compact("event_params.value.double_value"))
            ),
            purchase_revenue=amount_sum("ecommerce.purchase_revenue").cast("double"),
        )
    )


def event_listing(events: DataFrame) -> DataFrame:
    """Flatten each export row to its identifying fields for inspection."""
    return events.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        *alias_columns(
            device_category="device.category",
            transaction_id="ecommerce.transaction_id",
            item_lines=_array_size_or_zero("items"),
        ),
    )


def channel_grouping(events: DataFrame) -> DataFrame:
    """Return the channel and row count for each source, medium and campaign in the export."""
    source_counts = events.groupBy("traffic_source").count()
    return source_counts.groupBy(*alias_columns(**traffic_source_columns())).agg(
        F.sum("count").alias("event_rows")
    )


def event_coverage(staged: DataFrame) -> DataFrame:
    """Return the log's date range and exact distinct counts of days, events, users and sessions."""
    event_keys = _with_event_key_columns(staged.where(F.isnotnull("user_id"))).select(
        EVENT_KEY
    )

    # Aggregating in stages shuffles each event once; multiple distinct counts would duplicate it.
    def aggregate_by_user(gather: GatherFn) -> DataFrame:
        sessions = gather(event_keys).distinct().groupBy(SESSION_KEY).count()
        return sessions.groupBy("user_id").agg(
            *alias_columns(events=F.sum("count"), sessions=F.count("*"))
        )

    per_user = SkewAwareGroups(event_keys, "user_id").each(aggregate_by_user)
    return per_user.unionByName(
        staged.select("event_date").distinct(), allowMissingColumns=True
    ).agg(
        *alias_columns(
            first_day=F.min("event_date"),
            last_day=F.max("event_date"),
            days=F.count("event_date"),
            events=F.zeroifnull(F.sum("events")),
            users=F.count("user_id"),
            sessions=F.zeroifnull(F.sum("sessions")),
        )
    )


def event_mix(staged: DataFrame) -> DataFrame:
    """Count events by name and compute the share of sessions that contain each."""
    event_keys = _with_event_key_columns(staged).select(EVENT_KEY)
    has_user = F.isnotnull("user_id")
    # Each window partition has one row per event name, regardless of traffic volume.
    # Flag the first row so that each session is counted once.
    is_first_row = (
        F.row_number().over(Window.partitionBy(SESSION_KEY).orderBy("event_name")) == 1
    )

    def count_session_events(gather: GatherFn) -> DataFrame:
        event_counts = (
            gather(event_keys).distinct().groupBy(*SESSION_KEY, "event_name").count()
        )
        return event_counts.withColumn("leads", is_first_row)

    event_counts = SkewAwareGroups(event_keys, *SESSION_KEY).each(count_session_events)
    per_event_name = event_counts.groupBy("event_name").agg(
        *alias_columns(
            events=F.zeroifnull(F.sum(F.when(has_user, F.col("count")))),
            sessions=F.count_if(has_user),
            sessions_led=F.count_if(has_user & F.col("leads")),
        )
    )
    return (
        with_group_totals(per_event_name, [], "event_name", all_sessions="sessions_led")
        .where(F.isnotnull("event_name"))
        .withColumn("session_coverage", rounded_ratio("sessions", "all_sessions", 4))
        .drop("sessions_led", "all_sessions")
    )


def staging_volume(staged: DataFrame) -> DataFrame:
    """Aggregate rows, events, sessions and item revenue by day and channel for load monitoring."""
    return staged.groupBy("event_date", "channel_group").agg(
        *alias_columns(
            staged_rows=F.count("*"),
            product_rows=F.count("product_id"),
            events=F.count_distinct("event_id"),
            sessions=F.count_distinct("session_id"),
            purchase_item_revenue=amount_sum_or_zero(
                F.when(is_event("purchase"), F.col("item_revenue"))
            ),
        )
    )


def _with_event_key_columns(staged: DataFrame) -> DataFrame:
    """Fill in missing ``ga_session_id`` values so that ``user_id`` is the only nullable key column."""
    return staged.withColumn("ga_session_id", visit_id(F.col("ga_session_id")))


def _array_size_or_zero(array_col: ColumnOrName) -> Column:
    return F.zeroifnull(F.array_size(array_col)).cast("long")
