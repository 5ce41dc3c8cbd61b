"""Session models: aggregate staged events to one row per session.

Sessions are keyed by user and the export's session id, never by an inactivity gap. Events are
first aggregated into the three ``SessionState`` tables, each at its own grain. All three use
map-side partial aggregation and collect no arrays, so even a session with a third of the log
causes no task skew. The results are co-partitioned and left-joined, so Spark can prune a table,
including its scan, when a query uses none of its columns. ``whole_session_facts`` trades this
pruning for a cheaper plan when every column is needed.

Jobs over the full log use ``SessionPieces`` and ``SkewAwareGroups`` instead. An extra count detects
skewed sessions, so that all others can skip the map-side aggregation and repeated shuffles.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import (
    ColumnOrName,
    cached_expression,
    alias_columns,
    sort_key_struct,
    stack_records,
)
from footfall.functions.dates import day_part, is_weekend, utc_hour, weekday_name
from footfall.functions.events import (
    channel_group,
    event_key,
    is_event,
    session_key,
    source_medium,
    visit_id,
)
from footfall.functions.exact import (
    to_decimal_amount,
    amount_sum,
    rounded_ratio,
    round_to_cents,
)
from footfall.operators.groups import GatherFn, SkewAwareGroups
from footfall.operators.joins import filter_by_keys
from footfall.operators.models.funnel import (
    step_times,
    with_single_window_sequence,
    with_sequence,
    with_steps,
)
from footfall.vocabulary import COMMON_EVENTS, STEP_TRANSITIONS, STEP_FLAGS

# Composite keys are narrower than the derived ids. A numeric column leads because it sorts fastest.
SESSION_KEY = ["ga_session_id", "user_id"]
EVENT_KEY = ["event_timestamp", *SESSION_KEY, "event_name"]
SESSION_PRODUCT_KEY = [*SESSION_KEY, "product", "category"]

ENTRY_ATTRIBUTES = (
    "device_category",
    "operating_system",
    "browser",
    "country",
    "region",
    "source",
    "medium",
    "campaign",
    "channel_group",
    "source_medium",
)

EVENT_COUNTS = {
    "pageviews": "page_view",
    "view_item_events": "view_item",
    "add_to_cart_events": "add_to_cart",
    "remove_from_cart_events": "remove_from_cart",
    "transactions": "purchase",
}

# Lets tables partitioned by user be joined on the full session key without another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class MergeableAggregate(NamedTuple):
    """An aggregate that can also merge its own partial results, such as min, max or sum."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName


class SessionState(NamedTuple):
    """The intermediate aggregates needed to compute session facts from an event log."""

    outline: DataFrame
    """One row per session: times, entry attributes and viewed prices. Holds all wide columns."""
    events: DataFrame
    """One narrow row per deduplicated event."""
    merchandise: DataFrame
    """One row per session and product (null category) and per session and category (null product)."""

    def facts(self) -> DataFrame:
        """Return one row per session with the ``fct_sessions`` columns and funnel steps."""
        return _join_rollups(
            self.outline,
            _aggregate_activity(self.events),
            _aggregate_products(self.merchandise),
        )

    def prunable_facts(self) -> DataFrame:
        """Return ``facts`` with purchase revenue aggregated separately, so event counts can be pruned."""
        purchases = _aggregate_activity(self.events.where(is_event("purchase")))
        return _join_rollups(
            self.outline,
            _aggregate_activity(self.events).drop("session_revenue"),
            purchases.select(*SESSION_KEY, "session_revenue"),
            _aggregate_products(self.merchandise),
        )


class SessionPieces(NamedTuple):
    """Partial results that merge into a ``SessionState``. They can be unioned across batches."""

    variants: DataFrame
    """One row per session and combination of entry attributes, with times and viewed prices."""
    events: DataFrame
    """One narrow row per staged row."""
    items: DataFrame
    """One narrow row per item, with its product and category."""

    def of_sessions(self, keys: DataFrame) -> "SessionPieces":
        """Filter to the sessions in ``keys``, a materialized table of distinct ``SESSION_KEY``."""
        return SessionPieces(*(filter_by_keys(df, keys) for df in self))

    def merged(self, gather: GatherFn | None = None) -> SessionState:
        """Merge the partial results into a ``SessionState``."""
        variants, events, items = map(gather, self) if gather else self
        null_string = F.lit(None).cast("string")
        grouping_records = [
            {"product": "product_id", "category": null_string},
            {"product": null_string, "category": "product_category"},
        ]
        return SessionState(
            _summarize_sessions(variants),
            _merge(events, EVENT_KEY, _event_aggregates()),
            _merge(
                items.select("*", stack_records(grouping_records)),
                SESSION_PRODUCT_KEY,
                _product_aggregates(),
            ),
        )

    def numbered_facts(self, users: SkewAwareGroups) -> DataFrame:
        """Return session facts with each session's sequence number per user.

        With ``COPARTITIONED_JOIN_CONF``, non-skewed users' rows are not shuffled again once
        partitioned by user.
        """
        return users.each(
            lambda gather: with_single_window_sequence(self.merged(gather).facts()),
            if_busy=lambda gather: with_sequence(self.merged(gather).facts()),
        )


def build_sequenced_session_facts(
    staged: DataFrame, users: SkewAwareGroups, skewed_staged: DataFrame
) -> DataFrame:
    """Compute ``SessionPieces.numbered_facts`` for one batch, shuffling non-skewed users once.

    Partials are built after repartitioning, so keys and timestamps are shuffled once for all three.
    Skewed users' rows are read once per partial from ``skewed_staged``, which can be any subset of
    ``staged`` that contains all of those rows.
    """
    # Columns shared by a session's rows come first, so shuffle compression encodes them as one run.
    session_cols = (*SESSION_KEY, "session_number", "event_date", *_base_attributes())
    item_cols = ("product_id", "product_category", "price")
    event_cols = (
        "purchase_revenue",
        *item_cols,
        "event_name",
        "engagement_time_msec",
        "event_timestamp",
    )
    rows, skewed_rows = (
        filter_session_rows(df).select(*session_cols, *event_cols)
        for df in (staged, skewed_staged)
    )
    # A generator blocks column pruning and filter pushdown, so all partials reuse the same exchange.
    row_generator = stack_records(
        [{name: name for name in rows.drop("user_id").columns}]
    )

    def build_facts(events: DataFrame) -> DataFrame:
        return build_session_partials(events).merged().facts()

    return users.each(
        lambda gather: with_single_window_sequence(
            build_facts(gather(rows).select("user_id", row_generator))
        ),
        if_busy=lambda gather: with_sequence(build_facts(gather(skewed_rows))),
    )


def build_session_partials(staged: DataFrame) -> SessionPieces:
    """Build the partial session results for one batch of staged events."""
    rows = filter_session_rows(staged)
    item_cols = (*SESSION_KEY, "product_id", "product_category")
    return SessionPieces(
        _preaggregate_by_attributes(rows),
        rows.select(*EVENT_KEY, *_aggregate_input_columns(_event_aggregates())),
        _filter_item_rows(rows).select(
            *item_cols, *_aggregate_input_columns(_product_aggregates())
        ),
    )


def build_session_state(
    staged: DataFrame, all_attributes: bool = False
) -> SessionState:
    """Aggregate staged events into a ``SessionState``.

    Set ``all_attributes`` if most ``ENTRY_ATTRIBUTES`` are used; none of them is then pruned.
    """
    rows = filter_session_rows(staged)
    if all_attributes:
        summary = _summarize_sessions(_preaggregate_by_attributes(rows))
    else:
        summary = rows.groupBy(SESSION_KEY).agg(
            *_aggregate_columns(_summary_aggregates)
        )
    items = _filter_item_rows(rows).withColumns(
        {"product": F.col("product_id"), "category": F.col("product_category")}
    )
    grouping_sets = [[*SESSION_KEY, "product"], [*SESSION_KEY, "category"]]
    return SessionState(
        summary,
        rows.groupBy(EVENT_KEY).agg(*_aggregate_columns(_event_aggregates)),
        items.groupingSets(grouping_sets, *SESSION_PRODUCT_KEY).agg(
            *_aggregate_columns(_product_aggregates)
        ),
    )


def session_facts(staged: DataFrame) -> DataFrame:
    """Compute the ``fct_sessions`` columns and funnel steps from each session's own events."""
    return build_session_state(staged).prunable_facts()


def whole_session_facts(staged: DataFrame) -> DataFrame:
    """Compute ``session_facts`` with the plan that is cheapest when every column is needed."""
    return build_session_state(staged, all_attributes=True).facts()


def gathered_session_facts(staged: DataFrame) -> DataFrame:
    """Compute ``session_facts`` without sorting events, for plans that use many entry attributes."""
    partials = build_session_partials(staged)
    return SkewAwareGroups(partials.events, *SESSION_KEY).each(
        lambda gather: partials.merged(gather).facts()
    )


def session_rollup(staged: DataFrame) -> DataFrame:
    """Return each session's timing, entry attributes, event counts and revenue."""
    timing_cols = (
        "session_date",
        "session_start",
        "session_end",
        "session_duration_sec",
    )
    activity_cols = ("events", *EVENT_COUNTS, "session_revenue", "engagement_time_sec")
    return session_facts(staged).select(
        "session_id",
        "user_id",
        *timing_cols,
        "session_number",
        *ENTRY_ATTRIBUTES,
        *activity_cols,
    )


def session_products(staged: DataFrame) -> DataFrame:
    """Return each session's product counts, average viewed price and most viewed category."""
    product_cols = (
        "products_viewed",
        "products_added",
        "avg_viewed_price",
        "categories_seen",
    )
    return session_facts(staged).select("session_id", *product_cols, "primary_category")


def funnel_steps(staged: DataFrame) -> DataFrame:
    """Return the steps each session reached and the seconds between their first occurrences."""
    return session_facts(staged).select(
        "session_id", "user_id", *STEP_FLAGS, *STEP_TRANSITIONS
    )


def session_progress(staged: DataFrame) -> DataFrame:
    """Return each session's time range and first time at each step, for batch or streaming input."""
    sessions = (
        filter_session_rows(staged)
        .groupBy(SESSION_KEY)
        .agg(*_aggregate_columns(_progress_aggregates))
    )
    return sessions.select(session_id(), "user_id", *_progress_aggregates())


def merge_progress(partials: DataFrame) -> DataFrame:
    """Merge a union of partial ``session_progress`` results into one row per session."""
    return _merge(partials, ["session_id", "user_id"], _progress_aggregates())


def dedupe_events(staged: DataFrame) -> DataFrame:
    """Deduplicate to one row per event, collapsing item rows and repeated deliveries.

    Conflicts resolve to the maximum for engagement and revenue, and the minimum for other columns.
    """
    min_cols = ("event_date", "session_number", *ENTRY_ATTRIBUTES)
    aggregates = {
        **{name: F.min(name) for name in min_cols},
        "engagement_time_msec": F.max("engagement_time_msec"),
        "purchase_revenue": F.max("purchase_revenue"),
        "transaction_id": F.min("transaction_id"),
    }
    rows = filter_session_rows(staged)
    events = SkewAwareGroups(rows, *SESSION_KEY).each(
        lambda gather: gather(rows).groupBy(EVENT_KEY).agg(*alias_columns(**aggregates))
    )
    return events.select(*event_identity_columns(), *aggregates)


def filter_session_rows(staged: DataFrame) -> DataFrame:
    """Drop rows without a user and fill missing session ids, so ``SESSION_KEY`` is never null."""
    with_user = staged.where(F.isnotnull("user_id"))
    return with_user.withColumn("ga_session_id", visit_id(F.col("ga_session_id")))


def session_id() -> Column:
    """Derive the ``session_id`` column from ``SESSION_KEY``."""
    return session_key(F.col("user_id"), F.col("ga_session_id")).alias("session_id")


def event_identity_columns() -> list[Column]:
    """Derive the event id, session id, user, event name and timestamp from ``EVENT_KEY``."""
    timestamp, ga_session_id, user_id, event_name = map(F.col, EVENT_KEY)
    event_id = event_key(
        user_id, F.unix_micros(timestamp), event_name, ga_session_id
    ).alias("event_id")
    return [event_id, session_id(), user_id, event_name, timestamp]


def _progress_aggregates() -> dict[str, MergeableAggregate]:
    return {
        "session_date": MergeableAggregate(F.min, "event_date"),
        "session_start": MergeableAggregate(F.min, "event_timestamp"),
        "session_end": MergeableAggregate(F.max, "event_timestamp"),
        **{
            name: MergeableAggregate(F.min, step_time)
            for name, step_time in step_times().items()
        },
    }


def _metric_aggregates() -> dict[str, MergeableAggregate]:
    viewed_price = F.when(
        is_event("view_item") & F.isnotnull("product_id"), F.col("price")
    )
    return {
        **_progress_aggregates(),
        "viewed_price_sum": MergeableAggregate(F.sum, to_decimal_amount(viewed_price)),
        "viewed_prices": MergeableAggregate(
            F.sum, viewed_price.isNotNull().cast("int")
        ),
    }


def _summary_aggregates() -> dict[str, MergeableAggregate]:
    order_cols = ("event_timestamp", "event_id")
    return _metric_aggregates() | {
        name: MergeableAggregate(F.min, sort_key_struct(name, *order_cols))
        for name in ENTRY_ATTRIBUTES
    }


def _filter_item_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.isnotnull("product_id") | is_event("view_item"))


def _derived_attributes() -> dict[str, Column]:
    traffic_cols = F.col("source"), F.col("medium")
    return {
        "channel_group": channel_group(*traffic_cols),
        "source_medium": source_medium(*traffic_cols),
    }


def _base_attributes() -> list[str]:
    derived = _derived_attributes()
    return [name for name in ENTRY_ATTRIBUTES if name not in derived]


def _preaggregate_by_attributes(rows: DataFrame) -> DataFrame:
    """Hash-aggregate rows by session and attribute combination to reduce them before any sort.

    Hash aggregation requires fixed-width buffer values, which rules out event ids. Within a
    session, however, the id is determined by the event name and timestamp. So this tracks the
    earliest timestamp of each common name, groups other names separately, and leaves full ids to
    be compared only at a variant's earliest timestamp. ``openers`` is a bitmask of the common
    names that occur at that timestamp.
    """
    micros = F.unix_micros("event_timestamp")
    is_common = F.col("event_name").isin(*COMMON_EVENTS)
    first_times = (F.min(F.when(is_event(name), micros)) for name in COMMON_EVENTS)
    first_event_mask = sum(
        F.when(ts == F.min(micros), 1 << i).otherwise(0)
        for i, ts in enumerate(first_times)
    )
    return (
        rows.withColumn("rare_name", F.when(~is_common, F.col("event_name")))
        .groupBy(*SESSION_KEY, *_base_attributes(), "rare_name")
        .agg(*_aggregate_columns(_metric_aggregates), first_event_mask.alias("openers"))
    )


def _summarize_sessions(variants: DataFrame) -> DataFrame:
    ga_session_id, user_id = map(F.col, SESSION_KEY)
    first_event_names = F.filter(
        F.lit(list(COMMON_EVENTS)), lambda _, i: F.getbit("openers", i) == 1
    )
    event_ids = F.transform(
        F.array_compact(F.array_append(first_event_names, F.col("rare_name"))),
        lambda name: event_key(user_id, F.col("arrived"), name, ga_session_id),
    )
    with_sort_keys = (
        variants.withColumn("arrived", F.unix_micros("session_start"))
        .withColumns({**_derived_attributes(), "first_id": F.array_min(event_ids)})
        .withColumns(
            {
                name: sort_key_struct(name, "arrived", "first_id")
                for name in ENTRY_ATTRIBUTES
            }
        )
    )
    return _merge(with_sort_keys, SESSION_KEY, _summary_aggregates())


def _event_aggregates() -> dict[str, MergeableAggregate]:
    return {
        "number": MergeableAggregate(F.min, "session_number"),
        "engagement": MergeableAggregate(F.max, "engagement_time_msec"),
        "revenue": MergeableAggregate(F.max, "purchase_revenue"),
    }


def _product_aggregates() -> dict[str, MergeableAggregate]:
    return {
        "views": MergeableAggregate(F.sum, is_event("view_item").cast("int")),
        "added": MergeableAggregate(F.max, is_event("add_to_cart")),
        "identified": MergeableAggregate(F.max, F.isnotnull("product_id")),
    }


@cached_expression
def _aggregate_columns(
    folds: Callable[[], Mapping[str, MergeableAggregate]],
) -> list[Column]:
    return [agg.combine(agg.value).alias(name) for name, agg in folds().items()]


def _aggregate_input_columns(folds: Mapping[str, MergeableAggregate]) -> list[Column]:
    return alias_columns(**{name: agg.value for name, agg in folds.items()})


def _merge(
    rows: DataFrame, key: Sequence[str], folds: Mapping[str, MergeableAggregate]
) -> DataFrame:
    return rows.groupBy(*key).agg(
        *(agg.combine(name).alias(name) for name, agg in folds.items())
    )


def _join_rollups(summary: DataFrame, *rollups: DataFrame) -> DataFrame:
    for rollup in rollups:
        summary = summary.join(rollup.hint("merge"), SESSION_KEY, "left")
    return (
        with_steps(summary)
        .withColumns(_derived_columns())
        .drop("viewed_price_sum", "viewed_prices")
    )


def _aggregate_activity(events: DataFrame) -> DataFrame:
    return events.groupBy(SESSION_KEY).agg(
        *alias_columns(
            session_number=F.max("number"),
            events=F.count("*"),
            **{
                name: F.count_if(is_event(event))
                for name, event in EVENT_COUNTS.items()
            },
            engagement_time_sec=F.zeroifnull(F.sum("engagement")) / 1000,
            session_revenue=round_to_cents(
                amount_sum(F.when(is_event("purchase"), F.col("revenue")))
            ),
        )
    )


def _aggregate_products(product_activity: DataFrame) -> DataFrame:
    is_viewed_category = F.isnotnull("category") & (F.col("views") > 0)
    most_viewed = F.min(
        F.when(is_viewed_category, F.struct(-F.col("views"), "category"))
    )
    return product_activity.groupBy(SESSION_KEY).agg(
        *alias_columns(
            products_viewed=F.count("product"),
            products_added=F.count_if(F.isnotnull("product") & F.col("added")),
            categories_seen=F.count_if(F.isnotnull("category") & F.col("identified")),
            primary_category=most_viewed.getField("category"),
        )
    )


@cached_expression
def _derived_columns() -> dict[str, Column]:
    hour = utc_hour("session_start")
    count_cols = (*EVENT_COUNTS, "products_viewed", "products_added", "categories_seen")
    return {
        **{name: F.col(name).getField(name) for name in ENTRY_ATTRIBUTES},
        **{name: F.zeroifnull(name) for name in (*count_cols, "session_revenue")},
        "session_id": session_id(),
        "session_duration_sec": F.unix_seconds("session_end")
        - F.unix_seconds("session_start"),
        "is_first_session": F.col("session_number") == 1,
        "avg_viewed_price": rounded_ratio("viewed_price_sum", "viewed_prices", 2),
        "day_of_week": weekday_name("session_date"),
        "is_weekend": is_weekend("session_date"),
        "session_hour": hour,
        "day_part": day_part(hour),
    }
