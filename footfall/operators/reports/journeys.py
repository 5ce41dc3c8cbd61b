"""Cross-session reports: purchase journeys and cart recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import first_matching_label, alias_columns
from footfall.functions.events import is_event
from footfall.operators.joins import SaltedJoin
from footfall.operators.models.sessions import EVENT_KEY, filter_session_rows
from footfall.operators.windows import is_first, running_min, split_window
from footfall.sources.scratch import stored

# Maps each journey step's timestamp column to its event name, in step order.
JOURNEY_STEPS = {
    "viewed_at": "view_item",
    "added_at": "add_to_cart",
    "checkout_at": "begin_checkout",
    "purchased_at": "purchase",
}


def purchase_journeys(staged: DataFrame) -> DataFrame:
    """Find when each user with a product view first reached each journey step, in sequence.

    Steps may span different sessions and products. ``journey_sec`` and ``journey_sessions`` cover
    the first view through the last step reached. Each step scans four narrow columns, which are
    materialized up front so that ``staged`` is read only once.
    """
    events = stored(filter_session_rows(staged).select(EVENT_KEY))
    salted_join = SaltedJoin.sized_by(events, "user_id")
    event_time = F.col("event_timestamp")
    is_view = is_event(JOURNEY_STEPS["viewed_at"])
    journeys = (
        events.where(is_view)
        .groupBy("user_id")
        .agg(F.min(event_time).alias("viewed_at"))
    )
    for step_col, event_name in list(JOURNEY_STEPS.items())[1:]:
        # Include view events so that the join retains users who never reach this step.
        candidates = events.where(is_view | is_event(event_name)).drop("ga_session_id")
        is_next_step = is_event(event_name) & (
            event_time >= F.col(journeys.columns[-1])
        )
        step_time = F.min(F.when(is_next_step, event_time)).alias(step_col)
        journeys = (
            salted_join(candidates, journeys).groupBy(journeys.columns).agg(step_time)
        )
    end_time = F.greatest(*JOURNEY_STEPS)
    journey_events = salted_join(events, journeys).where(
        event_time.between(F.col("viewed_at"), end_time)
    )
    return journey_events.groupBy(journeys.columns).agg(
        *alias_columns(
            steps_completed=sum(
                F.isnotnull(step_col).cast("long") for step_col in JOURNEY_STEPS
            ),
            journey_sec=F.unix_seconds(end_time) - F.unix_seconds("viewed_at"),
            journey_sessions=F.count_distinct("ga_session_id"),
        )
    )


def cart_recovery(staged: DataFrame) -> DataFrame:
    """Classify the outcome of each product added to the cart in each session.

    The user's next purchase or removal of the product, in any session, is the closing event. It
    sets the outcome to ``bought`` (same session), ``recovered`` (another session) or ``removed``.
    With no closing event, the outcome is ``left``. ``remind`` flags the latest cart addition per
    user and product if it is still open.
    """
    item_key = ["user_id", "product_id"]
    event_time = F.col("event_timestamp")
    item_events = staged.dropna(subset=item_key)
    cart_additions = (
        item_events.where(is_event("add_to_cart"))
        .groupBy(*item_key, "session_id")
        .agg(
            F.max(
                F.struct(*alias_columns(at=event_time, cart_value="item_revenue"))
            ).alias("last")
        )
        .select(*item_key, "session_id", "last.*")
    )
    closing_events = (
        item_events.where(is_event("purchase") | is_event("remove_from_cart"))
        .groupBy(*item_key, event_time.alias("at"))
        .agg(F.bool_or(is_event("purchase")).alias("sold"))
        .select(*item_key, "at", F.struct("at", "sold").alias("closing"))
    )
    # In descending time order, the running minimum is each cart addition's next closing event.
    timeline = split_window(
        cart_additions.unionByName(closing_events, allowMissingColumns=True),
        by=item_key,
        order=[F.desc("at"), F.asc_nulls_first("session_id")],
        closed=running_min("closing"),
        remind=is_first(),
    )
    cart_items = timeline.where(F.isnull("closing")).withColumn(
        "closed_at", F.col("closed.at")
    )
    join_key = ["session_id", "product_id", "closed_at"]
    purchases = item_events.where(is_event("purchase")).withColumn(
        "closed_at", event_time
    )
    outcomes = {
        "bought": F.isnotnull("count"),
        "recovered": F.col("closed.sold"),
        "removed": F.isnotnull("closed"),
    }
    return cart_items.join(
        purchases.groupBy(join_key).count(), join_key, "left"
    ).select(
        "session_id",
        "product_id",
        "user_id",
        *alias_columns(
            added_at="at",
            cart_value="cart_value",
            outcome=first_matching_label(outcomes, "left"),
        ),
        "closed_at",
        "remind",
    )
