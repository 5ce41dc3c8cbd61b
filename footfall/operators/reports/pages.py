"""Page flow reports: landing pages, page-to-page transitions and exit pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns, stack_records
from footfall.functions.exact import ratio
from footfall.operators.groups import SkewAwareGroups
from footfall.operators.joins import SaltedJoin
from footfall.operators.windows import (
    row_number,
    previous,
    split_window,
    total,
    with_group_totals,
)
from footfall.sources.scratch import stored
from footfall.vocabulary import STEPS

TRANSITION_KEY = ("from_page", "to_page")


def page_flow(staged: DataFrame, funnel: DataFrame) -> DataFrame:
    """Aggregate page transitions by traffic source, with bounced and purchasing session counts.

    Landings have a null ``from_page`` and exits have a null ``to_page``. ``move_share`` is a
    transition's share of all transitions from the same page for that traffic source.
    """
    transitions = stored(session_page_transitions(staged))
    sessions = funnel.select("session_id", "source_medium", "furthest_step")
    metrics = {
        "moves": F.sum("moves"),
        "sessions": F.count("*"),
        "bounced_sessions": F.count_if(F.col("furthest_step") == 0),
        "purchase_sessions": F.count_if(F.col("furthest_step") == len(STEPS)),
    }
    flows = (
        SaltedJoin.sized_by(transitions, "session_id")(transitions, sessions)
        .groupBy("source_medium", *TRANSITION_KEY)
        .agg(*alias_columns(**metrics))
    )
    return with_group_totals(
        flows, ["source_medium", "from_page"], "to_page", leaving="moves"
    ).select(
        "source_medium",
        *TRANSITION_KEY,
        *metrics,
        ratio("moves", "leaving").alias("move_share")
    )


def session_page_transitions(staged: DataFrame) -> DataFrame:
    """Count page-to-page transitions per session, including the landing and exit.

    A page is a URL without its query string and fragment. Every event with a page is included, and
    timestamp ties are broken by URL. Consecutive events on the same page are not a transition.
    """
    page_url = F.substring_index(F.substring_index("page_location", "?", 1), "#", 1)
    page_events = staged.select(
        "session_id", "event_timestamp", page_url.alias("page")
    ).dropna()
    return SkewAwareGroups(staged.select("session_id").dropna(), "session_id").each(
        lambda gather: _count_transitions(_single_window_paths(gather(page_events))),
        if_busy=lambda gather: _count_transitions(
            _split_window_paths(gather(page_events))
        ),
    )


def _count_transitions(paths: DataFrame) -> DataFrame:
    inbound_transition = {
        "from_page": "before",
        "to_page": "page",
        "made": F.expr("NOT before <=> page"),
    }
    exit_transition = {"from_page": "page", "to_page": F.lit(None), "made": "is_last"}
    return (
        paths.select("session_id", stack_records([inbound_transition, exit_transition]))
        .where("made")
        .groupBy("session_id", *TRANSITION_KEY)
        .agg(F.count("*").alias("moves"))
    )


def _single_window_paths(page_events: DataFrame) -> DataFrame:
    window = Window.partitionBy("session_id").orderBy("event_timestamp", "page")
    return page_events.withColumns(
        {
            "before": F.lag("page").over(window),
            "is_last": F.lead("page").over(window).isNull(),
        }
    )


def _split_window_paths(page_events: DataFrame) -> DataFrame:
    paths = split_window(
        page_events.distinct(),
        by=["session_id"],
        order=["event_timestamp", "page"],
        before=previous("page"),
        stop=row_number(),
        stops=total(F.lit(1)),
    )
    return paths.withColumn("is_last", F.expr("stop = stops")).drop("stop", "stops")
