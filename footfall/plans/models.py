"""The warehouse tables as lazy DataFrames, for ad hoc queries directly on the raw export."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from footfall.layouts import FCT_SESSIONS
from footfall.operators.models import (
    cohorts,
    daily,
    funnel,
    orders,
    products,
    sessions,
    staging,
    users,
)
from footfall.sources.inputs import raw_events
from footfall.sources.scratch import stored


class Models:
    """The same tables as a persisted ``Warehouse``, computed on demand.

    Spark prunes every aggregate, window and join whose columns a query leaves unused, so a single
    query costs far less than a full build. For many queries, build the warehouse once instead.
    """

    def __init__(self, events: DataFrame):
        self.events = events

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create the models from the ``raw_events`` table in ``data_dir``."""
        return cls(raw_events(spark, data_dir))

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.events)

    @cached_property
    def session_facts(self) -> DataFrame:
        return sessions.session_facts(self.stg_events)

    @cached_property
    def gathered_session_facts(self) -> DataFrame:
        """``session_facts`` tuned for many entry attributes. Eagerly counts rows per session."""
        return sessions.gathered_session_facts(self.stg_events)

    @cached_property
    def funnel(self) -> DataFrame:
        """The ``fct_funnel`` columns used by reports: all except per-user session numbering."""
        return funnel.with_labels(funnel.with_user_type(self.session_facts))

    @cached_property
    def funnel_with_all_dimensions(self) -> DataFrame:
        """``funnel`` with a query plan tuned for reports that use nearly every dimension."""
        facts = sessions.build_session_state(
            self.stg_events, all_attributes=True
        ).prunable_facts()
        return funnel.with_labels(funnel.with_user_type(facts))

    @cached_property
    def orders(self) -> DataFrame:
        """The ``fct_orders`` columns used by most reports: the rollup and the first-order flag."""
        return orders.with_first_order_flag(orders.order_rollup(self.stg_events))

    @cached_property
    def numbered_orders(self) -> DataFrame:
        return orders.with_order_sequence(orders.order_rollup(self.stg_events))

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return FCT_SESSIONS.select(sessions.whole_session_facts(self.stg_events))

    @cached_property
    def fct_funnel(self) -> DataFrame:
        """This table is not lazy: sessions are materialized so they can be counted and numbered."""
        return funnel.fct_funnel(stored(sessions.whole_session_facts(self.stg_events)))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return orders.fct_orders(self.stg_events)

    @cached_property
    def product_funnel(self) -> DataFrame:
        return products.product_funnel(self.stg_events)

    @cached_property
    def fct_product_performance(self) -> DataFrame:
        return products.fct_product_performance(self.product_funnel)

    @cached_property
    def dim_users(self) -> DataFrame:
        return users.dim_users(self.gathered_session_facts, self.numbered_orders)

    @cached_property
    def user_histories(self) -> DataFrame:
        """``dim_users`` with a query plan tuned for reports using at most one entry attribute."""
        return users.dim_users(self.session_facts, self.numbered_orders)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return daily.daily_totals(self.funnel, self.orders)

    @cached_property
    def fct_daily_kpis(self) -> DataFrame:
        return daily.fct_daily_kpis(self.daily_totals)

    @cached_property
    def fct_cohort_retention(self) -> DataFrame:
        return cohorts.fct_cohort_retention(self.session_facts, self.orders)
