"""Queries for the warehouse tables and their intermediate models."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.models import cohorts, funnel, orders, sessions, users
from footfall.plans.models import Models


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the export to one row per event and item."""
    return Models.of(spark, data_dir).stg_events


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per event, dropping item rows and redelivered duplicates."""
    return sessions.dedupe_events(Models.of(spark, data_dir).stg_events)


def session_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products, mean viewed price and top category per session."""
    return sessions.session_products(Models.of(spark, data_dir).stg_events)


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate timing, entry attributes, event counts and revenue per session."""
    return sessions.session_rollup(Models.of(spark, data_dir).stg_events)


def fct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session fact table: activity, attributes, products and calendar labels."""
    return Models.of(spark, data_dir).fct_sessions


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel steps each session reached and the seconds between them."""
    return sessions.funnel_steps(Models.of(spark, data_dir).stg_events)


def session_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's position in its user's visit sequence."""
    return funnel.session_sequence(Models.of(spark, data_dir).session_facts)


def fct_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel fact table: steps, visit sequence and all dimensions per session."""
    return Models.of(spark, data_dir).fct_funnel


def cumulative_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's funnel steps, where reaching a step implies all earlier ones."""
    return funnel.cumulative_funnel(funnel_steps(spark, data_dir))


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per transaction, with its reported and item-level values."""
    return orders.order_rollup(Models.of(spark, data_dir).stg_events)


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table, with per-customer order sequence and a global value rank."""
    return Models.of(spark, data_dir).fct_orders


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view-to-cart-to-order funnel for each product."""
    return Models.of(spark, data_dir).product_funnel


def fct_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product fact table, with revenue ranks, share and cumulative share."""
    return Models.of(spark, data_dir).fct_product_performance


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-session traffic source and total activity."""
    return users.first_touch_attribution(
        Models.of(spark, data_dir).gathered_session_facts
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension: acquisition, purchase history and lifecycle segment."""
    return Models.of(spark, data_dir).dim_users


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, sessions, funnel steps, orders and revenue per day."""
    return Models.of(spark, data_dir).daily_totals


def fct_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPI table, with ratios, trailing averages and week-on-week growth."""
    return Models.of(spark, data_dir).fct_daily_kpis


def fct_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention, purchasing and revenue per acquisition week and channel."""
    return Models.of(spark, data_dir).fct_cohort_retention


def dense_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill inactive weeks in the cohort table so roll-ups do not overstate retention."""
    return cohorts.fill_inactive_weeks(Models.of(spark, data_dir).fct_cohort_retention)
