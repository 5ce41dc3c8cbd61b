"""Customer acquisition, attribution and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.reports import (
    acquisition,
    attribution,
    journeys,
    retention,
    welcome,
)
from footfall.plans.models import Models


def acquisition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volume and quality of users acquired by each channel and source."""
    models = Models.of(spark, data_dir)
    return acquisition.acquisition_quality(models.dim_users, models.funnel)


def channel_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sources by volume and value, showing where revenue share lags user share."""
    return acquisition.channel_quadrants(Models.of(spark, data_dir).dim_users)


def campaign_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user quality metrics by first-touch campaign."""
    return acquisition.campaign_quality(Models.of(spark, data_dir).dim_users)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention, purchase rate and revenue per user as cohort-by-week matrices."""
    return retention.cohort_matrix(Models.of(spark, data_dir).fct_cohort_retention)


def cohort_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention heat map in long format, one row per cell."""
    return retention.cohort_long(Models.of(spark, data_dir).fct_cohort_retention)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's retention in the first weeks after acquisition, for mature cohorts."""
    return retention.retention_curve(Models.of(spark, data_dir).fct_cohort_retention)


def lifecycle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of users and revenue across lifecycle segments."""
    return retention.lifecycle_mix(Models.of(spark, data_dir).user_histories)


def repeat_purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat purchase timing and frequency by channel."""
    return retention.repeat_purchase_metrics(Models.of(spark, data_dir).user_histories)


def repeat_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders and revenue from repeat purchases."""
    return retention.repeat_order_summary(Models.of(spark, data_dir).numbered_orders)


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from first visit to first order."""
    return retention.time_to_first_purchase(Models.of(spark, data_dir).user_histories)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-touch, assisted and last-touch orders and revenue by channel and source."""
    models = Models.of(spark, data_dir)
    return attribution.multi_touch_attribution(models.session_facts, models.orders)


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cross-session journey from first product view to purchase."""
    return journeys.purchase_journeys(Models.of(spark, data_dir).stg_events)


def welcome_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-week browsing and abandoned cart items, with the later outcome."""
    models = Models.of(spark, data_dir)
    return welcome.welcome_series(
        models.stg_events, models.session_facts, models.orders
    )
