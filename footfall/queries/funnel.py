"""Funnel conversion and drop-off queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.models.funnel import with_cumulative_steps
from footfall.operators.reports import checkout, funnel, pages
from footfall.plans.models import Models
from footfall.sources.inputs import read_side_table


def funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, conversion and drop-off per step, with a ranking by sessions lost."""
    return funnel.funnel_loss_ranking(
        funnel.funnel_overall(Models.of(spark, data_dir).funnel)
    )


def cumulative_funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at or past each step, so counts never increase even if steps are skipped."""
    return funnel.funnel_overall(
        with_cumulative_steps(Models.of(spark, data_dir).funnel)
    )


def funnel_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return step counts, rates and revenue per segment for all sixteen dimensions."""
    return funnel.funnel_by(Models.of(spark, data_dir).funnel_with_all_dimensions)


def filtered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight-step funnel for each saved filter."""
    filters = read_side_table(spark, data_dir, "report_filters")
    return funnel.filtered_funnel(Models.of(spark, data_dir).funnel, filters)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each dimension, for populating report filters."""
    return funnel.dimension_values(
        Models.of(spark, data_dir).funnel_with_all_dimensions
    )


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key rates for the top countries and non-placeholder categories and price bands."""
    return funnel.top_segments(Models.of(spark, data_dir).funnel)


def funnel_daily_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive funnel mart by day, device, channel, country and user type."""
    return funnel.funnel_daily_segments(Models.of(spark, data_dir).funnel)


def browse_depth_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart and purchase rates by the number of products viewed in a session."""
    return funnel.browse_depth_conversion(Models.of(spark, data_dir).funnel)


def conversion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates by channel and device."""
    return funnel.conversion_matrix(Models.of(spark, data_dir).funnel)


def cart_abandonment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sessions that abandon their cart with those that proceed to checkout."""
    return checkout.cart_abandonment_profile(Models.of(spark, data_dir).funnel)


def abandonment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart abandonment by channel for new and returning sessions."""
    return checkout.abandonment_matrix(Models.of(spark, data_dir).funnel)


def checkout_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median seconds between checkout steps, by device."""
    return checkout.checkout_timing(Models.of(spark, data_dir).funnel)


def approx_checkout_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of seconds between funnel steps, by device."""
    return checkout.approx_checkout_timing(Models.of(spark, data_dir).funnel)


def gap_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's order and revenue uplift at desktop's shipping-to-payment rate."""
    models = Models.of(spark, data_dir)
    return checkout.gap_opportunity(models.funnel, models.orders)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing pages, page transitions and exit pages by traffic source."""
    models = Models.of(spark, data_dir)
    return pages.page_flow(models.stg_events, models.funnel)
