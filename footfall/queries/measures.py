"""Measures for the interactive report, by saved filter and over time."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.reports import measures, reach, trends
from footfall.plans.models import Models
from footfall.queries.funnel import funnel_daily_segments
from footfall.sources.inputs import read_side_table
from footfall.sources.replaced import SnapshotTable
from footfall.sources.scratch import new_scratch_path


def funnel_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel measures and the gap to site-wide conversion, by channel."""
    filters = read_side_table(spark, data_dir, "report_filters")
    return measures.funnel_measures(funnel_daily_segments(spark, data_dir), filters)


def funnel_step_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's seven-step funnel by device."""
    filters = read_side_table(spark, data_dir, "report_filters")
    return measures.funnel_step_measures(
        funnel_daily_segments(spark, data_dir), filters
    )


def order_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, customer and repeat-purchase measures by month."""
    models = Models.of(spark, data_dir)
    filters = read_side_table(spark, data_dir, "report_filters")
    return measures.order_measures(models.funnel, models.orders, filters)


def cohort_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort matrix measures for each filter's channels."""
    filters = read_side_table(spark, data_dir, "report_filters")
    return measures.cohort_measures(
        Models.of(spark, data_dir).fct_cohort_retention, filters
    )


def product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by revenue within each filter's categories."""
    filters = read_side_table(spark, data_dir, "report_filters")
    return measures.product_measures(Models.of(spark, data_dir).product_funnel, filters)


def calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-day moving averages and week-on-week revenue growth, overall and per channel."""
    models = Models.of(spark, data_dir)
    return trends.calendar_trends(models.session_facts, models.orders)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per week using only the stored daily sketches."""
    table = SnapshotTable(spark, new_scratch_path(spark, "reach"), "user_sketches")
    sketches = table.replace(reach.user_sketches(Models.of(spark, data_dir).funnel))
    return reach.approx_active_users(
        sketches, read_side_table(spark, data_dir, "report_filters")
    )
