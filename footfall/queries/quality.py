"""Data quality and headline KPI queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.reports import kpis, log, quality
from footfall.plans.models import Models
from footfall.sources.inputs import raw_events


def channel_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketing channel and volume for each source, medium and campaign."""
    return log.channel_grouping(raw_events(spark, data_dir))


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's date range and its day, event, user and session counts."""
    return log.event_coverage(Models.of(spark, data_dir).stg_events)


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each event type and the share of sessions that contain it."""
    return log.event_mix(Models.of(spark, data_dir).stg_events)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each of six data quality checks; zero means the check passed."""
    models = Models.of(spark, data_dir)
    return quality.quality_checks(models.stg_events, models.funnel, models.orders)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported order revenue against the sum of line items."""
    return quality.revenue_reconciliation(Models.of(spark, data_dir).orders)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's twenty headline KPIs."""
    models = Models.of(spark, data_dir)
    return kpis.headline_kpis(models.funnel, models.orders)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPIs sorted by date."""
    return kpis.daily_kpis(Models.of(spark, data_dir).fct_daily_kpis)


def promo_period_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily KPIs inside and outside the promotion period."""
    return kpis.promo_period_split(Models.of(spark, data_dir).fct_daily_kpis)


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and conversion by session start hour."""
    return kpis.hourly_conversion(Models.of(spark, data_dir).funnel)


def weekday_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, conversion and revenue per session by weekday."""
    return kpis.weekday_conversion(Models.of(spark, data_dir).funnel)
