"""Significance tests for differences between segments, and experiment sizing."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.statistics import (
    contingency,
    experiments,
    odds,
    order_values,
    rates,
)
from footfall.plans.models import Models
from footfall.sources.inputs import read_side_table

# Example scenarios for sizing the backlog: override the baseline rate, daily traffic, or both.
SCENARIOS = (
    experiments.Scenario("rate", rate=0.3661),
    experiments.Scenario("traffic", daily_units=1585),
    experiments.Scenario("both", rate=0.7937, daily_units=27),
)


def segment_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% Wilson confidence intervals for each segment's funnel rates."""
    return rates.segment_rate_intervals(
        rates.rate_counts(Models.of(spark, data_dir).funnel)
    )


def two_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mobile and desktop shipping-to-payment rates within each channel."""
    return rates.two_proportion_test(Models.of(spark, data_dir).funnel)


def compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's rates against a baseline, with Holm's correction."""
    return rates.compare_segments(rates.rate_counts(Models.of(spark, data_dir).funnel))


def funnel_stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each channel underperforms in the upper funnel, the lower funnel, or both."""
    return rates.funnel_stage_comparison(Models.of(spark, data_dir).funnel)


def dropoff_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts and percentages by drop-off step for each device."""
    return contingency.dropoff_distribution(Models.of(spark, data_dir).funnel)


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether drop-off is independent of each main dimension, and report the effect size."""
    return contingency.dropoff_chi_square(Models.of(spark, data_dir).funnel)


def bootstrap_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the mean order value per device."""
    models = Models.of(spark, data_dir)
    order_values_df = order_values.order_values_by(models.funnel, models.orders)
    return order_values.bootstrap_mean_ci(order_values_df)


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare desktop and mobile order values with a Mann-Whitney U test."""
    models = Models.of(spark, data_dir)
    order_values_df = order_values.order_values_by(models.funnel, models.orders)
    return order_values.mann_whitney(order_values_df)


def session_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build regression outcomes and covariates for sessions with a product view."""
    return odds.session_model_frame(Models.of(spark, data_dir).funnel)


def purchase_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase odds ratios for each factor, and log whether the fit converged."""
    return odds.purchase_model(Models.of(spark, data_dir).funnel).terms


def payment_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment odds ratios for each factor, and log whether the fit converged."""
    return odds.payment_model(Models.of(spark, data_dir).funnel).terms


def daily_step_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily traffic at the funnel steps where experiments would run."""
    return experiments.daily_step_traffic(Models.of(spark, data_dir).funnel)


def sample_size_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sessions per arm needed to detect a range of lifts over the observed rates."""
    return experiments.sample_size_grid(Models.of(spark, data_dir).funnel)


def experiment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sessions per arm and duration in days for each proposed experiment."""
    backlog = read_side_table(spark, data_dir, "experiment_backlog")
    return experiments.experiment_plan(Models.of(spark, data_dir).funnel, backlog)


def experiment_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each proposed experiment under an assumed rate, assumed traffic, and both."""
    backlog = read_side_table(spark, data_dir, "experiment_backlog")
    return experiments.experiment_what_if(
        Models.of(spark, data_dir).funnel, backlog, SCENARIOS
    )


def detectable_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum detectable relative lift in each key rate for a two-week test."""
    return experiments.detectable_lift(Models.of(spark, data_dir).funnel)


def experiment_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required test duration in days as a function of the target lift."""
    return experiments.experiment_duration_curve(Models.of(spark, data_dir).funnel)


def gap_to_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each significant segment shortfall with the experiment needed to close it."""
    return experiments.gap_to_experiment(Models.of(spark, data_dir).funnel)
