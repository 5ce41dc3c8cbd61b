"""Publish the four standard reports together from one persisted warehouse."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.reports import (
    acquisition,
    checkout,
    funnel,
    journeys,
    kpis,
    log,
    pages,
    products,
    quality,
    retention,
    welcome,
)
from footfall.operators.statistics import (
    contingency,
    dry_run,
    experiments,
    odds,
    order_values,
    rates,
)
from footfall.plans.warehouse import Warehouse
from footfall.session import concurrently, create_small_dataframe
from footfall.sources.replaced import SnapshotTable
from footfall.sources.scratch import materialize
from footfall.vocabulary import validate_names


@dataclass(frozen=True)
class ReportInputs:
    """Input tables for one publishing run."""

    events: DataFrame
    funnel: DataFrame
    orders: DataFrame
    products: DataFrame
    users: DataFrame
    daily: DataFrame
    cohorts: DataFrame
    backlog: DataFrame | None

    @property
    def rate_counts(self) -> DataFrame:
        return rates.rate_counts(self.funnel)

    @property
    def order_values(self) -> DataFrame:
        return order_values.order_values_by(self.funnel, self.orders)


REPORTS: dict[str, dict[str, Callable[[ReportInputs], DataFrame]]] = {
    "quality": {
        "event_coverage": lambda t: log.event_coverage(t.events),
        "event_mix": lambda t: log.event_mix(t.events),
        "quality_checks": lambda t: quality.quality_checks(
            t.events, t.funnel, t.orders
        ),
        "revenue_reconciliation": lambda t: quality.revenue_reconciliation(t.orders),
        "headline_kpis": lambda t: kpis.headline_kpis(t.funnel, t.orders),
        "promo_period_split": lambda t: kpis.promo_period_split(t.daily),
        "hourly_conversion": lambda t: kpis.hourly_conversion(t.funnel),
        "weekday_conversion": lambda t: kpis.weekday_conversion(t.funnel),
    },
    "funnel": {
        "funnel_overall": lambda t: funnel.funnel_loss_ranking(
            funnel.funnel_overall(t.funnel)
        ),
        "funnel_by": lambda t: funnel.low_shuffle_funnel_by(t.funnel),
        "top_segments": lambda t: funnel.top_segments(t.funnel),
        "browse_depth_conversion": lambda t: funnel.browse_depth_conversion(t.funnel),
        "cart_abandonment_profile": lambda t: checkout.cart_abandonment_profile(
            t.funnel
        ),
        "abandonment_matrix": lambda t: checkout.abandonment_matrix(t.funnel),
        "checkout_timing": lambda t: checkout.checkout_timing(t.funnel),
        "gap_opportunity": lambda t: checkout.gap_opportunity(t.funnel, t.orders),
        "conversion_matrix": lambda t: funnel.conversion_matrix(t.funnel),
    },
    "acquisition": {
        "acquisition_quality": lambda t: acquisition.acquisition_quality(
            t.users, t.funnel
        ),
        "channel_quadrants": lambda t: acquisition.channel_quadrants(t.users),
        "campaign_quality": lambda t: acquisition.campaign_quality(t.users),
        "cohort_matrix": lambda t: retention.cohort_matrix(t.cohorts),
        "retention_curve": lambda t: retention.retention_curve(t.cohorts),
        "lifecycle_mix": lambda t: retention.lifecycle_mix(t.users),
        "repeat_purchase_metrics": lambda t: retention.repeat_purchase_metrics(t.users),
        "repeat_order_summary": lambda t: retention.repeat_order_summary(t.orders),
        "time_to_first_purchase": lambda t: retention.time_to_first_purchase(t.users),
        "category_performance": lambda t: products.category_performance(t.products),
        "top_products": lambda t: products.top_products(t.products),
        "revenue_pareto": lambda t: products.revenue_pareto(t.products),
        "weak_products": lambda t: products.weak_products(t.products),
    },
    "statistics": {
        "purchase_odds_ratios": lambda t: odds.purchase_model(t.funnel).terms,
        "payment_odds_ratios": lambda t: odds.payment_model(t.funnel).terms,
        "bootstrap_mean_ci": lambda t: order_values.bootstrap_mean_ci(t.order_values),
        "mann_whitney": lambda t: order_values.mann_whitney(t.order_values),
        "segment_rate_intervals": lambda t: rates.segment_rate_intervals(t.rate_counts),
        "compare_segments": lambda t: rates.compare_segments(t.rate_counts),
        "funnel_stage_comparison": lambda t: rates.funnel_stage_comparison(t.funnel),
        "dropoff_distribution": lambda t: contingency.dropoff_distribution(t.funnel),
        "chi_square": lambda t: contingency.dropoff_chi_square(t.funnel),
        "daily_step_traffic": lambda t: experiments.daily_step_traffic(t.funnel),
        "sample_size_grid": lambda t: experiments.sample_size_grid(t.funnel),
        "experiment_plan": lambda t: experiments.experiment_plan(t.funnel, t.backlog),
        "detectable_lift": lambda t: experiments.detectable_lift(t.funnel),
    },
}


def publish_reports(
    warehouse: Warehouse,
    path: str,
    reports: str | Iterable[str] = tuple(REPORTS),
    backlog: DataFrame | None = None,
) -> DataFrame:
    """Overwrite each result table of the selected reports and return their row counts.

    The warehouse is not modified. The statistics report also requires the experiment ``backlog``.
    """
    spark = warehouse.spark
    selected_reports = validate_names(reports, REPORTS, "report")
    if "statistics" in selected_reports and backlog is None:
        raise ValueError("the statistics report needs the experiment backlog")
    inputs = ReportInputs(
        events=warehouse.table("stg_events"),
        funnel=warehouse.table("fct_funnel"),
        orders=warehouse.table("fct_orders"),
        products=warehouse.table("fct_product_performance"),
        users=warehouse.table("dim_users"),
        daily=warehouse.table("fct_daily_kpis"),
        cohorts=warehouse.table("fct_cohort_retention"),
        backlog=backlog,
    )

    def publish(report: str, name: str) -> tuple[str, str, int]:
        published = get_published_table(spark, path, report, name).replace(
            REPORTS[report][name](inputs)
        )
        return report, name, published.count()

    tasks = [
        partial(publish, report, name)
        for report in selected_reports
        for name in REPORTS[report]
    ]
    schema = "report string, result_name string, row_count bigint"
    return create_small_dataframe(spark, concurrently(spark, tasks), schema)


def publish_reminders(staged_events: DataFrame, path: str) -> DataFrame:
    """Overwrite the cart reminders table and return the outcome of every cart addition."""
    cart_additions = materialize(journeys.cart_recovery(staged_events))
    get_published_table(staged_events.sparkSession, path, "carts", "reminders").replace(
        cart_additions.where("remind")
    )
    return cart_additions


def publish_welcome_series(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the source table for welcome emails and return the published data."""
    inputs = map(warehouse.table, ("stg_events", "fct_sessions", "fct_orders"))
    table = get_published_table(warehouse.spark, path, "users", "welcome_series")
    return table.replace(welcome.welcome_series(*inputs))


def publish_page_flow(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the page transitions table and return the published data."""
    flows = pages.page_flow(
        warehouse.table("stg_events"), warehouse.table("fct_funnel")
    )
    return get_published_table(warehouse.spark, path, "pages", "page_flow").replace(
        flows
    )


def publish_arms(sessions: DataFrame, backlog: DataFrame, path: str) -> DataFrame:
    """Overwrite the arm assignments per user and experiment, and return the A/A test results."""
    table = get_published_table(sessions.sparkSession, path, "experiments", "arms")
    return dry_run.analyze_arms(
        table.replace(dry_run.assign_arms(sessions, backlog)), backlog
    )


def get_published_table(
    spark: SparkSession, path: str, report: str, name: str
) -> SnapshotTable:
    """Return the table in which ``publish_reports`` stores the given result."""
    return SnapshotTable(spark, f"{path}/{report}", name)
