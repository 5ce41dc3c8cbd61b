"""End-to-end jobs that read a data directory and persist their output.

Each writes to ``output_dir``, which defaults to a new directory under the shared checkpoint
directory, and returns a report on what it wrote.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import nesting, repair
from footfall.operators.models import products
from footfall.operators.reports import log
from footfall.plans import metrics, publishing, quarantine, restatement, storage
from footfall.plans.late import LateFunnel, RestatedKpis
from footfall.plans.marts import Marts
from footfall.plans.models import Models
from footfall.plans.refresh import Folders, refresh
from footfall.plans.warehouse import Warehouse
from footfall.sources import export
from footfall.sources.inputs import (
    late_events,
    raw_events,
    read_side_table,
    tracker_feed,
)
from footfall.sources.scratch import materialize, new_scratch_path
from footfall.vocabulary import Period

BACKFILL_DAYS = Period(date(2024, 10, 1), date(2024, 10, 31))

# Maps each scorecard metric to its row key column and query parameters.
SCORECARD = {
    "headline_kpis": (None, {}),
    "funnel_by": ("segment", {"dimensions": "device_category", "min_sessions": 0}),
    "acquisition_quality": ("segment", {"levels": "source_medium"}),
    "product_performance": ("product_id", {"min_views": 300}),
}

# Visitors from a given country since a given date. Sessions are aggregated per user before the
# join, so users with many sessions do not skew it.
COUNTRY_AUDIENCE_SQL = """
    WITH visitors AS (
        SELECT user_id,
               count(*) AS sessions,
               count_if(purchased) AS purchases,
               sum(CAST(session_revenue AS DECIMAL(38, 2))) AS revenue
        FROM fct_funnel
        WHERE country = ? AND session_date >= ?
        GROUP BY user_id
    )
    SELECT acquisition_channel,
           lifecycle_segment,
           sum(sessions) AS sessions,
           count(*) AS users,
           sum(purchases) AS purchases,
           CAST(sum(revenue) AS DOUBLE) AS revenue
    FROM visitors JOIN dim_users USING (user_id)
    GROUP BY acquisition_channel, lifecycle_segment
"""


def refresh_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the export, build the warehouse and export the marts; return row counts per output."""
    return refresh(
        spark, _folders(spark, output_dir), export=raw_events(spark, data_dir)
    )


def list_superseded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh twice; return the storage used by each output's current and superseded versions."""
    folders = _folders(spark, output_dir)
    for _ in range(2):
        refresh(spark, folders, export=raw_events(spark, data_dir))
    return storage.storage_use(spark, folders)


def write_event_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the export as daily shards; return the size and time range of each."""
    shards_dir = _folders(spark, output_dir).shards
    return log.shard_inventory(
        export.write_event_shards(raw_events(spark, data_dir), shards_dir)
    )


def quarantine_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the export without invalid or duplicate rows; return row counts by day and verdict."""
    shards_dir = _folders(spark, output_dir).shards
    return quarantine.quarantine_events(raw_events(spark, data_dir), shards_dir)


def repair_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    longest_pause: timedelta = repair.SESSION_TIMEOUT,
) -> DataFrame:
    """Land the export with a session ID on every event that has a user; return the assigned IDs."""
    events = raw_events(spark, data_dir)
    repairs = repair.session_repairs(events, longest_pause)
    shards_dir = _folders(spark, output_dir).shards
    export.write_event_shards(repair.repaired_export(events, repairs), shards_dir)
    return repair.repaired_events(events, repairs)


def read_event_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Period = BACKFILL_DAYS,
) -> DataFrame:
    """Land the export and list the events in a date range, reading only the matching shards."""
    shards_dir = _folders(spark, output_dir).shards
    export.write_event_shards(raw_events(spark, data_dir), shards_dir)
    return log.event_listing(export.read_event_range(spark, shards_dir, days))


def nest_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the flat tracker feed as daily shards in the export schema; return the stored rows."""
    events = nesting.nest_events(*tracker_feed(spark, data_dir))
    return export.write_event_shards(
        events, _folders(spark, output_dir).shards, regroup=True
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the eight warehouse tables; return the row and column counts of each."""
    return _build_warehouse(
        spark, data_dir, _folders(spark, output_dir)
    ).table_row_counts()


def model_invariants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and audit the warehouse; return the violations per check."""
    return _build_warehouse(spark, data_dir, _folders(spark, output_dir)).audit().checks


def query_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = "Côte d'Ombrelle",
    since: date = date(2024, 10, 1),
) -> DataFrame:
    """Build the warehouse and query one country's visitors with parameterized SQL."""
    warehouse = _build_warehouse(spark, data_dir, _folders(spark, output_dir))
    return warehouse.sql(COUNTRY_AUDIENCE_SQL, country, since)


def stored_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and query the ``SCORECARD`` metrics by name; return one row per value."""
    warehouse = _build_warehouse(spark, data_dir, _folders(spark, output_dir))
    metric_dfs = (
        metrics.cells(
            name, metrics.query_metric(warehouse, name, **parameters), key_column
        )
        for name, (key_column, parameters) in SCORECARD.items()
    )
    return reduce(DataFrame.union, metric_dfs)


def export_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and export its twelve CSV marts; return the control totals of each."""
    return _export_marts(spark, data_dir, _folders(spark, output_dir)).control_totals()


def load_report_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the marts and load them as a BI tool would; return their facts on a date spine."""
    return _export_marts(spark, data_dir, _folders(spark, output_dir)).report_model()


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension as CSV; return every product with its views and revenue."""
    catalog = read_side_table(spark, data_dir, "product_catalog")
    dimension = materialize(
        products.dim_products(Models.of(spark, data_dir).stg_events, catalog)
    )
    Marts(spark, _folders(spark, output_dir).marts).products.replace(dimension)
    return dimension


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and publish the four standard reports; return row counts per result."""
    folders = _folders(spark, output_dir)
    backlog = read_side_table(spark, data_dir, "experiment_backlog")
    warehouse = _build_warehouse(spark, data_dir, folders)
    return publishing.publish_reports(warehouse, folders.reports, backlog=backlog)


def merge_late_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the funnel table and merge in each late-arriving batch; return the changed sessions."""
    funnel = LateFunnel(
        _folders(spark, output_dir).restated, raw_events(spark, data_dir)
    )
    funnel.merge(late_events(spark, data_dir))
    return funnel.changes()


def restate_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily KPIs and restate them with late-arriving events; return changes per day."""
    kpis = RestatedKpis(
        _folders(spark, output_dir).restated, raw_events(spark, data_dir)
    )
    return kpis.restate(late_events(spark, data_dir))


def restate_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply late events to shards, tables and marts; return the rows added or removed in each.

    Runs a full refresh of the initial load first, unless one already completed in ``output_dir``.
    """
    folders = _folders(spark, output_dir)
    if not Marts(spark, folders.marts).exist():
        refresh(spark, folders, export=raw_events(spark, data_dir))
    return restatement.restate_warehouse(spark, folders, late_events(spark, data_dir))


def cart_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cart reminder list; return the outcome of every product added to a cart."""
    reports_dir = _folders(spark, output_dir).reports
    return publishing.publish_reminders(
        Models.of(spark, data_dir).stg_events, reports_dir
    )


def experiment_aa_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write user assignments for each proposed experiment; return pre-treatment metrics per arm."""
    backlog = read_side_table(spark, data_dir, "experiment_backlog")
    reports_dir = _folders(spark, output_dir).reports
    return publishing.publish_arms(
        Models.of(spark, data_dir).funnel, backlog, reports_dir
    )


def _folders(spark: SparkSession, output_dir: str | None) -> Folders:
    return Folders.under(output_dir or new_scratch_path(spark, "output"))


def _build_warehouse(spark: SparkSession, data_dir: str, folders: Folders) -> Warehouse:
    return Warehouse(spark, folders.warehouse).build(raw_events(spark, data_dir))


def _export_marts(spark: SparkSession, data_dir: str, folders: Folders) -> Marts:
    return Marts(spark, folders.marts).export(
        _build_warehouse(spark, data_dir, folders)
    )
