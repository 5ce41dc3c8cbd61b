"""Builds, reads and audits the eight warehouse tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall import layouts
from footfall.functions.events import is_event
from footfall.operators.groups import SkewAwareGroups
from footfall.operators.models.cohorts import fct_cohort_retention
from footfall.operators.models.daily import daily_totals, fct_daily_kpis
from footfall.operators.models.funnel import with_labels
from footfall.operators.models.orders import fct_orders
from footfall.operators.models.products import fct_product_performance, product_funnel
from footfall.operators.models.sessions import (
    COPARTITIONED_JOIN_CONF,
    filter_session_rows,
    build_sequenced_session_facts,
)
from footfall.operators.models.staging import stg_events
from footfall.operators.models.users import dim_users
from footfall.operators.reports.quality import model_invariants
from footfall.session import concurrently, held, create_small_dataframe
from footfall.sources.files import glob_exists, glob, create_marker_file, name_of
from footfall.sources.replaced import DailyTable, SnapshotTable, publishing
from footfall.sources.scratch import DayGroupedTable, materialize, temporary_folder
from footfall.sources.tables import AGGREGATE_PUSHDOWN_SETTINGS, MissingTableError
from footfall.vocabulary import REPORTING_PERIOD, Period, validate_names

# In build order: each table comes after its dependencies.
TABLES = {
    "stg_events": layouts.STG_EVENTS,
    "fct_sessions": layouts.FCT_SESSIONS,
    "fct_funnel": layouts.FCT_FUNNEL,
    "fct_orders": layouts.FCT_ORDERS,
    "fct_product_performance": layouts.FCT_PRODUCT_PERFORMANCE,
    "dim_users": layouts.DIM_USERS,
    "fct_daily_kpis": layouts.FCT_DAILY_KPIS,
    "fct_cohort_retention": layouts.FCT_COHORT_RETENTION,
}

# Tables that grow with traffic are partitioned by date to allow partition pruning.
DATE_PARTITION_COLUMNS = {
    "stg_events": "event_date",
    "fct_sessions": "session_date",
    "fct_funnel": "session_date",
}

_LOAD_MARKER_PREFIX = "_holds-"

# Sorting by these columns clusters similar sessions, which improves compression.
_CLUSTERING_COLUMNS = (
    "source_medium",
    "campaign",
    "device_category",
    "country",
    "session_start",
)

# Wide staging columns that neither the session nor the order model uses.
_UNUSED_STRING_COLUMNS = (
    "event_id",
    "page_location",
    "page_title",
    "city",
    "product_name",
)


@dataclass(frozen=True)
class AuditResult:
    """One row per audit check, and whether all checks passed."""

    checks: DataFrame
    passed: bool


class Warehouse:
    """The eight warehouse tables under one directory, readable by any process given the path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def build(self, events: DataFrame) -> "Warehouse":
        """Rebuild all tables from the nested ``events``, which are scanned once.

        All eight tables are staged before any is published, so readers see the previous version
        throughout the build and a failed build leaves it intact.
        """
        with publishing(self.spark) as publication:

            def stage_table(name: str, df: DataFrame) -> DataFrame:
                return self.storage(name).stage(TABLES[name].select(df), publication)

            _derive_tables(events, stage_table)
        return self

    def table(self, name: str) -> DataFrame:
        """Read a full table. Raises ``MissingTableError`` if the warehouse has not been built."""
        storage = self.storage(name)
        if not storage.exists():
            raise MissingTableError(
                f"{self.path} has no {name}: build the warehouse first"
            )
        return storage.read().select(TABLES[name].names)

    def storage(self, name: str) -> SnapshotTable:
        validate_names(name, TABLES, "table")
        if name in DATE_PARTITION_COLUMNS:
            return DailyTable(
                self.spark,
                self.path,
                name,
                TABLES[name].ddl,
                DATE_PARTITION_COLUMNS[name],
            )
        return SnapshotTable(self.spark, self.path, name, TABLES[name].ddl)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a full table and return the stored data."""
        return self.storage(name).replace(_rebalance_for_write(name, df))

    def loads(self) -> set[str]:
        """Return the load IDs recorded by ``note_loads`` since the last build began."""
        marker_paths = glob(
            self.spark, f"{self.storage('stg_events').location}/{_LOAD_MARKER_PREFIX}*"
        )
        return {
            name_of(path).removeprefix(_LOAD_MARKER_PREFIX) for path in marker_paths
        }

    def note_loads(self, load_ids: Iterable[str]) -> None:
        """Record that these shard loads have been applied to all eight tables.

        The marker files are stored with ``stg_events``, which a build publishes first, so they are
        cleared before any table from a new build becomes visible.
        """
        for load_id in load_ids:
            create_marker_file(
                self.spark,
                f"{self.storage('stg_events').location}/{_LOAD_MARKER_PREFIX}{load_id}",
            )

    def register_views(self, names: Iterable[str] = TABLES) -> None:
        """Register each stored table as a temporary view of the same name."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    def sql(self, query: str, *params: object) -> DataFrame:
        """Run a query against the tables, binding ``params`` to its ``?`` placeholders as literals.

        The query is wrapped in a subquery, so statements that would modify a table fail to parse.
        """
        self.register_views()
        return self.spark.sql(
            f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)", args=list(params)
        )

    def table_row_counts(self) -> DataFrame:
        """Return the row and column counts of each table, read from its Parquet footers."""

        def get_table_stats(build_order: int, name: str) -> tuple:
            table_dir = self.storage(name).folder()
            # An empty date-partitioned table has no files to infer the schema from.
            has_files = glob_exists(self.spark, f"{table_dir}/[!_.]*")
            df = self.spark.read.parquet(table_dir) if has_files else self.table(name)
            return name, build_order, df.count(), len(df.columns)

        tasks = [partial(get_table_stats, *entry) for entry in enumerate(TABLES, 1)]
        schema = "table_name string, build_order bigint, row_count bigint, column_count bigint"
        with held(self.spark, AGGREGATE_PUSHDOWN_SETTINGS):
            table_stats = concurrently(self.spark, tasks)
        return create_small_dataframe(self.spark, table_stats, schema)

    def audit(
        self, period: Period = REPORTING_PERIOD, min_days_exclusive: int = 80
    ) -> AuditResult:
        """Run structural and plausibility checks on the stored tables."""
        names = ("fct_funnel", "fct_orders", "fct_daily_kpis", "fct_cohort_retention")
        checks = materialize(
            model_invariants(*map(self.table, names), period, min_days_exclusive)
        )
        return AuditResult(checks, passed=checks.where("NOT passed").isEmpty())


def _rebalance_for_write(name: str, df: DataFrame) -> DataFrame:
    df = TABLES[name].select(df)
    # Events are already clustered by date, but a shuffle spreads session dates across partitions.
    return (
        df.hint("rebalance", "session_date")
        if DATE_PARTITION_COLUMNS.get(name) == "session_date"
        else df
    )


def _extract_purchase_and_hot_user_rows(
    staged_events: DataFrame, user_groups: SkewAwareGroups
) -> DataFrame:
    """Return at least all purchases and all events of hot users, extracted in a single scan.

    Four query plans read these rows, and each would otherwise scan the full event log. The
    checkpoint preserves the scan's partitioning, so tasks get no more data than in a direct scan.
    """
    if user_groups.is_busy is None:
        return staged_events
    return materialize(
        staged_events.where(user_groups.is_busy | is_event("purchase")).drop(
            *_UNUSED_STRING_COLUMNS
        )
    )


def _derive_tables(
    events: DataFrame, write: Callable[[str, DataFrame], DataFrame]
) -> None:
    """Call ``write`` for each table in dependency order, using its result for downstream tables."""
    run_concurrently = partial(concurrently, events.sparkSession)
    staged_events = write("stg_events", stg_events(events))

    def write_product_performance() -> None:
        write(
            "fct_product_performance",
            fct_product_performance(product_funnel(staged_events)),
        )

    def write_funnel_and_daily_kpis(facts: DataFrame, orders: DataFrame) -> None:
        funnel = write("fct_funnel", with_labels(facts))
        write("fct_daily_kpis", fct_daily_kpis(daily_totals(funnel, orders)))

    def write_users(
        facts: DataFrame, orders: DataFrame, user_groups: SkewAwareGroups
    ) -> None:
        write(
            "dim_users",
            user_groups.each(
                lambda partition_rows: dim_users(
                    partition_rows(facts), partition_rows(orders)
                )
            ),
        )

    def write_cohort_retention(
        facts: DataFrame, orders: DataFrame, user_groups: SkewAwareGroups
    ) -> None:
        write("fct_cohort_retention", fct_cohort_retention(facts, orders, user_groups))

    def build_session_facts(
        temp_dir: str, user_groups: SkewAwareGroups, hot_user_rows: DataFrame
    ) -> DayGroupedTable:
        facts = build_sequenced_session_facts(staged_events, user_groups, hot_user_rows)
        return DayGroupedTable(facts, temp_dir, "session_date", *_CLUSTERING_COLUMNS)

    def write_session_and_order_tables() -> None:
        user_groups = SkewAwareGroups(filter_session_rows(staged_events), "user_id")
        purchase_and_hot_user_rows = _extract_purchase_and_hot_user_rows(
            staged_events, user_groups
        )
        with temporary_folder(events.sparkSession) as temp_dir:
            facts, orders = run_concurrently(
                [
                    partial(
                        build_session_facts,
                        temp_dir,
                        user_groups,
                        purchase_and_hot_user_rows,
                    ),
                    lambda: write("fct_orders", fct_orders(purchase_and_hot_user_rows)),
                ]
            )
            facts_by_day = facts.by_days()
            run_concurrently(
                [
                    partial(write_funnel_and_daily_kpis, facts_by_day, orders),
                    partial(write, "fct_sessions", facts_by_day),
                    partial(write_users, facts.read(), orders, user_groups),
                    partial(write_cohort_retention, facts.read(), orders, user_groups),
                ]
            )

    with held(events.sparkSession, COPARTITIONED_JOIN_CONF):
        run_concurrently([write_session_and_order_tables, write_product_performance])
