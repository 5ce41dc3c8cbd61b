"""Run the shop's clickstream jobs. All jobs write their output under --root."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import repair
from footfall.operators.models.products import dim_products
from footfall.operators.nesting import nest_events
from footfall.operators.reports.log import shard_inventory
from footfall.plans.late import LateFunnel, RestatedKpis
from footfall.plans.marts import Marts
from footfall.plans.metrics import METRICS, query_metric
from footfall.plans.publishing import (
    REPORTS,
    publish_arms,
    publish_page_flow,
    publish_reminders,
    publish_reports,
    publish_welcome_series,
)
from footfall.plans.quarantine import quarantine_events
from footfall.plans.refresh import STAGES, Folders, refresh
from footfall.plans.restatement import restate_warehouse
from footfall.plans.storage import storage_use, superseded_paths
from footfall.plans.warehouse import Warehouse
from footfall.session import get_spark_session
from footfall.sources import export
from footfall.sources.inputs import TRACKER_TABLES, tracker_feed
from footfall.sources.tables import MissingTableError
from footfall.streaming.events import DistinctEvents, StagedEvents
from footfall.streaming.runner import read_export_stream
from footfall.streaming.trends import DailyTrends
from footfall.streaming.upserts import Orders, SessionFunnel
from footfall.vocabulary import REPORTING_PERIOD, Period

STREAMS = {
    "staged_events": StagedEvents,
    "distinct_events": DistinctEvents,
    "session_funnel": SessionFunnel,
    "orders": Orders,
    "daily_trends": DailyTrends,
}

Command = Callable[[SparkSession, Folders, Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Exit codes: 0 on success, 1 on a failed audit or missing input, 2 on bad usage."""
    args = _build_parser().parse_args(argv)
    if args.run is run_refresh:
        args.stages = STAGES if args.all else args.stages
        if not args.stages:
            args.parser.error("choose at least one stage, or --all")
        if "land" in args.stages and not args.export:
            args.parser.error("the land stage needs --export")
    if args.run is run_reports and "statistics" in args.only and not args.backlog:
        args.parser.error("the statistics report needs --backlog")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        return args.run(get_spark_session(args.master), _folders(args), args)
    except MissingTableError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def run_refresh(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Land the export, build the warehouse and export the marts."""
    events_df = (
        export.open_export(spark, args.export) if "land" in args.stages else None
    )
    _print_rows(
        refresh(
            spark, folders, args.stages, events_df, args.days and Period(*args.days)
        )
    )
    return 0


def run_nest(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Land a flat tracker feed as daily shards of nested events. Replaces refresh's land stage."""
    events_df = nest_events(*tracker_feed(spark, args.feed))
    landed_df = export.write_event_shards(events_df, folders.shards, regroup=True)
    _print_rows(shard_inventory(landed_df).orderBy("event_date"))
    return 0


def run_screen(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Land an export, filtering out invalid and duplicate rows. Replaces the land stage."""
    verdicts_df = quarantine_events(
        export.open_export(spark, args.export), folders.shards
    )
    _print_rows(verdicts_df.orderBy("event_date", "verdict"))
    return 0


def run_repair(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Land an export, filling missing session ids on events with a user. Replaces the land stage."""
    events_df = export.open_export(spark, args.export)
    repairs_df = repair.session_repairs(events_df, timedelta(minutes=args.minutes))
    export.write_event_shards(
        repair.repaired_export(events_df, repairs_df), folders.shards
    )
    _print_rows(repair.repaired_events(events_df, repairs_df).groupBy("method").count())
    return 0


def run_superseded(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """List the directories of superseded versions, which a retention job can delete."""
    _print_rows((storage_use if args.totals else superseded_paths)(spark, folders))
    return 0


def run_products(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Build the product dimension from the catalog and warehouse, and write it with the marts."""
    staged_df = Warehouse(spark, folders.warehouse).table("stg_events")
    products_df = dim_products(staged_df, spark.read.parquet(args.catalog))
    Marts(spark, folders.marts).products.replace(products_df)
    return 0


def run_audit(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Run data quality checks on the warehouse, and fail unless all of them pass."""
    audit = Warehouse(spark, folders.warehouse).audit(
        Period(*args.days), args.more_days_than
    )
    _print_rows(audit.checks)
    print("passed" if audit.passed else "failed")
    return 0 if audit.passed else 1


def run_reports(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Publish the standard reports from the warehouse."""
    backlog_df = spark.read.parquet(args.backlog) if args.backlog else None
    _print_rows(
        publish_reports(
            Warehouse(spark, folders.warehouse), folders.reports, args.only, backlog_df
        )
    )
    return 0


def run_reminders(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Publish the list of products in users' abandoned carts."""
    staged_df = Warehouse(spark, folders.warehouse).table("stg_events")
    _print_rows(
        publish_reminders(staged_df, folders.reports)
        .groupBy("outcome", "remind")
        .count()
    )
    return 0


def run_welcome(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Publish each user's first-week interests, and print baseline metrics for a welcome series."""
    users_df = publish_welcome_series(
        Warehouse(spark, folders.warehouse), folders.reports
    )
    outcome_cols = ("retained_week_1", "converted_14d", "revenue_14d")
    _print_rows(
        users_df.selectExpr(
            "count(*) AS users", *(f"avg(double({c})) AS {c}" for c in outcome_cols)
        )
    )
    return 0


def run_pages(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Publish in-session page transitions by traffic source."""
    publish_page_flow(Warehouse(spark, folders.warehouse), folders.reports)
    return 0


def run_arms(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Publish user arm assignments for the proposed experiments, and run balance checks."""
    sessions_df = Warehouse(spark, folders.warehouse).table("fct_funnel")
    checks_df = publish_arms(
        sessions_df, spark.read.parquet(args.backlog), folders.reports
    )
    _print_rows(checks_df.orderBy("experiment_id"))
    return 0


def run_sql(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Run a SQL query against the warehouse tables."""
    _write_or_print(
        Warehouse(spark, folders.warehouse).sql(args.query, *args.values), args.save
    )
    return 0


def run_metric(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Query a single metric from the warehouse."""
    defaults = METRICS[args.metric].parameters
    parameters = {}
    try:
        for name, _, raw_value in (
            setting.partition("=") for setting in args.parameters
        ):
            converters = {int: int, tuple: lambda value: value.split(",")}
            parameters[name] = converters.get(type(defaults.get(name)), str)(raw_value)
        result_df = query_metric(
            Warehouse(spark, folders.warehouse), args.metric, **parameters
        )
    except ValueError as error:
        args.parser.error(str(error))
    _write_or_print(result_df, args.save)
    return 0


def run_late(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Add late-arriving events to the shards, and update the warehouse and the marts."""
    _print_rows(
        restate_warehouse(
            spark, folders, export.read_deliveries(spark, args.deliveries)
        )
    )
    return 0


def run_preview(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Merge late-arriving events into copies of the funnel and daily KPIs, without a rebuild."""
    # Each landing version is a new initial load, so it gets its own restated tables.
    path = f"{folders.restated}/{export.get_landing_table(spark, folders.shards).version()}"
    initial_load = export.read_initial_load(spark, folders.shards)
    late_events_df = export.read_deliveries(spark, args.deliveries)

    funnel = LateFunnel(path, initial_load)
    kpis = RestatedKpis(path, initial_load)
    funnel.merge(late_events_df)
    _print_rows(funnel.changes().groupBy("change_type").count())
    _print_rows(
        kpis.restate(late_events_df)
        .where("change_type <> 'unchanged'")
        .orderBy("event_date")
    )
    return 0


def run_stream(spark: SparkSession, folders: Folders, args: Namespace) -> int:
    """Incrementally update a table by streaming export files from a directory."""
    table = STREAMS[args.table](spark, f"{folders.streams}/{args.table}")
    stream_df = read_export_stream(spark, args.arrivals, args.files_per_batch)
    table.start(stream_df, args.every).awaitTermination()
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_range_kwargs = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
    }

    def add_command(name: str, handler: Command, *folders: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, parser=subparser)
        subparser.add_argument(
            "--root", required=True, help="the folder that holds all outputs"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for folder in folders:
            subparser.add_argument(
                f"--{folder}-dir", metavar="DIR", help=f"default: ROOT/{folder}"
            )
        return subparser

    subparser = add_command("refresh", run_refresh, "shards", "warehouse", "marts")
    subparser.add_argument(
        "--export", help="a folder of events_* shards, or other Parquet input"
    )
    subparser.add_argument(
        "--days", **date_range_kwargs, help="build from these days' shards only"
    )
    subparser.add_argument("--all", action="store_true", help="run all three stages")
    for stage in STAGES:
        subparser.add_argument(
            f"--{stage}",
            action="append_const",
            dest="stages",
            const=stage,
            help="run this stage",
        )

    subparser = add_command("nest", run_nest, "shards")
    subparser.add_argument(
        "--feed", required=True, help=f"a folder with {', '.join(TRACKER_TABLES)}"
    )

    subparser = add_command("screen", run_screen, "shards")
    subparser.add_argument("--export", required=True, help="as for refresh")

    subparser = add_command("repair", run_repair, "shards")
    subparser.add_argument("--export", required=True, help="as for refresh")
    subparser.add_argument(
        "--minutes", type=float, default=30, help="the longest pause in a session"
    )

    subparser = add_command(
        "superseded", run_superseded, "shards", "warehouse", "marts", "reports"
    )
    subparser.add_argument(
        "--totals", action="store_true", help="one row per output of a refresh"
    )

    subparser = add_command("products", run_products, "warehouse", "marts")
    subparser.add_argument(
        "--catalog", required=True, help="the Parquet table of listed products"
    )

    subparser = add_command("audit", run_audit, "warehouse")
    subparser.add_argument(
        "--days",
        **date_range_kwargs,
        default=REPORTING_PERIOD,
        help="the expected span",
    )
    subparser.add_argument("--more-days-than", type=int, default=80, metavar="N")

    subparser = add_command("reports", run_reports, "warehouse", "reports")
    subparser.add_argument("--only", nargs="+", choices=REPORTS, default=list(REPORTS))
    subparser.add_argument(
        "--backlog", help="the Parquet table of proposed experiments"
    )

    add_command("reminders", run_reminders, "warehouse", "reports")
    add_command("welcome", run_welcome, "warehouse", "reports")
    add_command("pages", run_pages, "warehouse", "reports")

    subparser = add_command("arms", run_arms, "warehouse", "reports")
    subparser.add_argument(
        "--backlog", required=True, help="the Parquet table of experiments"
    )

    subparser = add_command("sql", run_sql, "warehouse")
    subparser.add_argument("query")
    subparser.add_argument(
        "values", nargs="*", help="one value for each ? in the query"
    )
    subparser.add_argument(
        "--save", metavar="DIR", help="write the whole answer to a new folder"
    )

    subparser = add_command("metric", run_metric, "warehouse")
    subparser.add_argument("metric", choices=METRICS)
    subparser.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="lists have commas"
    )
    subparser.add_argument("--save", metavar="DIR", help="as for sql")

    deliveries_help = (
        "late rows with their delivery_no. Pieces of one delivery must be cumulative, or keep equal"
        " rows together: a row that comes again under its number is taken for a redelivery"
    )
    for subparser in (
        add_command("late", run_late, "shards", "warehouse", "marts", "restated"),
        add_command("preview", run_preview, "shards", "restated"),
    ):
        subparser.add_argument("--deliveries", required=True, help=deliveries_help)

    subparser = add_command("stream", run_stream, "streams")
    subparser.add_argument("table", choices=STREAMS)
    subparser.add_argument("--arrivals", required=True, metavar="DIR")
    subparser.add_argument("--files-per-batch", type=int, metavar="N")
    subparser.add_argument(
        "--every", help="an interval such as '5 minutes'; default: drain and end"
    )
    return parser


def _folders(args: Namespace) -> Folders:
    overrides = {
        field.name: getattr(args, f"{field.name}_dir", None)
        for field in fields(Folders)
    }
    return replace(
        Folders.under(args.root),
        **{name: path for name, path in overrides.items() if path},
    )


def _write_or_print(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    display_df = df.toDF(*map(str, range(len(df.columns))))
    print("", *df.columns, "", sep="|")
    display_df = display_df.select(
        *(display_df[name].cast("string") for name in display_df.columns)
    )
    for row in display_df.toLocalIterator():
        print("", *("NULL" if value is None else value for value in row), "", sep="|")
