"""Query plans avoid unnecessary shuffles and never sort or hash-aggregate a full event split."""

import re
import shutil
from collections import Counter
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import functions as F

from footfall.operators import groups
from footfall.operators.reports.funnel import funnel_by, low_shuffle_funnel_by
from footfall.plans.publishing import REPORTS, publish_reports, get_published_table
from footfall.plans.quarantine import quarantine_events
from footfall.plans.refresh import Folders, refresh
from footfall.plans.warehouse import TABLES, Warehouse
from footfall.queries import jobs
from footfall.session import held
from footfall.sources import export, scratch
from footfall.sources.inputs import raw_events
from footfall.sources.tables import UNSORTED_WRITE_SETTINGS
from footfall.vocabulary import DIMENSIONS
from tests import made_up
from tests.made_up import event
from tests.support import QUERIES, Expected, assert_same_rows

SORT_BY_DAY_PATTERN = r"WriteFiles\n\W*(\d+\) )?Sort \[event_date"
FULL_PATH_SETTINGS = {"spark.sql.maxMetadataStringLength": "1000"}
COUNT_PUSHDOWN_MARKER = "PushedAggregation: [COUNT(*)]"


@contextmanager
def recorded_plans(spark, as_run: bool = False):
    """Yield a list that is filled on exit with the physical plans of all queries run in the block.

    With ``as_run``, record the final adaptive (AQE) plans, which show reused exchanges.
    """

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    plans = []
    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    explain_settings = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with held(spark, explain_settings):
        yield plans
    for execution in iter_executions():
        if execution.executionId() <= last_execution_id:
            break
        plans.append(
            execution.physicalPlanDescription().split("== Initial Plan ==")[
                0 if as_run else -1
            ]
        )


def find_write_plans(plans: list[str], table: str) -> str:
    write_plans = [
        plan for plan in plans if re.search(rf"RelationCommand \S*/{table}", plan)
    ]
    assert write_plans
    return "\n".join(write_plans)


def extract_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange \w+partitioning\((.*), \d+\), [A-Z]", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def get_executed_plan(spark, query_name: str, data_dir: str) -> str:
    return (
        QUERIES[query_name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def assert_correct_with_skewed_groups(
    spark, query_name: str, data_dir: str, monkeypatch
) -> None:
    monkeypatch.setattr(groups, "BUSY_ROWS", 8)
    assert_same_rows(
        QUERIES[query_name](spark, data_dir), Expected(data_dir)[query_name]
    )


@pytest.fixture(scope="module")
def build_plans(spark, messy_shop, tmp_path_factory) -> list[str]:
    with recorded_plans(spark) as plans:
        Warehouse(spark, str(tmp_path_factory.mktemp("built"))).build(
            raw_events(spark, messy_shop)
        )
    return plans


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    key = "spark.footfall.held"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(held(spark, {key: "on"}))
        second.enter_context(held(spark, {key: "on"}))
        first.close()
        assert spark.conf.get(key) == "on"
    assert spark.conf.get(key, None) is None


def test_date_range_shards_are_written_without_sort(spark, messy_shop, tmp_path):
    with recorded_plans(spark) as plans:
        jobs.read_event_range(spark, messy_shop, str(tmp_path))
    assert "Sort" not in find_write_plans(plans, "raw_events")


def test_skew_aware_repartition_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(groups, "BUSY_ROWS", 100)
    df = spark.range(0, 9000, 1, 30).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 3) AS user"
    )
    repartitioned_df = groups.SkewAwareGroups(df, "user").each(
        lambda repartition: repartition(df)
    )
    partition_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 9000
        and max(size for _, size in partition_sizes) <= 200
    )


def test_build_shuffles_events_only_by_user(build_plans):
    keys = extract_shuffle_keys(find_write_plans(build_plans, "tables-"))
    assert [key for key in keys if "rare_name" not in key] == ["user_id"] * 3


def test_funnel_table_write_adds_no_shuffle(build_plans):
    assert extract_shuffle_keys(find_write_plans(build_plans, "fct_funnel")) == []


def test_refresh_builds_both_session_tables_in_one_shuffle(spark, messy_shop, tmp_path):
    with recorded_plans(spark, as_run=True) as plans:
        jobs.refresh_all(spark, messy_shop, str(tmp_path))
    tables = ("tables-", "fct_sessions/", "fct_funnel/")
    write_plans = "\n".join(find_write_plans(plans, table) for table in tables)
    assert extract_shuffle_keys(re.sub("ReusedExchange.*", "", write_plans)) == [
        "user_id"
    ]


def test_table_row_counts_use_aggregate_pushdown(spark, warehouse):
    with recorded_plans(spark) as plans, held(spark, FULL_PATH_SETTINGS):
        row_counts = (
            warehouse.table_row_counts().select("table_name", "row_count").collect()
        )
    assert dict(row_counts) == {name: warehouse.table(name).count() for name in TABLES}
    assert sum(COUNT_PUSHDOWN_MARKER in plan for plan in plans) == len(TABLES)


@pytest.mark.parametrize("rows", ["true", "false"])
def test_landed_row_count_uses_aggregate_pushdown(spark, messy_shop, tmp_path, rows):
    source_df = raw_events(spark, messy_shop).where(rows)
    null_date_df = source_df.withColumn("event_date", F.lit(None).cast("string"))
    events = source_df.union(source_df).union(null_date_df)
    with recorded_plans(spark) as plans, held(spark, FULL_PATH_SETTINGS):
        (summary,) = refresh(
            spark, Folders.under(str(tmp_path)), "land", events
        ).collect()
    assert summary.row_count == events.count()
    assert any(COUNT_PUSHDOWN_MARKER in plan for plan in plans)
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


@pytest.mark.parametrize(("task_bytes", "tasks_per_day"), [(1 << 30, 2), (1, 6)])
def test_day_grouped_table_colocates_days_within_task_size_limit(
    spark, tmp_path, monkeypatch, task_bytes, tasks_per_day
):
    monkeypatch.setattr(scratch, "DAY_GROUP_BYTES_PER_TASK", task_bytes)
    day_expr = "date_from_unix_date(nullif(int(id % 40) - 20, 0)) AS day"
    df = spark.range(0, 4800, 1, 6).selectExpr("id", day_expr)
    table = scratch.DayGroupedTable(df, str(tmp_path / "days"), "day")
    assert_same_rows(table.read(), df)
    assert_same_rows(table.by_days(), df)
    partition_days = set(
        table.by_days().selectExpr("spark_partition_id()", "day").collect()
    )
    assert set(
        Counter(partition_id for partition_id, _ in partition_days).values()
    ) == {40 / scratch.NUM_DAY_GROUPS}
    assert set(Counter(day for _, day in partition_days).values()) == {tasks_per_day}


def test_empty_day_grouped_table_preserves_columns(spark, tmp_path):
    df = spark.range(0).selectExpr("id", "DATE '2024-09-01' AS day")
    table = scratch.DayGroupedTable(df, str(tmp_path / "days"), "day")
    for empty_df in (table.read(), table.by_days()):
        assert (empty_df.columns, empty_df.count()) == (["id", "day"], 0)


@pytest.mark.parametrize("table", ["dim_users", "fct_cohort_retention"])
def test_build_aggregates_sessions_per_user_only_after_shuffle(build_plans, table):
    plan = find_write_plans(build_plans, table)
    assert [key for key in extract_shuffle_keys(plan) if "user_id" in key] == [
        "user_id"
    ] * 2
    scan_stages = [
        stage.partition("FileScan")[0]
        for stage in plan.split("Exchange")
        if "FileScan" in stage
    ]
    assert scan_stages and not [
        stage for stage in scan_stages if re.search("Sort|Aggregate", stage)
    ]


@pytest.mark.parametrize(
    ("busy_rows", "min_sessions"), [(groups.BUSY_ROWS, 0), (8, 0), (8, 20)]
)
def test_low_shuffle_funnel_matches_funnel_by(
    warehouse, monkeypatch, busy_rows, min_sessions
):
    monkeypatch.setattr(groups, "BUSY_ROWS", busy_rows)
    funnel = warehouse.table("fct_funnel")
    actual_df = low_shuffle_funnel_by(funnel, min_sessions=min_sessions)
    assert_same_rows(actual_df, funnel_by(funnel, min_sessions=min_sessions))


def test_published_funnel_breakdown_shuffles_by_user_once(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        REPORTS, "funnel", {"funnel_by": REPORTS["funnel"]["funnel_by"]}
    )
    with recorded_plans(spark) as plans:
        publish_reports(warehouse, str(tmp_path), "funnel")
    keys = extract_shuffle_keys(find_write_plans(plans, "funnel_by"))
    assert [key for key in keys if key != "dimension, segment"] == ["user_id"]
    published_df = get_published_table(
        spark, str(tmp_path), "funnel", "funnel_by"
    ).read()
    assert_same_rows(published_df, funnel_by(warehouse.table("fct_funnel")))


def test_shuffle_partitions_scale_with_dimension_count(warehouse, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 10)
    funnel = warehouse.table("fct_funnel")
    plan = low_shuffle_funnel_by(funnel)._jdf.queryExecution().executedPlan().toString()
    num_partitions = int(re.search(r"hashpartitioning\(user_id#\d+, (\d+)\)", plan)[1])
    assert num_partitions * 10 >= funnel.where("user_total_sessions > 1").count() * len(
        DIMENSIONS
    )


def test_low_shuffle_funnel_preserves_null_keys_and_duplicate_sessions(warehouse):
    stored_df = warehouse.table("fct_funnel")
    null_key_df = stored_df.withColumns(
        dict.fromkeys(["user_id", "country"], F.lit(None).cast("string"))
    )
    funnel = stored_df.union(stored_df).union(null_key_df)
    for df in (funnel, funnel.where("false")):
        assert_same_rows(
            low_shuffle_funnel_by(df, min_sessions=0), funnel_by(df, min_sessions=0)
        )


def test_build_with_skewed_users_produces_expected_tables(
    spark, messy_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "BUSY_ROWS", 30)
    warehouse = Warehouse(spark, str(tmp_path)).build(raw_events(spark, messy_shop))
    expected = Expected(messy_shop)
    for name in TABLES:
        assert_same_rows(warehouse.table(name), expected[name])


def test_skewed_users_and_orders_share_one_staged_events_scan(
    spark, messy_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "BUSY_ROWS", 30)
    with recorded_plans(spark, as_run=True) as plans, held(spark, FULL_PATH_SETTINGS):
        Warehouse(spark, str(tmp_path)).build(raw_events(spark, messy_shop))
    scan_pattern = r"FileScan parquet .*/stg_events/"
    assert len(re.findall(scan_pattern, find_write_plans(plans, "tables-"))) == 1
    assert not re.search(scan_pattern, find_write_plans(plans, "fct_orders"))


def test_skew_handling_preserves_null_keys_and_duplicates(
    spark, messy_shop, tmp_path, monkeypatch
):
    events = raw_events(spark, messy_shop)
    null_columns = dict.fromkeys(
        ["user_pseudo_id", "event_name"], F.lit(None).cast("string")
    )
    for column, null in null_columns.items():
        events = events.union(events.withColumn(column, null))
    baseline_warehouse = Warehouse(spark, str(tmp_path / "plain")).build(events)
    monkeypatch.setattr(groups, "BUSY_ROWS", 60)
    skewed_warehouse = Warehouse(spark, str(tmp_path / "busy")).build(events)
    for name in TABLES:
        assert_same_rows(skewed_warehouse.table(name), baseline_warehouse.table(name))


def test_event_coverage_shuffles_events_once(spark, messy_shop, monkeypatch):
    keys = extract_shuffle_keys(get_executed_plan(spark, "event_coverage", messy_shop))
    assert [key for key in keys if "user_id" in key] == ["user_id"]
    assert_correct_with_skewed_groups(spark, "event_coverage", messy_shop, monkeypatch)


def test_staged_events_are_written_without_sort_or_shuffle(build_plans):
    assert not re.search("Sort|Exchange", find_write_plans(build_plans, "stg_events"))


def test_no_rows_are_lost_when_partitions_exceed_concurrent_writers(
    spark, messy_shop, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        UNSORTED_WRITE_SETTINGS, "spark.sql.maxConcurrentOutputFileWriters", "2"
    )
    events = raw_events(spark, messy_shop)
    assert_same_rows(export.write_event_shards(events, str(tmp_path)), events)


def test_validated_rows_are_written_without_sort(spark, tmp_path, monkeypatch):
    # Shrink the bitmap so that many unique rows have hash collisions with duplicated rows.
    monkeypatch.setattr("footfall.plans.quarantine._FEWEST_WORDS", 1)
    events = made_up.export(spark, *(event(at=second % 300) for second in range(340)))
    with recorded_plans(spark) as plans:
        report = quarantine_events(events, str(tmp_path)).collect()
    assert {row.verdict: row.event_rows for row in report} == {
        "accepted": 300,
        "copy": 40,
    }
    assert not re.search(SORT_BY_DAY_PATTERN, find_write_plans(plans, "raw_events"))


def test_repaired_rows_are_written_without_sort(spark, messy_shop, tmp_path):
    with recorded_plans(spark) as plans:
        jobs.repair_sessions(spark, messy_shop, str(tmp_path))
    assert not re.search(SORT_BY_DAY_PATTERN, find_write_plans(plans, "raw_events"))


def test_deduplication_sorts_events_only_after_shuffle(spark, messy_shop, monkeypatch):
    assert (
        "Sort"
        not in get_executed_plan(spark, "dedupe_events", messy_shop).rpartition(
            "Exchange"
        )[2]
    )
    assert_correct_with_skewed_groups(spark, "dedupe_events", messy_shop, monkeypatch)


def test_page_flow_shuffles_non_skewed_sessions_once(spark, messy_shop, monkeypatch):
    with recorded_plans(spark) as plans:
        QUERIES["page_flow"](spark, messy_shop)
    assert extract_shuffle_keys(find_write_plans(plans, "table-")) == ["session_id"]
    assert_correct_with_skewed_groups(spark, "page_flow", messy_shop, monkeypatch)


def test_event_mix_aggregates_only_after_shuffle(spark, messy_shop, monkeypatch):
    assert (
        "Aggregate"
        not in get_executed_plan(spark, "event_mix", messy_shop).rpartition("Exchange")[
            2
        ]
    )
    assert_correct_with_skewed_groups(spark, "event_mix", messy_shop, monkeypatch)


def test_dim_users_shuffles_events_once(spark, messy_shop, monkeypatch):
    keys = extract_shuffle_keys(get_executed_plan(spark, "dim_users", messy_shop))
    assert keys and not [key for key in keys if "event_timestamp" in key]
    assert_correct_with_skewed_groups(spark, "dim_users", messy_shop, monkeypatch)


def test_first_touch_attribution_avoids_map_side_sort(spark, messy_shop, monkeypatch):
    stages = get_executed_plan(spark, "first_touch_attribution", messy_shop).split(
        "Exchange"
    )
    scan_stages = [
        stage.partition("FileScan")[0] for stage in stages if "FileScan" in stage
    ]
    assert scan_stages and not [stage for stage in scan_stages if "Sort" in stage]
    assert_correct_with_skewed_groups(
        spark, "first_touch_attribution", messy_shop, monkeypatch
    )
