"""Tests for the warehouse tables and the jobs that read them."""

from datetime import date

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from footfall.operators import joins
from footfall.operators.reports.quality import model_invariants
from footfall.plans.publishing import REPORTS, publish_reports, get_published_table
from footfall.plans.quarantine import quarantine, quarantine_events
from footfall.plans.refresh import Folders, refresh
from footfall.plans.warehouse import TABLES, Warehouse
from footfall.queries import jobs
from footfall.sources.export import read_landed_events
from footfall.sources.inputs import raw_events, read_side_table
from footfall.sources.tables import MissingTableError
from footfall.vocabulary import Period
from tests import made_up
from tests.made_up import event
from tests.support import (
    Expected,
    assert_row_contains,
    assert_same_rows,
    snapshot_files,
    index_by_key,
    collect_rows,
)


@pytest.fixture(scope="module")
def wanted(messy_shop):
    return Expected(messy_shop)


@pytest.mark.parametrize("name", TABLES)
def test_stored_table_matches_reference_sql(spark, warehouse, wanted, name):
    assert_same_rows(Warehouse(spark, warehouse.path).table(name), wanted[name])


def test_failed_rebuild_preserves_existing_tables_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_build(*_):
        raise RuntimeError("stopped")

    warehouse = Warehouse(spark, str(tmp_path)).build(made_up.export(spark, event()))
    larger_export = made_up.export(spark, event(), event(user="2.2"))
    files_before = snapshot_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr("footfall.plans.warehouse.dim_users", fail_build)
        warehouse.build(larger_export)
    assert (
        warehouse.table("dim_users").count() == 1
        and snapshot_files(tmp_path) == files_before
    )
    row_counts = index_by_key(
        warehouse.build(larger_export).table_row_counts(), "table_name"
    )
    assert {
        row_counts[name]["row_count"]
        for name in ("stg_events", "fct_funnel", "dim_users")
    } == {2}


def test_date_filter_prunes_partitions(warehouse, capsys):
    query = "SELECT user_id FROM fct_funnel WHERE session_date = ?"
    warehouse.sql(query, date(2024, 9, 2)).explain()
    assert "PartitionFilters: [isnotnull(session_date" in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_quarantine_is_lossless_and_idempotent(
    spark, messy_shop, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    events = raw_events(spark, messy_shop)
    first_path = f"{tmp_path}/1"
    second_path = f"{tmp_path}/2"
    quarantine_events(events, first_path)
    accepted_df = read_landed_events(spark, first_path)
    assert_same_rows(
        accepted_df.union(quarantine(spark, first_path).read().drop("verdict")), events
    )
    assert {
        row.verdict for row in quarantine_events(accepted_df, second_path).collect()
    } == {"accepted"}


def test_missing_warehouse_raises_missing_table_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="build the warehouse first"):
        Warehouse(spark, str(tmp_path)).audit()


def test_bound_parameters_prevent_sql_injection(warehouse):
    query = "WITH hits AS (SELECT 1 FROM fct_funnel WHERE country = ?) SELECT count(*) FROM hits;"
    assert warehouse.sql(query, "Côte d'Ombrelle").first()[0] > 0
    assert warehouse.sql(query, "x' OR '1' = '1").first()[0] == 0


def test_sql_preserves_ordering_and_is_read_only(warehouse):
    query = "SELECT event_date FROM fct_daily_kpis ORDER BY 1 DESC -- newest first"
    dates = warehouse.sql(query).collect()
    assert dates == sorted(dates, reverse=True)
    with pytest.raises(ParseException):
        warehouse.sql("INSERT OVERWRITE fct_orders SELECT * FROM fct_orders LIMIT 0")


def test_audit_counts_injected_violations(warehouse):
    funnel, orders, daily_kpis, cohorts = map(
        warehouse.table,
        ["fct_funnel", "fct_orders", "fct_daily_kpis", "fct_cohort_retention"],
    )
    checks = model_invariants(
        funnel.union(funnel.limit(3)),
        orders.union(orders.limit(2)),
        daily_kpis,
        cohorts.withColumn("retention_rate", F.lit(None)),
        period=Period(date(2020, 1, 1), date(2020, 1, 2)),
        more_days_than=1000,
    )
    assert_row_contains(
        dict(checks.select("check_name", "violations").collect()),
        sessions_unique=3,
        orders_unique=2,
        days_in_window=daily_kpis.count(),
        enough_days=1,
        week0_retention=cohorts.where("week_index = 0").count(),
    )


def test_builds_warehouse_from_nested_tracker_feed(spark, messy_shop, tmp_path):
    hits = collect_rows(jobs.nest_events(spark, messy_shop, str(tmp_path)))
    outputs = index_by_key(
        refresh(spark, Folders.under(str(tmp_path)), "build"), "output_name"
    )
    assert outputs["stg_events"]["row_count"] == sum(
        max(len(hit["items"]), 1) for hit in hits
    )


def test_published_reports_match_query_results(
    spark, warehouse, answer, messy_shop, tmp_path
):
    path = str(tmp_path)
    backlog = read_side_table(spark, messy_shop, "experiment_backlog")
    summaries = index_by_key(
        publish_reports(warehouse, path, backlog=backlog), "report", "result_name"
    )
    assert len(summaries) == 43
    for (report, name), summary in summaries.items():
        published_table = (
            get_published_table(spark, path, report, name).read().toArrow()
        )
        assert len(published_table) == summary["row_count"]
        assert_same_rows(published_table, answer(name, messy_shop).result())

    quality_summaries = index_by_key(
        publish_reports(warehouse, path, "quality"), "report", "result_name"
    )
    assert quality_summaries == {
        ("quality", name): summaries["quality", name] for name in REPORTS["quality"]
    }
