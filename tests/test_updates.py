"""Late-arriving data rewrites only the affected date partitions and matches a full rebuild."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from footfall.operators.models.cohorts import recompute_cohort_weeks
from footfall.operators.models.daily import recompute_daily_kpis
from footfall.plans.refresh import Folders, refresh
from footfall.plans.warehouse import TABLES, Warehouse
from footfall.sources import export
from tests import made_up
from tests.made_up import DAY, event, item
from tests.support import (
    Expected,
    assert_same_rows,
    local_path,
)


def make_session_event(day, user, name="page_view", **kwargs):
    """Build an event on the given day of September, using ``day`` as the user's session number."""
    return event(name, (day - 2) * DAY + 60, user, session=day, **kwargs)


INITIAL_LOAD = [
    make_session_event(
        2,
        "untouched",
        "purchase",
        order="A",
        revenue=20.0,
        items=[item("p1", quantity=2)],
    ),
    make_session_event(3, "regular"),
    make_session_event(5, "regular", "view_item", items=[item("p2")]),
    make_session_event(5, "neighbour"),
    make_session_event(8, "regular"),
    make_session_event(
        9, "seller", "purchase", order="B", revenue=5.0, items=[item("p2", quantity=1)]
    ),
    make_session_event(12, "early bird"),
]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("refreshed")
    refresh(
        spark, Folders.under(str(root)), export=made_up.export(spark, *INITIAL_LOAD)
    )
    return root


@pytest.fixture
def folders(refreshed, tmp_path):
    return Folders.under(str(shutil.copytree(refreshed, tmp_path / "root")))


@pytest.fixture
def assert_equals_rebuild(spark, folders, tmp_path):
    def check(*events):
        inputs = dict.fromkeys(made_up.SCHEMAS, []) | {"raw_events": list(events)}
        expected = Expected(made_up.write_input_tables(tmp_path, inputs))
        for name in TABLES:
            assert_same_rows(
                Warehouse(spark, folders.warehouse).table(name), expected[name]
            )

    return check


def make_delivery(spark, *events):
    return made_up.export(spark, *events).withColumn("delivery_no", F.lit(1))


def test_recompute_prunes_partitions_of_unaffected_days_and_weeks(spark, folders):
    read_table = Warehouse(spark, folders.warehouse).table
    kpis, cohorts, orders = map(
        read_table, ("fct_daily_kpis", "fct_cohort_retention", "fct_orders")
    )
    # Deliberately corrupt the first week's session partitions and all but one funnel partition.
    for partition_glob in ("fct_sessions/*-0[2-8]", "fct_funnel/*-0?"):
        for file in local_path(folders.warehouse).glob(f"{partition_glob}/*.parquet"):
            file.write_bytes(b"broken")
    affected_dates = [date(2024, 9, 12)]
    sessions = read_table("fct_sessions")
    assert_same_rows(
        recompute_daily_kpis(kpis, affected_dates, read_table("fct_funnel"), orders),
        kpis,
    )
    recomputed_cohorts = recompute_cohort_weeks(
        cohorts, affected_dates, sessions, orders, read_table("dim_users")
    )
    assert_same_rows(recomputed_cohorts, cohorts)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        sessions.collect()
