"""End-to-end CLI tests, from an export on disk to each command's output."""

import pyarrow.parquet as pq
import pytest

from footfall.cli import main
from footfall.plans.warehouse import Warehouse
from footfall.session import overridden
from footfall.streaming.upserts import Orders
from tests.made_up import DAY, event, item, table

EVENTS_BY_DAY = {
    "20240902": [
        event("view_item"),
        event("purchase", 9, items=[item()], order="T", revenue=12.5),
    ],
    "20240903": [event(at=DAY, user="2.2", country="Côte d'Ombrelle")],
}


@pytest.fixture(scope="module", autouse=True)
def keep_time_zone(spark):
    conf_key = "spark.sql.session.timeZone"
    with overridden(spark, {conf_key: spark.conf.get(conf_key)}):
        yield


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    for day, rows in EVENTS_BY_DAY.items():
        pq.write_table(table("raw_events", rows), export_dir / f"events_{day}.parquet")
    return str(export_dir)


@pytest.fixture(scope="module")
def root(tmp_path_factory, export):
    """Run each refresh stage separately into a directory that does not exist yet and return its path."""
    output_dir = str(tmp_path_factory.mktemp("output") / "new")
    for stage in (["--land", "--export", export], ["--build"], ["--marts"]):
        assert main(["refresh", "--root", output_dir, *stage]) == 0
    return output_dir


@pytest.mark.parametrize("arguments", [["refresh"], ["refresh", "--all"], ["reports"]])
def test_incomplete_arguments_show_usage_and_write_nothing(tmp_path, capsys, arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--root", str(tmp_path)])
    assert "usage:" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "stage", [["--build"], ["--marts"], ["--land", "--export", "/no/export"]]
)
def test_stage_fails_on_missing_input(tmp_path, capsys, stage):
    assert main(["refresh", "--root", str(tmp_path), *stage]) == 1
    assert "error:" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_build_accepts_date_range_and_warehouse_dir(spark, root, tmp_path):
    arguments = ["--days", "2024-09-03", "2024-09-30", "--warehouse-dir", str(tmp_path)]
    assert main(["refresh", "--root", root, "--build", *arguments]) == 0
    users_df = Warehouse(spark, str(tmp_path)).table("dim_users")
    assert users_df.select("user_id").collect() == [("2.2",)]


def test_audit_prints_all_checks_and_exits_nonzero_on_failure(root, capsys):
    assert main(["audit", "--root", root]) == 1
    stdout = capsys.readouterr().out
    assert stdout.count("|true") + stdout.count("|false") == 12 and stdout.endswith(
        "failed\n"
    )


def test_sql_binds_positional_parameter(root, capsys):
    query = "SELECT session_id FROM fct_sessions WHERE country = ?"
    assert main(["sql", "--root", root, query, "Côte d'Ombrelle"]) == 0
    assert "2.2.1" in capsys.readouterr().out


def test_metric_applies_and_validates_parameters(root, capsys):
    parameters = ["dimensions=country,user_type", "min_sessions=1"]
    assert main(["metric", "--root", root, "funnel_by", *parameters]) == 0
    stdout = capsys.readouterr().out
    assert "|country|Varn|1|" in stdout and "|user_type|New|2|" in stdout
    with pytest.raises(SystemExit, match="2"):
        main(["metric", "--root", root, "funnel_by", "dimensions=shoe_size"])
    assert "unknown dimension" in capsys.readouterr().err


def test_publishes_welcome_series_and_page_flow_and_lists_superseded_versions(
    root, capsys
):
    for command in ("welcome", "pages", "pages", "superseded"):
        assert main([command, "--root", root]) == 0
    assert len(pq.read_table(f"{root}/reports/users/welcome_series")) == 2
    assert capsys.readouterr().out.count("|reports|page_flow|") == 1


def test_repairs_export(messy_shop, tmp_path, capsys):
    arguments = ["--export", f"{messy_shop}/raw_events.parquet", "--minutes", "5"]
    assert main(["repair", "--root", str(tmp_path), *arguments]) == 0
    assert "|inferred|" in capsys.readouterr().out


def test_nest_ingests_tracker_feed(messy_shop, tmp_path, capsys):
    assert main(["nest", "--root", str(tmp_path), "--feed", messy_shop]) == 0
    assert capsys.readouterr().out.count("|202409") == 3


def test_reports_runs_selected_report(root, capsys):
    assert main(["reports", "--root", root, "--only", "quality"]) == 0
    assert capsys.readouterr().out.count("|quality|") == 8


def test_sql_output_is_not_truncated(root, capsys):
    assert main(["sql", "--root", root, "SELECT id, NULL AS id FROM range(1000)"]) == 0
    assert capsys.readouterr().out.count("|NULL|") == 1000


def test_reminders_and_arms_write_to_reports_dir(root, messy_shop):
    backlog_path = f"{messy_shop}/experiment_backlog.parquet"
    assert main(["reminders", "--root", root]) == 0
    assert main(["arms", "--root", root, "--backlog", backlog_path]) == 0
    assert len(pq.read_table(f"{root}/reports/carts/reminders")) == 0
    arms = pq.read_table(f"{root}/reports/experiments/arms")
    assert set(arms["user_id"].to_pylist()) == {"1.1", "2.2"}


def test_late_events_can_be_previewed_merged_and_queried(root, tmp_path, capsys):
    late_events = table(
        "late_events", [event(at=5 * DAY, user="3.3") | {"delivery_no": 1}]
    )
    pq.write_table(late_events, tmp_path / "late.parquet")
    assert main(["preview", "--root", root, "--deliveries", str(tmp_path)]) == 0
    assert "|2024-09-07|inserted" in capsys.readouterr().out
    assert main(["late", "--root", root, "--deliveries", str(tmp_path)]) == 0
    assert "|build|fct_funnel|NULL|2|3|1|0|" in capsys.readouterr().out
    assert main(["sql", "--root", root, "SELECT session_id FROM fct_funnel"]) == 0
    assert "3.3.1" in capsys.readouterr().out


def test_screen_validates_export(export, tmp_path, capsys):
    assert main(["screen", "--root", str(tmp_path), "--export", export]) == 0
    assert "|20240902|accepted|2|1.0|12.5|" in capsys.readouterr().out


def test_stream_processes_available_files(spark, export, tmp_path):
    assert (
        main(["stream", "orders", "--root", str(tmp_path), "--arrivals", export]) == 0
    )
    assert (
        Orders(spark, f"{tmp_path}/streams/orders").read().first().order_value == 12.5
    )
