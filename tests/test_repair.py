"""Test the repair of missing session IDs against hand-computed results."""

from datetime import timedelta

from footfall.operators.models.staging import stg_events
from footfall.operators.repair import repaired_events, repaired_export, session_repairs
from footfall.queries import jobs
from footfall.sources.export import read_landed_events
from footfall.sources.inputs import raw_events
from tests import made_up
from tests.made_up import event
from tests.support import assert_same_rows, collect_rows

MINUTE = 60


def event_at_minute(
    minute: float, session: int | None = None, name: str = "page_view", user="1.1"
) -> dict:
    return event(name, minute * MINUTE, user, session)


def run_repair(spark, *rows, **options) -> list[tuple]:
    """Return (minute, method, session) per repaired event; inferred sessions use their start minute."""
    events = made_up.export(spark, *rows)
    start_micros = event_at_minute(0)["event_timestamp"]
    repaired = repaired_events(events, session_repairs(events, **options)).selectExpr(
        f"(unix_micros(event_timestamp) - {start_micros}) / 6e7",
        "method",
        f"if(method = 'inferred', (ga_session_id - {start_micros}) / 6e7, ga_session_id)",
    )
    return sorted(map(tuple, repaired.collect()))


def test_attaches_to_nearest_anchor_breaking_ties_by_time_then_session_id(spark):
    anchors = [
        event_at_minute(100, 9),
        event_at_minute(100, 8),
        event_at_minute(120, 3),
        event_at_minute(70, 1, user="2.2"),
    ]
    orphans = [
        event_at_minute(70),
        event_at_minute(100, 0),
        event_at_minute(110),
        event_at_minute(111),
        event_at_minute(150),
        event_at_minute(150),
        event_at_minute(150, name="scroll"),
    ]
    expected = [(70, 8), (100, 8), (110, 8), (111, 3), (150, 3), (150, 3)]
    assert run_repair(spark, *anchors, *orphans) == [
        (m, "attached", session_id) for m, session_id in expected
    ]


def test_attached_events_are_not_anchors_and_inferred_sessions_split_on_timeout(spark):
    rows = [
        event_at_minute(0, 5),
        event_at_minute(30),
        event_at_minute(31),
        event_at_minute(61),
        event_at_minute(91),
        event_at_minute(121.5),
        event_at_minute(125, user=None),
    ]
    inferred = [(31, 31), (61, 31), (91, 31), (121.5, 121.5)]
    assert run_repair(spark, *rows) == [
        (30, "attached", 5),
        *((m, "inferred", s) for m, s in inferred),
    ]
    short_timeout_result = run_repair(
        spark, *rows[:4], longest_pause=timedelta(minutes=1)
    )
    assert short_timeout_result == [
        (30, "inferred", 30),
        (31, "inferred", 30),
        (61, "inferred", 61),
    ]


def test_rewrites_only_the_session_id_param_read_by_staging(spark):
    def make_param(key="ga_session_id", **value):
        return {"key": key, "value": value or None}

    other_param = make_param("page_title", string_value="Home")
    repaired_param = make_param(int_value=7)
    before_and_after = [
        (None, [repaired_param]),
        ([], [repaired_param]),
        ([None, other_param], [None, other_param, repaired_param]),
        (
            [make_param(), make_param(int_value=4)],
            [repaired_param, make_param(int_value=4)],
        ),
        (
            [other_param, make_param(string_value="4")],
            [other_param, make_param(string_value="4", int_value=7)],
        ),
        (
            [make_param(int_value=0, double_value=0.5)],
            [make_param(int_value=7, double_value=0.5)],
        ),
    ]
    unchanged = [event_at_minute(0, 7), event_at_minute(0, user=None)]
    events, expected = (
        made_up.export(
            spark,
            *unchanged,
            *[event_at_minute(1) | {"event_params": params} for params in param_lists]
            * 2,
        )
        for param_lists in zip(*before_and_after, strict=True)
    )
    assert_same_rows(repaired_export(events, session_repairs(events)), expected)


def test_repair_job_preserves_all_rows_and_leaves_nothing_to_repair(
    spark, messy_shop, tmp_path
):
    report = jobs.repair_sessions(spark, messy_shop, str(tmp_path))
    landed = read_landed_events(spark, f"{tmp_path}/shards")
    raw = raw_events(spark, messy_shop)
    assert_same_rows(landed.drop("event_params"), raw.drop("event_params"))
    repaired_keys = report.select("user_id", "event_timestamp", "ga_session_id")
    staged = stg_events(landed).select(repaired_keys.columns)
    assert collect_rows(repaired_keys) and repaired_keys.subtract(staged).isEmpty()
    assert session_repairs(landed).isEmpty()
