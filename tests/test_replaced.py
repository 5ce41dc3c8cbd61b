"""Test that tables at fixed paths stay consistent for readers after a failed swap or a crash."""

import shutil
from contextlib import contextmanager
from itertools import count

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from footfall.plans.warehouse import TABLES, Warehouse
from footfall.session import create_small_dataframe
from footfall.sources import export, replaced
from footfall.sources.replaced import DailyTable, SnapshotTable
from footfall.sources.tables import MissingTableError
from tests import made_up
from tests.made_up import DAY, event, item
from tests.support import (
    assert_same_rows,
    find_changed_folders,
    snapshot_files,
    local_path,
)

BEFORE = [(1, "kept"), (2, "changed"), (3, "dropped")]
AFTER = [(1, "kept"), (4, "added"), (5, "changed")]
DAILY_SCHEMA = "id bigint, day string"


@contextmanager
def failing_moves(monkeypatch, first: int, dies: bool = False):
    """Fail the move at index ``first``. With ``dies``, also fail all later moves to simulate a crash."""
    call_counter = count()
    original_move = replaced.move

    def failing_move(*args):
        call_index = next(call_counter)
        if call_index == first or (dies and call_index > first):
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(replaced, "move", failing_move)
        yield


def pairs(arrow_table) -> list[tuple]:
    return sorted(
        zip(arrow_table["id"].to_pylist(), arrow_table["day"].to_pylist(), strict=True)
    )


@pytest.fixture
def daily(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "table", DAILY_SCHEMA, "day")
    table.replace(create_small_dataframe(spark, BEFORE, DAILY_SCHEMA))
    return table


def replace_sample_days(table):
    df = create_small_dataframe(table.spark, [*AFTER, (9, "kept")], DAILY_SCHEMA)
    table.replace_days(df, ["added", "changed", "dropped", "never there"])


def test_snapshot_is_replaced_only_on_successful_write(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "numbers")
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(3))
    fail_on_last_row = (F.col("id") < 98) | F.raise_error("disk full").isNull()
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(99).where(fail_on_last_row))
    assert (table.read().count(), len(pq.read_table(tmp_path)), table.superseded()) == (
        3,
        3,
        [],
    )
    table.replace(spark.range(5))
    assert table.read().count() == len(pq.read_table(tmp_path / "numbers")) == 5
    assert [
        len(pq.read_table(local_path(old_path))) for old_path in table.superseded()
    ] == [3]


@pytest.mark.parametrize("move", [0, 1])
def test_failed_move_rolls_back_to_previous_version(spark, tmp_path, monkeypatch, move):
    table = SnapshotTable(spark, str(tmp_path), "numbers")
    table.replace(spark.range(3))
    before = snapshot_files(tmp_path)
    with failing_moves(monkeypatch, move):
        table.replace(spark.range(4))
    assert snapshot_files(tmp_path) == before
    assert table.read().count() == len(pq.read_table(tmp_path / "numbers")) == 3


def test_crash_between_moves_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path), "numbers")
    table.replace(spark.range(3))
    with failing_moves(monkeypatch, 1, dies=True):
        table.replace(spark.range(4))
    reopened_table = SnapshotTable(spark, str(tmp_path), "numbers")
    assert (reopened_table.read().count(), reopened_table.superseded()) == (4, [])
    with pytest.raises(Exception, match="disk full"):
        reopened_table.replace(
            spark.range(1).where(F.raise_error("disk full").isNull())
        )
    assert len(pq.read_table(tmp_path / "numbers")) == 4
    reopened_table.replace(spark.range(5))
    assert len(pq.read_table(tmp_path)) == 5


def test_unmanaged_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("theirs")
    with pytest.raises(FileExistsError):
        SnapshotTable(spark, str(tmp_path), "numbers").replace(spark.range(3))
    assert [path.name for path in tmp_path.rglob("*")] == ["numbers", "notes.txt"]


def test_only_target_partitions_are_added_replaced_or_dropped(daily):
    before = snapshot_files(daily.location)
    version = daily.version()
    replace_sample_days(daily)
    assert (
        pairs(pq.read_table(daily.location)) == pairs(daily.read().toArrow()) == AFTER
    )
    assert find_changed_folders(before, daily.location) == {
        "day=added",
        "day=changed",
        "day=dropped",
    }
    assert [
        pairs(pq.read_table(local_path(old_path))) for old_path in daily.superseded()
    ] == [BEFORE[1:]]
    assert daily.version() != version


@pytest.mark.parametrize("move", range(6))
def test_interrupted_partition_swap_rolls_back_or_forward(
    spark, daily, monkeypatch, move
):
    before = snapshot_files(daily.location)
    with failing_moves(monkeypatch, move):
        replace_sample_days(daily)
    assert (
        snapshot_files(daily.location) == before
        and pairs(daily.read().toArrow()) == BEFORE
    )

    with failing_moves(monkeypatch, move, dies=True):
        replace_sample_days(daily)
    expected = AFTER if move else BEFORE
    assert pairs(daily.read().toArrow()) == expected
    daily.finish()
    assert pairs(pq.read_table(daily.location)) == expected
    assert (
        pairs(
            daily.replace(
                create_small_dataframe(spark, BEFORE[:1], DAILY_SCHEMA)
            ).toArrow()
        )
        == BEFORE[:1]
    )


def test_failure_on_last_move_rolls_back_all_warehouse_tables(
    warehouse, tmp_path, monkeypatch
):
    warehouse_copy = Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.path, tmp_path / "warehouse"))
    )
    before = snapshot_files(tmp_path)
    with failing_moves(monkeypatch, 2 * len(TABLES) - 1):
        warehouse_copy.build(made_up.export(warehouse_copy.spark, event()))
    assert snapshot_files(tmp_path) == before


def test_write_event_shards_rewrites_only_changed_partitions(spark, tmp_path):
    def event_on_day(day, **kwargs):
        return event(at=day * DAY, **kwargs)

    unchanged = [
        event_on_day(0),
        event_on_day(0),
        event_on_day(0, user="2.2", items=[item(), None]),
    ]
    first_batch = [
        *unchanged,
        event_on_day(1),
        event_on_day(2, items=[]),
        event_on_day(3),
        event_on_day(3),
        event_on_day(3, user=""),
        event_on_day(4),
        event_on_day(6),
    ]
    second_batch = [
        *unchanged[::-1],
        event_on_day(1, number=2),
        event_on_day(2, items=None),
        event_on_day(3),
        *[event_on_day(3, user="")] * 2,
    ]
    second_batch += [event_on_day(5), event_on_day(6)]
    export.write_event_shards(made_up.export(spark, *first_batch), str(tmp_path))
    # One shard is corrupted on purpose.
    next(tmp_path.glob("raw_events/event_date=20240908/*.parquet")).write_bytes(
        b"broken"
    )
    before = snapshot_files(tmp_path / "raw_events")

    events = made_up.export(spark, *second_batch).repartition(3)
    assert_same_rows(export.write_event_shards(events, str(tmp_path)), events)
    changed_partitions = {f"event_date=2024090{day}" for day in range(3, 9)}
    assert find_changed_folders(before, tmp_path / "raw_events") == changed_partitions
    assert not (tmp_path / "raw_events" / "event_date=20240906").exists()

    after = snapshot_files(tmp_path)
    export.write_event_shards(events, str(tmp_path), regroup=True)
    assert snapshot_files(tmp_path) == after
    assert export.write_event_shards(events.limit(0), str(tmp_path)).count() == 0
