"""Stored data round-trips correctly despite failures and repeated writes."""

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from footfall.session import overridden, create_small_dataframe
from footfall.sources import export, scratch
from footfall.sources.inputs import raw_events
from footfall.sources.tables import DELETED, AppendTable, KeyedTable, MissingTableError
from tests import made_up
from tests.made_up import DAY, event
from tests.support import assert_same_rows, collect_rows

KEY_VALUE_SCHEMA = "id bigint, value string"


def test_landed_shards_match_export(spark, messy_shop, tmp_path):
    events = raw_events(spark, messy_shop)
    export.write_event_shards(events, str(tmp_path), regroup=True)
    assert_same_rows(export.read_landed_events(spark, str(tmp_path)), events)
    shard = next(tmp_path.glob("*/event_date=20240902/*.parquet"))
    assert pq.read_metadata(shard).row_group(0).column(0).compression == "ZSTD"


def test_rewriting_shards_removes_stale_partitions(spark, tmp_path):
    export.write_event_shards(
        made_up.export(spark, event(), event(at=DAY)), str(tmp_path)
    )
    export.write_event_shards(made_up.export(spark, event(at=DAY)), str(tmp_path))
    landed_df = export.read_landed_events(spark, str(tmp_path))
    assert landed_df.select("event_date").collect() == [("20240903",)]
    for directory in (tmp_path, tmp_path / "raw_events"):
        assert pq.read_table(directory)["event_date"].to_pylist() == [20240903]


def test_adding_late_rows_is_idempotent_as_delivery_grows(spark, tmp_path):
    path = str(tmp_path)
    late_events = [event(at=1), event(at=1), event(at=DAY)]
    export.write_event_shards(made_up.export(spark, event(at=1)), path)
    for delivery_no, rows in (
        (1, late_events[:1]),
        (1, late_events),
        (1, late_events),
        (2, late_events[:1]),
    ):
        delivery_df = made_up.export(spark, *rows).withColumn(
            "delivery_no", F.lit(delivery_no)
        )
        export.add_late_rows(delivery_df, path)
    expected_df = made_up.export(spark, event(at=1), *late_events, late_events[0])
    assert_same_rows(export.read_landed_events(spark, path), expected_df)
    assert export.read_initial_load(spark, path).count() == 1


def test_date_range_read_prunes_partitions(spark, tmp_path):
    events = [event(), event(days_late=1), event(at=3 * DAY), event(at=9 * DAY)]
    export.write_event_shards(made_up.export(spark, *events), str(tmp_path))
    # Deliberately corrupt a shard outside every range that is read.
    next(tmp_path.glob("*/event_date=20240911/*.parquet")).write_bytes(b"broken")

    def count_rows(start_day, end_day):
        date_range = date(2024, 9, start_day), date(2024, 9, end_day)
        return len(export.read_event_range(spark, str(tmp_path), date_range).collect())

    assert [
        count_rows(2, 5),
        count_rows(2, 2),
        count_rows(3, 5),
        count_rows(6, 10),
    ] == [3, 1, 2, 0]


def test_shards_with_different_schemas_are_aligned_by_name(spark, tmp_path):
    value = {"float_value": 1.5, "double_value": 2.5}
    new_event = event(user="new") | {
        "event_params": [{"key": "k", "value": value}],
        "platform": "WEB",
    }
    old_event = event(user="old") | {"user_first_touch_timestamp": 5}
    pq.write_table(
        made_up.table("late_events", [new_event]), tmp_path / "events_a.parquet"
    )
    for name in ("events_b.parquet", "events_c.parquet.partial", "orders.parquet"):
        pq.write_table(made_up.table("raw_events", [old_event]), tmp_path / name)
    new_row, old_row = collect_rows(
        export.read_event_shards(spark, str(tmp_path)).orderBy("user_pseudo_id")
    )
    assert list(new_row) == list(made_up.SCHEMAS["raw_events"])
    assert new_row["event_params"][0]["value"]["double_value"] == 2.5
    assert (
        new_row["user_first_touch_timestamp"],
        old_row["user_first_touch_timestamp"],
    ) == (None, 5)
    with pytest.raises(MissingTableError):
        export.read_event_shards(spark, str(tmp_path / "elsewhere"))


def test_reads_shards_with_any_extension_and_logs_sidecar_files(
    spark, tmp_path, caplog
):
    for name in (
        "events_a.parquet",
        "events_b.parq",
        "events_c.PARQUET",
        "events_2024.09.03",
    ):
        pq.write_table(made_up.table("raw_events", [event(at=DAY)]), tmp_path / name)
    (tmp_path / "events_a.parquet.md5").write_text("not a shard")
    assert export.read_event_shards(spark, str(tmp_path)).count() == 4
    assert "events_a.parquet.md5" in caplog.text
    daily_dfs = [
        export.read_event_shards(spark, str(tmp_path), [date(2024, 9, day)] * 2)
        for day in (3, 4)
    ]
    assert [df.count() for df in daily_dfs] == [4, 0]


def test_shards_are_pruned_by_date_in_filename(spark, tmp_path):
    for row in (event(), event(at=DAY), event(at=2 * DAY)):
        path = tmp_path / f"events_{row['event_date']}.parquet"
        pq.write_table(made_up.table("raw_events", [row]), path)

    def count_input_files(start_day, end_day):
        date_range = date(2024, 9, start_day), date(2024, 9, end_day)
        return len(
            export.read_event_shards(spark, str(tmp_path), date_range).inputFiles()
        )

    assert [
        count_input_files(1, 30),
        count_input_files(3, 4),
        count_input_files(20, 30),
    ] == [3, 2, 0]


def test_compaction_bounds_directory_count_and_deletes_only_own_commits(
    spark, tmp_path
):
    AppendTable(spark, str(tmp_path)).append(spark.range(-1, 0), "earlier_run")
    table = AppendTable(spark, str(tmp_path), "id bigint", fold_every=3)
    for batch_id in [*range(5), 4, *range(5, 30)]:
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch_{batch_id}"
        )
        table.tidy()
        assert len(list(tmp_path.iterdir())) <= 9
    assert sorted(row.id for row in table.read().collect()) == list(range(-1, 30))
    assert ["earlier_run" in directory for directory in table.superseded()] == [True]


def test_appending_replayed_batch_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for label, num_rows in (("first", 2), ("second", 3), ("second", 3)):
        table.append(spark.range(num_rows), label)
    assert (table.read().count(), len(table.superseded())) == (5, 1)


@pytest.mark.parametrize("fold_every", [2, 32])
def test_upserts_insert_update_and_delete_with_or_without_compaction(
    spark, tmp_path, fold_every
):
    table = KeyedTable(spark, str(tmp_path), ["id"], fold_every)
    table.replace(
        create_small_dataframe(
            spark, [(1, "kept"), (2, "old"), (3, "doomed")], KEY_VALUE_SCHEMA
        )
    )
    initial_df = table.read()
    table.upsert(
        create_small_dataframe(spark, [(2, "newer"), (4, "added")], KEY_VALUE_SCHEMA)
    )
    tombstone_schema = f"{KEY_VALUE_SCHEMA}, {DELETED} boolean"
    table.upsert(
        create_small_dataframe(
            spark, [(2, None, False), (3, "", True)], tombstone_schema
        )
    )
    table.upsert(create_small_dataframe(spark, [(4, "changed")], KEY_VALUE_SCHEMA))
    assert dict(table.read().collect()) == {1: "kept", 2: None, 4: "changed"}
    assert_same_rows(table.first_snapshot(), initial_df)
    compacted_dirs = [commit.folder for commit in table.commits()[1:3]]
    assert table.superseded() == (compacted_dirs if fold_every == 2 else [])


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], fold_every=1)
    table.replace(
        spark.range(20_000).withColumn("value", F.md5(F.col("id").cast("string")))
    )
    table.upsert(create_small_dataframe(spark, [(2, "changed")], KEY_VALUE_SCHEMA))
    assert len(table.commits()) == 2
    for version in range(6):
        table.upsert(
            create_small_dataframe(spark, [(3, f"version {version}")], KEY_VALUE_SCHEMA)
        )
        table.tidy()
    assert [commit.label for commit in table.commits()].count("snapshot") == 1
    assert len(table.commits()) <= 4
    assert dict(table.read().where("id IN (2, 3)").collect()) == {
        2: "changed",
        3: "version 5",
    }


def test_scratch_files_use_checkpoint_dir_and_temp_tables_are_removed(spark, tmp_path):
    allow_core_overrides = overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    with allow_core_overrides, overridden(
        spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    ):
        assert scratch.materialize(spark.range(3)).count() == 3
        assert list(tmp_path.glob("*/rdd-*"))
        with scratch.temporary_tables(spark) as write_temp_table:
            assert write_temp_table(spark.range(3)).count() == 3
            assert list(tmp_path.rglob("*.parquet"))
        assert not list(tmp_path.rglob("*.parquet"))


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
