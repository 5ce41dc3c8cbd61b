"""Split windows and medians match Spark's built-ins without processing a whole group in one task."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators import windows
from footfall.operators.medians import median, cumulative_value_counts
from footfall.session import overridden, create_small_dataframe
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing, which would merge the small test data into a single block."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    values = [0.0] * 12 + [-250.0, -0.5, 0.001, 3.0, 3.01, 99.0, 1e9]
    groups = ["busy"] * 6 + ["a", "b", None]
    records = [
        (row_id, rng.choice(groups), rng.choice(values), rng.choice([None, 1, 2, 5]))
        for row_id in range(600)
    ]
    records.append((600, "alone", 1.0, None))
    return create_small_dataframe(
        spark, records, "id bigint, team string, value double, weight bigint"
    )


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("blocks", ["sampled ranges", "magnitudes", "one block"])
def test_split_window_matches_builtin_window(rows, by, blocks):
    order_by = [F.desc("value"), "id"]
    block = {
        "magnitudes": windows.log_scale_block(-F.col("value")),
        "one block": F.lit(0),
    }.get(blocks)
    actual_df = windows.split_window(
        rows,
        by,
        order_by,
        block,
        position=windows.row_number(),
        leads=windows.is_first(),
        before=windows.previous("weight"),
        so_far=windows.running_sum("weight"),
        total=windows.total("weight"),
        rank=windows.dense_rank_descending("value"),
    )
    window_spec = Window.partitionBy(*by).orderBy(*order_by)
    expected_columns = {
        "position": F.row_number().over(window_spec).cast("long"),
        "leads": F.row_number().over(window_spec) == 1,
        "before": F.lag("weight").over(window_spec),
        "so_far": F.zeroifnull(F.sum("weight").over(window_spec)),
        "total": F.sum("weight").over(Window.partitionBy(*by)),
        "rank": F.dense_rank().over(window_spec.orderBy(F.desc("value"))).cast("long"),
    }
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


def test_running_min_and_reverse_running_min_match_builtin_windows(rows):
    sparse_value = F.when(F.col("id") % 23 == 0, F.col("id") * 7 % 100)
    measures = {
        "behind": windows.running_min(sparse_value),
        "ahead": windows.reverse_running_min(sparse_value, "id"),
    }
    team_window = Window.partitionBy("team")
    sort_orders = {"behind": F.asc("id"), "ahead": F.desc("id")}
    expected_columns = {
        name: F.min(sparse_value).over(team_window.orderBy(order))
        for name, order in sort_orders.items()
    }
    actual_df = windows.split_window(rows, ["team"], ["id"], **measures)
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


def test_group_totals_are_added_to_every_row(rows):
    expected_df = rows.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("team"))
    )
    assert_same_rows(
        windows.with_group_totals(rows, ["team"], "id", total="weight"), expected_df
    )


@pytest.mark.parametrize("column", ["id", "value", "weight"])
def test_median_matches_builtin(rows, column):
    actual_df = (
        cumulative_value_counts(rows, ["team"], column)
        .groupBy("team")
        .agg(median(column).alias("mid"))
    )
    assert_same_rows(actual_df, rows.groupBy("team").agg(F.median(column).alias("mid")))


def test_single_group_of_tied_values_is_distributed_across_partitions(spark):
    tied_df = spark.range(40_000).withColumn("value", (F.col("id") < 0).cast("double"))
    ranked_df = windows.split_window(
        tied_df,
        [],
        [F.desc("value"), "id"],
        rank=windows.dense_rank_descending("value"),
    )
    partition_stats = (
        ranked_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("rank"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 20_000
    assert {rank for _, _, rank in partition_stats} == {1}


def test_range_partitioned_row_numbers_are_stable_after_partial_shuffle_output_loss(
    spark,
):
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    unsorted_df = spark.range(20_000, numPartitions=8).select(
        (F.col("id") * 7 % 20_000).alias("n")
    )
    numbered_df = windows.split_window(
        unsorted_df, [], ["n"], position=windows.row_number()
    )
    expected = {n: n + 1 for n in range(20_000)}
    assert dict(numbered_df.collect()) == expected

    # Simulate executor loss by unregistering map outputs, as the scheduler does.
    shuffle_ids = [
        *filter(tracker.containsShuffle, range(first_shuffle_id, first_shuffle_id + 20))
    ]
    for shuffle_id in shuffle_ids:
        for map_index in range(0, 8, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    assert [*map(tracker.getNumAvailableOutputs, shuffle_ids)] == [4] * 4
    assert dict(numbered_df.collect()) == expected
    assert [*map(tracker.getNumAvailableOutputs, shuffle_ids)] == [8] * 4
