"""Test that salted joins match plain joins and distribute rows evenly across partitions."""

import pytest
from pyspark.sql import functions as F

from footfall.operators import joins
from footfall.session import overridden
from tests.support import assert_same_rows

NO_AQE_OR_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    join_key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1001)
    return spark.range(200_000).withColumn("key", join_key)


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with overridden(spark, NO_AQE_OR_BROADCAST):
        joined_df = joins.salted_join(
            skewed, joins.count_rows_by_key(skewed, ["key"]), "key"
        )
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 40_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    skewed, how, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = skewed.where("id < 6000")
    lookup_df = joins.count_rows_by_key(df, ["key"]).where("key < 500")
    joined_df = joins.lookup_join(df, lookup_df, "key", how=how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
