"""Compare the left and right rows of each group in tiles of bounded size, for any group size.

Each side of a group is hash-partitioned, and each pair of left and right partitions forms a tile.
Rows are shuffled once per tile rather than once per row pair, and only comparison results are emitted.
"""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.llm.batches import arrow_schema
from footfall.llm.steps import Materialiser
from footfall.operators.joins import lookup_join

# Minimum target partition size. Small inputs are split more than memory requires to use all cores.
MIN_PART_BYTES = 256 << 10

CompareFn = Callable[[pa.Table, pa.Table], Mapping[str, object]]


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: CompareFn,
    ddl: str,
    part_bytes: int,
    materialise: Materialiser,
) -> DataFrame:
    """Apply ``compare`` to each tile that has rows on both sides, with output schema ``ddl``.

    Both inputs need a ``group``, an ``id`` unique within the group, and a positive ``weight`` in
    bytes. Each pair of left and right rows from the same group appears in exactly one tile. Each
    side of a tile is limited to roughly ``part_bytes``. The inputs are read twice, so they should
    be materialised.
    """
    sides = {"left": left, "right": right}
    left_weights, right_weights = (
        df.select("group", F.col("weight").alias(name)) for name, df in sides.items()
    )
    group_sizes = materialise(
        left_weights.unionByName(right_weights, allowMissingColumns=True)
        .groupBy("group")
        .agg(F.count("*").alias("n_rows"), *(F.sum(name).alias(name) for name in sides))
        .dropna()
    )
    total_bytes = group_sizes.agg(F.sum(F.greatest(*sides))).first()[0] or 0
    bytes_per_core = -(
        -total_bytes // left.sparkSession.sparkContext.defaultParallelism
    )
    target_bytes = min(part_bytes, max(bytes_per_core, MIN_PART_BYTES))

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        n_parts = {name: F.ceil(F.col(name) / target_bytes) for name in sides}
        tiled_df = (
            lookup_join(sides[side], group_sizes, "group")
            .withColumn(f"{side}_part", F.pmod(F.xxhash64("id"), n_parts[side]))
            .withColumn(
                f"{other_side}_part",
                F.explode(F.sequence(F.lit(0), n_parts[other_side] - 1)),
            )
            .drop("n_rows", "weight", *sides)
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        return tiled_df.toDF(*tiled_df.columns).groupBy(
            "group", "left_part", "right_part"
        )

    schema = arrow_schema(ddl)

    def compare_tile(left_part: pa.Table, right_part: pa.Table) -> pa.Table:
        if not len(left_part) or not len(right_part):
            return schema.empty_table()
        return pa.Table.from_pydict(compare(left_part, right_part), schema)

    return (
        group_by_tile("left", "right")
        .cogroup(group_by_tile("right", "left"))
        .applyInArrow(compare_tile, ddl)
    )
