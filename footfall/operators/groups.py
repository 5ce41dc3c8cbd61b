"""Process groups of rows, such as sessions or users, with one shuffle and bounded partitions.

Aggregating by a nearly unique key, such as an event key, gains nothing from map-side partial
aggregation, yet holds a whole input split in memory to attempt it. Each coarser aggregation then
shuffles the rows again. Repartitioning by the group key first avoids both. A row count determines
the number of partitions and finds hot keys too large for one task, which are not repartitioned.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import MAX_HOT_KEYS, count_rows_by_key

ROWS_PER_TASK = 500_000
BUSY_ROWS = 100_000

GatherFn = Callable[[DataFrame], DataFrame]
PlanFn = Callable[[GatherFn], DataFrame]


class SkewAwareGroups:
    """Groups ``rows`` by ``keys``. Group sizes only affect load balancing, never the result.

    If a plan expands each repartitioned row into several ``copies``, the target number of input
    rows per partition shrinks by that factor.
    """

    def __init__(self, rows: DataFrame, *keys: str, copies: int = 1):
        key_hash = F.xxhash64(*keys)
        key_counts = count_rows_by_key(rows.select(key_hash.alias("key")), ["key"])
        hot_key = F.when(F.col("n_rows") > BUSY_ROWS, F.col("key"))
        rollup = (
            key_counts.withColumn("key", hot_key)
            .rollup("key")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        top_counts = rollup.orderBy(F.desc("n_rows")).take(MAX_HOT_KEYS)
        hot_keys = [key for key, _ in top_counts if key is not None]
        total_rows = top_counts[0].n_rows if top_counts else 0
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._keys = keys
        self._tasks = max(parallelism, total_rows * copies // ROWS_PER_TASK + 1)
        self.is_busy = key_hash.isin(hot_keys) if hot_keys else None

    def each(self, plan: PlanFn, if_busy: PlanFn | None = None) -> DataFrame:
        """Apply ``plan`` to all groups. It must process each group independently.

        The plan receives a function to apply to each of its inputs. That function repartitions
        regular groups by key and leaves hot-key rows spread across partitions. If the plan would
        move a whole group into one task, pass an alternative plan for hot keys as ``if_busy``.
        """
        if self.is_busy is None:
            return plan(self._gathered)
        regular_df = plan(lambda rows: self._gathered(rows.where(~self.is_busy)))
        return regular_df.unionByName(
            (if_busy or plan)(lambda rows: rows.where(self.is_busy))
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._tasks, *self._keys)
