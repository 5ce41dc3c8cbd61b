"""Exact, distributed percentile bootstrap of the mean.

A resample is one multinomial draw of counts over the distinct values, so the cost scales with the
number of distinct values rather than rows. Each group's values are hash-partitioned into shards of
bounded size. Using shared seeds, each shard computes how many of a resample's draws it receives
and samples that many from its own values. The partial sums add up to a true resample with
replacement, although no task sees the whole group.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.exact import amount_sum, ratio
from footfall.functions.proportions import DEFAULT_ALPHA
from footfall.operators.windows import full_frame

VALUES_PER_SHARD = 4096
RESAMPLES_PER_BATCH = 500


def bootstrap_mean_intervals(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    n_resamples: int = 5000,
    alpha: float = DEFAULT_ALPHA,
    seed: int = 42,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Compute ``ci_low`` and ``ci_high`` for each group's mean from the value counts in ``copies``.

    Results are deterministic for the same values and seed, regardless of row order or partitioning.
    """
    if n_resamples < 1 or not 0 < alpha < 1:
        raise ValueError(
            f"cannot take a {1 - alpha:.0%} interval from {n_resamples} resamples"
        )
    batch_starts = F.explode(F.lit(list(range(0, n_resamples, RESAMPLES_PER_BATCH))))
    shard_batches = (
        _build_shards(
            histogram.dropna(subset=value_col), group_col, value_col, values_per_shard
        ).withColumn("first", batch_starts)
        # Rows are few but expensive to process, so balance partitions by row count, not data size.
        .repartition(histogram.sparkSession.sparkContext.defaultParallelism)
    )
    partial_sums = _resampled_sums(
        F.struct(
            "values",
            "copies",
            "shard",
            "shard_sizes",
            F.least(n_resamples - F.col("first"), F.lit(RESAMPLES_PER_BATCH)).alias(
                "resamples"
            ),
            F.xxhash64(F.lit(seed), group_col, "first").alias("seed"),
        )
    )
    mean = ratio(amount_sum("part"), F.sum("size"))
    resample_means = (
        shard_batches.withColumns(
            {"least": F.array_min("values"), "most": F.array_max("values")}
        )
        .select(
            group_col,
            "first",
            "size",
            "least",
            "most",
            F.posexplode(partial_sums).alias("offset", "part"),
        )
        .groupBy(group_col, "first", "offset")
        .agg(F.greatest(F.least(mean, F.max("most")), F.min("least")).alias("mean"))
    )
    bounds = F.percentile("mean", [alpha / 2, 1 - alpha / 2])
    return resample_means.groupBy(group_col).agg(
        *alias_columns(ci_low=bounds[0], ci_high=bounds[1])
    )


def _build_shards(
    histogram: DataFrame, group_col: str, value_col: str, values_per_shard: int
) -> DataFrame:
    """Return one row per shard with its values, counts, index and its group's shard sizes."""
    shard_counts = histogram.groupBy(F.col(group_col).alias("_group")).agg(
        F.ceil(F.count("*") / values_per_shard).alias("shards")
    )
    entries = F.sort_array(F.collect_list(F.struct(value_col, "copies")))
    group_window = Window.partitionBy(group_col).orderBy("bucket")
    return (
        histogram.join(shard_counts, F.col(group_col).eqNullSafe(F.col("_group")))
        .groupBy(group_col, F.pmod(F.xxhash64(value_col), "shards").alias("bucket"))
        .agg(
            *alias_columns(
                values=entries[value_col],
                copies=entries["copies"],
                size=F.sum("copies"),
            )
        )
        .withColumn("shard", F.row_number().over(group_window) - 1)
        .withColumn(
            "shard_sizes", F.collect_list("size").over(full_frame(group_window))
        )
    )


def _resampled_sums(shards: Column) -> Column:
    """Compute each shard's partial sum for every resample in a batch.

    The UDF code is nested so it is pickled by value and executors do not need this package.
    """

    def sample_shard_draw_counts(
        sizes: np.ndarray, shard: int, n_resamples: int, seed: int
    ) -> np.ndarray:
        """Return this shard's draw count per resample, using binomial splits of the shard range.

        Each split is seeded by its range, so all shards in that range compute the same outcome.
        """
        low, high = 0, len(sizes)
        draws = np.full(n_resamples, sizes.sum())
        while high - low > 1:
            middle = (low + high) // 2
            lower_probability = sizes[low:middle].sum() / sizes[low:high].sum()
            lower_draws = np.random.default_rng([seed, low, high]).binomial(
                draws, lower_probability
            )
            if shard < middle:
                draws, high = lower_draws, middle
            else:
                draws, low = draws - lower_draws, middle
        return draws

    @F.pandas_udf("array<double>")
    def resample(batch: pd.DataFrame) -> pd.Series:
        partial_sums = []
        for row in batch.itertuples():
            seed = int(row.seed) % 2**64
            draws = sample_shard_draw_counts(
                row.shard_sizes, row.shard, row.resamples, seed
            )
            rng = np.random.default_rng([seed, row.shard, row.shard + 1])
            value_counts = rng.multinomial(draws, row.copies / row.copies.sum())
            partial_sums.append((value_counts * row.values).sum(axis=1))
        return pd.Series(partial_sums)

    return resample(shards)
