"""Salted and broadcast joins that keep partitions balanced when join keys are skewed."""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 1_000
MAX_SALT_BUCKETS = 65_536
MAX_HOT_KEYS = 20_000
BROADCAST_BYTES = 64 << 20

_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


class SaltedJoin:
    """Joins rows to a table with one row per key, spreading hot keys across salt buckets.

    ``key_counts`` holds the ``keys`` and their ``n_rows``. Only the hashes of the ``MAX_HOT_KEYS``
    most frequent keys are collected and inlined in the plan; any other key has less than
    ``1 / MAX_HOT_KEYS`` of the rows and needs no salt. The counts only affect load balancing, never
    the result. Null keys never match.
    """

    def __init__(self, key_counts: DataFrame, *keys: str):
        types = dict(key_counts.dtypes)
        typed_keys = ", ".join(f"CAST({key} AS {types[key]})" for key in keys)
        key_hash = f"xxhash64({typed_keys})"
        hot_keys = key_counts.where(F.col("n_rows") > ROWS_PER_SALT_BUCKET).selectExpr(
            key_hash, "n_rows"
        )
        hashes_by_bucket_count = defaultdict(list)
        for hash_value, n_rows in hot_keys.orderBy(F.desc("n_rows")).take(MAX_HOT_KEYS):
            n_buckets = min(
                1 << (n_rows // ROWS_PER_SALT_BUCKET).bit_length(), MAX_SALT_BUCKETS
            )
            hashes_by_bucket_count[n_buckets].append(f"{hash_value}L")
        # Bucket counts are powers of two, so a few set lookups cover all the hot keys.
        cases = (
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hashes_by_bucket_count.items()
        )
        self._keys = list(keys)
        self._lanes: Column | None = None
        if hashes_by_bucket_count:
            self._lanes = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

    @classmethod
    def sized_by(cls, rows: DataFrame, *keys: str) -> "SaltedJoin":
        """Build a salted join from the key frequencies in ``rows``, reading only the key columns."""
        return cls(count_rows_by_key(rows, keys), *keys)

    def __call__(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self._lanes is None:
            return rows.join(table, self._keys, how)
        # Derive the salt from the row's content so partitioning is deterministic on task retries.
        salt = F.hash(
            *(
                name
                for name, dtype in rows.dtypes
                if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
            )
        )
        salted_df = rows.withColumn("_lane", F.pmod(salt, self._lanes))
        replicated_df = table.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), self._lanes - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, "_lane"], how).drop("_lane")


def salted_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Run a ``SaltedJoin`` against a materialized table that already has ``n_rows`` per key."""
    return SaltedJoin(table, *keys)(rows, table, how)


def lookup_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, otherwise fall back to ``salted_join``."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, *keys, how=how)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's size as JSON is within ``BROADCAST_BYTES``."""
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def count_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def skew_aware_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table like ``lookup_join``, but compute key counts from ``rows``."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return SaltedJoin.sized_by(rows, *keys)(rows, table, how)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, a materialized table of distinct join keys."""
    return skew_aware_join(rows, keys, *keys.columns, how="left_semi")
