"""Candidate pair generation from LSH band buckets, avoiding all-pairs joins on large buckets.

The functions take the members of the buckets that still span several components: ``bucket``,
``n_rows`` (the bucket size), ``node``, ``component`` and ``pivot`` (the most central member).
A pair is ``left`` and ``right``, two structs of ``node`` and ``component``. Nodes in the same
component are never paired, as an edge between them would be redundant.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.llm.steps import Materialiser
from footfall.operators.joins import salted_join

SMALL_BUCKET = 16


def best_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its buckets' most central pivot. This resolves most duplicate groups."""
    best_pivots = members.groupBy("node", "component").agg(
        F.max("pivot").alias("pivot")
    )
    return _cross_component_pairs(
        best_pivots, _endpoint_struct(), _endpoint_struct("pivot.")
    )


def bucket_pairs(members: DataFrame) -> DataFrame:
    """Return cross-component pairs: all pairs in small buckets, member-to-pivot in large ones."""
    small_buckets = members.where(~is_large_bucket())
    all_pairs = (
        small_buckets.alias("a")
        .join(small_buckets.alias("b"), "bucket")
        .where("a.node < b.node")
    )
    pivot_pairs = _cross_component_pairs(
        members.where(is_large_bucket()), _endpoint_struct(), _endpoint_struct("pivot.")
    )
    return (
        _cross_component_pairs(
            all_pairs, _endpoint_struct("a."), _endpoint_struct("b.")
        )
        .union(pivot_pairs)
        .distinct()
    )


def is_large_bucket() -> Column:
    return F.col("n_rows") > SMALL_BUCKET


def compute_max_partner_sizes(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``node`` with its ``size`` and ``reach``, the maximum size of a matching set.

    ``shingles`` has ``node``, ``size`` and one ``shingle`` per row. Only shingles shared with
    another node can be in an intersection, which bounds the union at the Jaccard ``threshold``.
    """
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unshared_counts = shingle_counts.where("n = 1").groupBy("node").count()
    n_shared = F.col("size") - F.zeroifnull("count")
    numerator, denominator = threshold.as_integer_ratio()
    max_partner_size = (
        F.floor(n_shared * (numerator + denominator) / numerator) - F.col("size")
    ).alias("reach")
    sizes = shingles.select("node", "size").distinct()
    return sizes.join(unshared_counts, "node", "left").select(
        "node", "size", max_partner_size
    )


def filter_by_partner_size(
    members: DataFrame, max_partner_sizes: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Return ``bucket`` and ``node`` for members whose size bounds allow a match in that bucket.

    Pages that only share boilerplate have a maximum partner size below their own and are pruned.
    """
    with_sizes = materialise(
        members.select("bucket", "node").join(max_partner_sizes, "node")
    )
    bucket_aggs = alias_columns(
        n_rows=F.count("*"), smallest=F.min("size"), farthest=F.max("reach")
    )
    with_stats = salted_join(
        with_sizes,
        materialise(with_sizes.groupBy("bucket").agg(*bucket_aggs)),
        "bucket",
    )
    return with_stats.where("smallest <= reach AND size <= farthest").select(
        "bucket", "node"
    )


def _endpoint_struct(prefix: str = "") -> Column:
    return F.struct(
        *(F.col(prefix + name).alias(name) for name in ("node", "component"))
    )


def _cross_component_pairs(df: DataFrame, left: Column, right: Column) -> DataFrame:
    pairs = df.select(left.alias("left"), right.alias("right"))
    return pairs.where(F.col("left.component") != F.col("right.component"))
