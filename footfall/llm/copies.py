"""Map documents to nodes, one per distinct shingle set, and components back to documents.

Exact duplicates collapse into a single node, so they are never compared with each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.steps import Materialiser
from footfall.operators.joins import SaltedJoin, lookup_join

SET_SCHEMA = "doc_id long, doc_key long, n_shingles long, set_key binary"


def doc_identity() -> Column:
    return F.struct("doc_id", "doc_key").alias("identity")


def deduplicate_sets(
    df: DataFrame, materialise: Materialiser, *passthrough_cols: str
) -> DataFrame:
    """Return one ``node`` per distinct non-empty set, with its ``n_rows`` and ``first`` row.

    ``df`` has the ``SET_SCHEMA`` columns. ``passthrough_cols`` must be constant within each set.
    """
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), doc_identity())
    return materialise(
        df.where(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(sort_key).alias("first"),
            *(F.first(name).alias(name) for name in passthrough_cols),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def get_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``text`` for a materialised subset of ``deduplicate_sets`` output."""
    lookup = nodes.select("first.identity", "node", "n_rows")
    matched = lookup_join(texts.select(doc_identity(), "text"), lookup, "identity")
    return matched.select("node", "text").dropDuplicates(["node"])


def merged(labels: DataFrame, edges: DataFrame, materialise: Materialiser) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated ``labels``."""
    roots = connected_components(edges, materialise).toDF("component", "root")
    joined = SaltedJoin.sized_by(labels, "component")(labels, roots, "left")
    return materialise(
        joined.withColumn("component", F.coalesce("root", "component")).drop("root")
    )


def with_canonical_docs(
    df: DataFrame, nodes: DataFrame, labels: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Add ``winner``, the identity of each row's canonical document (null if it has no duplicates).

    ``labels`` must assign a ``component`` to at least every ``node`` that has an edge.
    """
    group_members = materialise(
        nodes.join(labels.select("node", "component"), "node", "left")
        .where(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .select(
            "set_key",
            "n_rows",
            "first",
            F.coalesce("component", "node").alias("component"),
        )
    )
    canonical_docs = materialise(
        group_members.groupBy("component").agg(
            F.min("first")["identity"].alias("winner"), F.count("*").alias("n_rows")
        )
    )
    canonical_by_set = SaltedJoin(canonical_docs, "component")(
        group_members, canonical_docs.drop("n_rows")
    )
    return SaltedJoin(group_members, "set_key")(
        df, canonical_by_set.select("set_key", "winner"), "left"
    )
