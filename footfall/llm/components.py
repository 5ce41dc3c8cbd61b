"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps reconnect a node's neighbours to the smallest of them and never increase the edge count.
The number of steps is logarithmic in component size, and adjacency lists are never collected.
Between steps, each task contracts its partition's edges locally, which saves most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.steps import Materialiser
from footfall.operators.joins import SaltedJoin

MAX_EDGES_PER_BATCH = 500_000


def connected_components(
    input_edges: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two node id columns. Direction, duplicates, loops and nulls are ignored.
    """
    a, min_neighbour = F.col("a"), F.col("least")
    edges = input_edges.toDF("a", "b").dropna()
    while True:
        edges = materialise(edges.mapInArrow(_contract, "a long, b long"))
        neighbour_stats = materialise(
            _aggregate_neighbours(edges.union(edges.select("b", "a")))
        )
        non_roots = neighbour_stats.where(min_neighbour < a)
        if non_roots.where(min_neighbour < F.col("greatest")).isEmpty():
            return non_roots.select(a.alias("node"), min_neighbour.alias("root"))
        # After large-star, a node's number of smaller neighbours is at most its previous degree.
        join = SaltedJoin(neighbour_stats, "a")
        edges = _small_star(_large_star(edges, neighbour_stats, join), join)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(
        F.min("b").alias("least"),
        F.max("b").alias("greatest"),
        F.count("*").alias("n_rows"),
    )


def _large_star(
    edges: DataFrame, neighbour_stats: DataFrame, join: SaltedJoin
) -> DataFrame:
    joined = join(edges.toDF("b", "a"), neighbour_stats)
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(edges: DataFrame, join: SaltedJoin) -> DataFrame:
    source = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    joined = join(edges, _aggregate_neighbours(edges))
    return joined.select(source.alias("a"), F.col("least").alias("b")).distinct()


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_edges += len(batch)
        if n_edges >= MAX_EDGES_PER_BATCH:
            yield _to_star_edges(np.concatenate(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.astype(np.int64), return_inverse=True)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[root[non_roots]]})
