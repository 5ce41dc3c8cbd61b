import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import neighbours, queries
from footfall.llm.hnsw import Graph
from footfall.llm.neighbours import build_index, search_index
from footfall.session import create_small_dataframe
from tests.llm.corpora import read, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    rows: list[tuple[int, list[float]]], every: int
) -> dict[tuple[int, int], float]:
    ids, vectors = map(np.array, zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    neighbour_scores = {}
    for query in np.flatnonzero(ids % every == 0):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        top_k = [row for row in np.lexsort((ids, -scores)) if row != query][:5]
        neighbour_scores |= {(ids[query], ids[row]): scores[row] for row in top_k}
    return neighbour_scores


def recall(actual, expected: dict) -> float:
    actual = index_by_key(actual, "query_id", "vec_id")
    assert len(actual) == len(expected)
    hits = actual.keys() & expected.keys()
    assert all(
        actual[pair]["score"] == pytest.approx(expected[pair], abs=1e-12)
        for pair in hits
    )
    return len(hits) / len(expected)


@pytest.mark.parametrize("spread", [0.02, 100], ids=["tight clusters", "no structure"])
def test_hnsw_search_has_high_recall(spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 48))[rng.integers(20, size=3100)]
    points = centres + spread * rng.normal(size=(3100, 48))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    index_vectors = points[100:]
    query_vectors = points[:100]
    graph = Graph.from_flat(
        index_vectors, *Graph.build(index_vectors, links=16, beam=80, seed=0).flat()
    )
    actual = graph.search(query_vectors, 128)[:, :5]
    expected = np.argsort(-query_vectors @ index_vectors.T)[:, :5]
    assert len(graph.layers) > 1
    assert (
        np.mean([len(set(a) & set(b)) for a, b in zip(actual, expected, strict=True)])
        / 5
        >= 0.97
    )


def test_search_merges_shards_and_query_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [
        (i, [1.0] * 8 if i % 3 == 0 else rng.normal(size=8).tolist())
        for i in range(1500)
    ]
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    index_df = build_index(vectors_df, shard_rows=400)
    shard_sizes = [size for (size,) in index_df.select(F.size("vec_ids")).collect()]
    assert sum(shard_sizes) == 1500 and max(shard_sizes) < 450
    neighbours_df = search_index(
        index_df, vectors_df.where("vec_id % 10 = 0"), block_rows=60
    )
    assert recall(neighbours_df, brute_force_neighbours(rows, every=10)) >= 0.99


def test_search_ranks_near_duplicate_vectors_accurately(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    vectors[:1000] = vectors[-1] + 1e-4 * vectors[:1000]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    neighbours_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id % 20 = 0 AND vec_id < 1000")
    )
    expected = {
        pair: score
        for pair, score in brute_force_neighbours(rows, 20).items()
        if pair[0] < 1000
    }
    assert recall(neighbours_df, expected) >= 0.95


def test_queries_on_clustered_data_probe_few_shards(spark, monkeypatch):
    rng = np.random.default_rng(3)
    probe_counts = []
    original_visits = neighbours._Search.visits
    vectors = rng.normal(size=(100, 16))[rng.integers(100, size=4000)]
    rows = list(enumerate((vectors + 0.15 * rng.normal(size=vectors.shape)).tolist()))
    # The only vector with the same dimension as query -10 is in a distant index cell.
    vectors_df = create_small_dataframe(
        spark, [*rows, (-10, [1.0] * 15), (-1, [-1.0] * 15)], VECTOR_SCHEMA
    )
    monkeypatch.setattr(
        neighbours._Search,
        "visits",
        lambda *args: probe_counts.append(args[2]) or original_visits(*args),
    )
    neighbours_df = search_index(
        build_index(vectors_df, shard_rows=100), vectors_df.where("vec_id % 10 = 0")
    )
    assert (
        recall(
            neighbours_df.where("query_id >= 0"), brute_force_neighbours(rows, every=10)
        )
        >= 0.97
    )
    assert neighbours_df.where("query_id < 0").select("vec_id").collect() == [(-1,)]
    assert probe_counts[0] == 41 and probe_counts[1] <= 3


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *[(0, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0]), (1, [-3.0, 4.0])] * 2,
        (1, [3.0, 4.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    )
    neighbours_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    expected = [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 0.6)]
    assert_same_rows(
        neighbours_df,
        [dict(zip(neighbours_df.columns, row, strict=True)) for row in expected],
    )


def test_nearest_neighbours_report_has_high_recall_against_brute_force(spark, shop):
    rows = [(row["vec_id"], row["embedding"]) for row in read(shop, "embeddings")]
    assert (
        recall(
            queries.nearest_neighbours(spark, shop),
            brute_force_neighbours(rows, every=50),
        )
        >= 0.95
    )
