"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

Rows are partitioned into cells by nearest centroid. Large cells are hash-partitioned into several
shards, so shard size stays bounded on skewed data. Each query probes only its nearest cells, and
the per-shard results are merged. The number of probes needed depends on how clustered the data
are, and is calibrated on a sample of the queries.

The index is an ordinary table with one row per shard, which can be written, read back and searched
many times.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.llm.batches import (
    arrow_schema,
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    make_text_udf,
)
from footfall.llm.hnsw import BATCH_SIZE, Graph
from footfall.llm.steps import Materialiser, materialise_result, working_tables
from footfall.llm.vectors import (
    sample_by_hash,
    to_padded_matrix,
    fit_spherical_kmeans,
    normalize_rows,
)
from footfall.llm.words import counts_to_offsets, changes, owners, ranges
from footfall.operators.joins import count_rows_by_key, lookup_join
from footfall.operators.windows import running_sum, split_window

logger = logging.getLogger(__name__)

SAMPLE_ROWS_PER_CELL = 32
CALIBRATION_QUERIES = 200

_INDEX_SCHEMA = (
    "dimensions int, cell int, centre array<double>, shard int, vectors array<double>, "
    "neighbours array<int>, layer_sizes array<long>, vec_ids array<long>, id_bounds array<long>"
)
_HIT_SCHEMA = "query_id long, vec_id long, score double, probe int"
_CELL_KEYS = ("dimensions", "cell")
_SINGLE_CELL_CENTROIDS = np.zeros((1, 1))


def build_index(
    vectors: DataFrame,
    shard_rows: int = 10_000,
    links: int = 16,
    beam: int = 80,
    sample_rows: int = 32_768,
) -> DataFrame:
    """Build an index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    A row is skipped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions go to separate shards and are never
    compared. Duplicate vectors in a shard share one node, which lists all their ids.

    Centroids are fitted on a hash-based sample of at most ``sample_rows`` rows. There is one
    centroid per ``shard_rows`` rows, capped at ``sample_rows // SAMPLE_ROWS_PER_CELL``. ``links``
    (edges per node) and ``beam`` (beam width during construction) trade build time for recall.
    """
    if min(shard_rows, sample_rows) < 1 or not 2 <= links <= beam:
        raise ValueError(
            "shard_rows and sample_rows must be positive, and links from 2 to beam"
        )
    with working_tables(vectors.sparkSession) as materialise:
        rows = materialise(_filter_valid_vectors(vectors).distinct())
        centres = _fit_centroids(rows, shard_rows, sample_rows)
        rows = materialise(rows.withColumn("cell", _nearest_cells(centres, 1)[0]))
        cell_sizes = count_rows_by_key(rows, _CELL_KEYS).withColumn(
            "parts", F.ceil(F.col("n_rows") / shard_rows)
        )
        cells = materialise(
            split_window(cell_sizes, [], _CELL_KEYS, end=running_sum("parts"))
        )
        shard_id = (
            F.col("end") - 1 - F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts"))
        )
        sharded = lookup_join(rows, cells, *_CELL_KEYS).withColumn(
            "shard", shard_id.cast("int")
        )
        partitioned = sharded.repartitionById(
            cells.agg(F.max("end")).first()[0] or 1, "shard"
        )
        build = partial(_build_shard, centres, links, beam, arrow_schema(_INDEX_SCHEMA))
        return materialise_result(
            partitioned.groupBy("shard").applyInArrow(
                lambda group: build(group), _INDEX_SCHEMA
            )
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int = 128,
    block_rows: int = 20_000,
    coverage: float = 0.99,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns as the indexed vectors, and self-matches are excluded by id.
    The score is the cosine similarity of the original vectors in double precision; ties go to the
    smaller id. Results are deduplicated by id, keeping the best score. Queries are sent to each
    shard in blocks of about ``block_rows``, and a wider ``beam`` improves recall.

    To calibrate the number of probes, up to ``CALIBRATION_QUERIES`` queries first search every
    shard. All queries then probe as many cells as were needed to find a fraction ``coverage`` of
    those neighbours; a coverage of 1 probes all cells. A query with fewer than ``k`` results falls
    back to all cells. Other columns are ignored, and an empty index or query set returns no rows.
    """
    if k < 1 or not 0 < coverage <= 1:
        raise ValueError("k must be positive and coverage in (0, 1]")
    with working_tables(index.sparkSession) as materialise:
        valid_queries = materialise(_filter_valid_vectors(queries).distinct())
        search = _Search(index, k, max(beam, k + 1), block_rows, materialise)
        n_probes = n_cells = len(search.centres)
        if coverage < 1 and n_cells > 1:
            sample = sample_by_hash(valid_queries, "vec_id", CALIBRATION_QUERIES)
            [probe_quantile] = (
                search(sample, n_cells).agg(F.percentile("probe", coverage)).first()
            )
            n_probes = (
                n_cells if probe_quantile is None else math.ceil(probe_quantile) + 1
            )
        logger.info("each query visits %d of %d cells", n_probes, n_cells)
        hits = search(valid_queries, n_probes)
        if n_probes < n_cells:
            hits = materialise(hits)
            complete_ids = hits.where(F.col("rank") == k).select("query_id")
            fallback_queries = materialise(
                valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            if not fallback_queries.isEmpty():
                hits = hits.join(complete_ids, "query_id").union(
                    search(fallback_queries, n_cells)
                )
        return materialise_result(hits.drop("probe"))


class _Search:
    """Routes queries to the shards of their nearest cells and merges the per-shard results."""

    def __init__(
        self,
        index: DataFrame,
        k: int,
        beam: int,
        block_rows: int,
        materialise: Materialiser,
    ):
        self.index = index
        self.k = k
        self.beam = beam
        self.block_rows = block_rows
        self.keep = materialise
        cell_aggs = alias_columns(
            first=F.min("shard"), last=F.max("shard"), centre=F.first("centre")
        )
        self.cells = materialise(index.groupBy(*_CELL_KEYS).agg(*cell_aggs))
        centroid_table = (
            self.cells.groupBy("cell").agg(F.first("centre").alias("centre")).toArrow()
        )
        self.centres = (
            list_array_to_matrix(centroid_table["centre"])
            if len(centroid_table)
            else _SINGLE_CELL_CENTROIDS
        )
        self.numbers = F.lit(centroid_table["cell"].to_pylist() or [0])

    def __call__(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Return the top-k neighbours, each with the zero-based ``probe`` that found it."""
        probes = self.keep(self.visits(queries, n_probes))
        n_blocks = F.ceil(F.col("n_rows") / self.block_rows)
        cells = self.keep(
            count_rows_by_key(probes, _CELL_KEYS).join(
                self.cells.drop("centre"), list(_CELL_KEYS)
            )
        )
        shard_queries = lookup_join(probes, cells, *_CELL_KEYS).select(
            *(
                "vec_id",
                "embedding",
                "probe",
                F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block"),
            ),
            F.explode(F.sequence("first", "last")).alias("shard"),
        )
        block_id = F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
        shard_replicas = lookup_join(self.index, cells, *_CELL_KEYS).withColumn(
            "block", block_id
        )
        search = partial(_search_shard, self.k, self.beam, arrow_schema(_HIT_SCHEMA))
        cogrouped = shard_replicas.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return (
            cogrouped.applyInArrow(
                lambda shard, block: search(shard, block), _HIT_SCHEMA
            )
            .groupBy("query_id", "vec_id")
            .agg(*alias_columns(score=F.max("score"), probe=F.max_by("probe", "score")))
            .select("query_id", rank, "vec_id", "score", "probe")
            .where(F.col("rank") <= self.k)
        )

    def visits(self, queries: DataFrame, n_probes: int) -> DataFrame:
        routed = queries.withColumn("nearest", _nearest_cells(self.centres, n_probes))
        probes = routed.select(
            *queries.columns, F.posexplode("nearest").alias("probe", "cell")
        )
        return probes.withColumn("cell", F.get(self.numbers, "cell"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        embedding.alias("embedding"),
        F.size(embedding).alias("dimensions"),
    )


def _fit_centroids(rows: DataFrame, shard_rows: int, sample_rows: int) -> np.ndarray:
    n_rows, max_dimensions = rows.agg(F.count("*"), F.max("dimensions")).first()
    n_cells = min(math.ceil(n_rows / shard_rows), sample_rows // SAMPLE_ROWS_PER_CELL)
    if n_cells < 2:
        return _SINGLE_CELL_CENTROIDS
    sample_size = min(sample_rows, SAMPLE_ROWS_PER_CELL**2 * n_cells)
    sample = sample_by_hash(rows, "vec_id", sample_size).select("embedding").toArrow()
    centres = fit_spherical_kmeans(
        _rescale_embeddings(sample["embedding"], max_dimensions), n_cells
    )
    return centres if len(centres) else _SINGLE_CELL_CENTROIDS


def _nearest_cells(centres: np.ndarray, n_cells: int) -> Column:
    """Return the indices of the ``n_cells`` centroids nearest to each ``embedding``."""

    def find_nearest(embeddings: pa.Array) -> pa.Array:
        similarities = _rescale_embeddings(embeddings, centres.shape[1]) @ centres.T
        return matrix_to_list_array(
            np.argsort(-similarities, stable=True)[:, :n_cells].astype(np.int32)
        )

    return make_text_udf(find_nearest, "array<int>")(F.col("embedding"))


def _rescale_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Scale vectors by powers of two in float64, so squares stay in range and cosines are unchanged."""
    vectors = to_padded_matrix(embeddings, dimensions or len(embeddings[0]), np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return normalize_rows(vectors).astype(np.float32)


def _build_shard(
    centres: np.ndarray, links: int, beam: int, schema: pa.Schema, rows: pa.Table
) -> pa.Table:
    shard_id = rows["shard"][0].as_py()
    ids = rows["vec_id"].to_numpy()
    unique_vectors, inverse = np.unique(
        _rescale_embeddings(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(shard_id).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    node_ids = np.argsort(permutation)[inverse]
    neighbours, layer_sizes = Graph.build(
        _normalise_vectors(vectors), links, beam, seed=shard_id
    ).flat()
    arrays = vectors.ravel(), neighbours, layer_sizes, ids[np.lexsort((ids, node_ids))]
    graph_columns = [
        to_list_array(values, [0, len(values)])
        for values in (*arrays, counts_to_offsets(np.bincount(node_ids)))
    ]
    cell = rows["cell"][0].as_py()
    return pa.table(
        [rows["dimensions"][:1], [cell], [centres[cell]], [shard_id], *graph_columns],
        schema,
    )


def _search_shard(
    k: int, beam: int, schema: pa.Schema, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(shard) or not len(block):
        return schema.empty_table()
    vectors, neighbours, layer_sizes, vec_ids, id_bounds = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "layer_sizes", "vec_ids", "id_bounds")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = Graph.from_flat(
        _normalise_vectors(vectors), neighbours, layer_sizes.tolist()
    )
    norms = np.linalg.norm(vectors, axis=1)
    ids_per_node = np.minimum(np.diff(id_bounds), k + 1)

    def search_batch(batch: pa.Table) -> pa.Table:
        queries = _rescale_embeddings(batch["embedding"])
        query_ids = batch["vec_id"].to_numpy()
        candidates = graph.search(_normalise_vectors(queries), beam)
        dots = np.column_stack(
            [(vectors[nodes] * queries).sum(axis=1) for nodes in candidates.T]
        )
        cosines = dots / (np.linalg.norm(queries, axis=1)[:, None] * norms[candidates])
        counts = np.where(candidates >= 0, ids_per_node[candidates], 0).ravel()
        ids = vec_ids[ranges(id_bounds[candidates.ravel()], counts)]
        candidate_indices = owners(counts)
        query_indices = candidate_indices // candidates.shape[1]
        scores = cosines.ravel()[candidate_indices]
        top_k = _top_k_rows(
            query_indices, ids, scores, ids != query_ids[query_indices], k
        )
        probes = batch["probe"].take(query_indices[top_k])
        return pa.table(
            [query_ids[query_indices[top_k]], ids[top_k], scores[top_k], probes], schema
        )

    return pa.concat_tables(
        search_batch(block.slice(offset, BATCH_SIZE))
        for offset in range(0, len(block), BATCH_SIZE)
    )


def _top_k_rows(
    query_indices: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    eligible: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the row indices of each query's top ``k`` eligible ids, keeping each id's best score."""
    rows = np.lexsort((-scores, ids, query_indices))
    rows = rows[eligible[rows] & (changes(query_indices[rows]) | changes(ids[rows]))]
    rows = rows[np.lexsort((ids[rows], -scores[rows], query_indices[rows]))]
    return rows[ranges(0, np.bincount(query_indices[rows])) < k]
