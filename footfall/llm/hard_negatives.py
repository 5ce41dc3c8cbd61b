"""Hard negatives for contrastive training: rows with another label scoring just below a positive.

Vectors are quantised, so scores are integers and every comparison is exact. Each row is stored with
its norm and its angles to a few reference directions, which bound its score with any anchor (see
``angles``). A tiled search then runs in two passes: within the anchor's label for positives, and
over all rows for negatives. A row is scored only if its bounds overlap a target score window.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.llm.angles import Located, angles_to
from footfall.llm.batches import list_array_to_matrix, map_slices, matrix_to_list_array
from footfall.llm.steps import Materialiser, materialise_result, working_tables
from footfall.llm.tiles import map_tiles
from footfall.llm.vectors import (
    sample_by_hash,
    is_finite,
    get_max_dimension,
    to_padded_matrix,
    fit_spherical_kmeans,
)

_PROJECTED_SCHEMA = "id long, label string, anchor boolean, vector array<long>, norm double, angles array<float>"
_HIT_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, id long, score long"
)
_HIT_COLUMNS = [column.split()[0] for column in _HIT_SCHEMA.split(", ")]

# Below these norms, inner products and their partial sums fit in 32 and 64 bits respectively.
_MAX_INT32_NORM = 46_000
_MAX_INT64_NORM = 3e9


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria and performance settings for hard negative mining.

    Each component x is quantised to ``floor(scale * x)``. Each anchor gets its top ``positives``,
    and each positive the top ``negatives`` scoring between ``low`` and ``high`` times its score.
    The other fields only affect performance: ``references`` directions are fitted on a hash-based
    sample of ``sample_rows`` rows, and a tile holds ``tile_bytes`` each of anchors and of rows.
    """

    positives: int = 5
    negatives: int = 5
    low: float = 0.8
    high: float = 1.0
    scale: float = 256.0
    references: int = 16
    sample_rows: int = 2_000
    tile_bytes: int = 32 << 20

    def __post_init__(self):
        if min(self.positives, self.negatives, self.references, self.sample_rows) < 1:
            raise ValueError(
                "positives, negatives, references and sample_rows must be positive"
            )
        if not (self.low <= self.high and self.scale > 0 and self.tile_bytes > 0):
            raise ValueError(
                "low must not exceed high, and scale and tile_bytes must be positive"
            )

    def window(self, positive_score: Column) -> list[Column]:
        """Return the ``lowest`` and ``highest`` integer scores allowed for a negative."""

        def floor_scaled_score(ratio: float) -> Column:
            fraction = Fraction(ratio).limit_denominator(10**6)
            scaled = positive_score.cast("decimal(20, 0)") * fraction.numerator
            return (
                scaled - F.pmod(scaled, F.lit(fraction.denominator))
            ) / fraction.denominator

        bounds = {
            "lowest": -floor_scaled_score(-self.low),
            "highest": floor_scaled_score(self.high),
        }
        return alias_columns(
            **{name: bound.cast("long") for name, bound in bounds.items()}
        )


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets for the ``rows`` (``vec_id``, ``label``, ``embedding``) matching ``is_anchor``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Positives are other rows with the anchor's label; negatives have a different
    label. Ranking is by descending score, then ascending id. A positive produces no rows if its
    score window has no negatives, or if it scores below zero and ``low`` is less than ``high``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest label and
    vector, and an id is an anchor if any of its rows is. Other columns are ignored and empty input
    returns no rows. Raises an error if a norm is large enough for a score to overflow 64 bits.
    """
    with working_tables(rows.sparkSession) as materialise:
        projected = _project_vectors(
            materialise(_quantise_embeddings(rows, is_anchor, config.scale)),
            config,
            materialise,
        )
        total_bytes = projected.agg(F.sum("weight")).first()[0] or 0
        # Labels with few rows share a tile, while a large label is split across several.
        n_label_groups = 1 + 2 * total_bytes // config.tile_bytes

        def search_top_k(anchors: DataFrame, n_groups: int, count: int) -> DataFrame:
            group = F.pmod(F.xxhash64("label"), F.lit(n_groups))
            sides = (side.withColumn("group", group) for side in (anchors, projected))
            hits = map_tiles(
                *sides,
                partial(_search_tile, count),
                _HIT_SCHEMA,
                config.tile_bytes,
                materialise,
            )
            rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
                F.desc("score"), "id"
            )
            ranked = hits.withColumn("rank", F.row_number().over(rank_window))
            return ranked.where(F.col("rank") <= count)

        anchors = projected.where("anchor")
        score_window = F.struct("id", "score", *config.window(F.col("score")))
        score_windows = (
            search_top_k(anchors, n_label_groups, config.positives)
            .groupBy("anchor_id")
            .agg(F.collect_list(score_window))
            .toDF("id", "windows")
        )
        negatives = search_top_k(
            materialise(anchors.join(score_windows, "id")), 1, config.negatives
        )
        return materialise_result(
            negatives.select(
                *("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id")),
                *("positive_score", F.col("score").alias("negative_score")),
            )
        )


def _quantise_embeddings(rows: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    content = F.struct("label", vector.alias("vector"))
    is_valid = (
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite(F.col("embedding"))
    )
    return (
        rows.where(is_valid)
        .select(
            *alias_columns(
                id=F.col("vec_id").cast("long"), content=content, anchor=is_anchor
            )
        )
        .groupBy("id")
        .agg(*alias_columns(content=F.min("content"), anchor=F.count_if("anchor") > 0))
        .select("id", "anchor", "content.*")
        .withColumn("label", F.col("label").cast("string"))
    )


def _project_vectors(
    rows: DataFrame, config: MiningConfig, materialise: Materialiser
) -> DataFrame:
    """Add each row's ``norm``, reference ``angles`` and ``weight`` (estimated bytes in a tile)."""
    dim = max(get_max_dimension(rows, "vector"), 1)
    sample = sample_by_hash(rows, "id", config.sample_rows).select("vector").toArrow()
    references = fit_spherical_kmeans(
        to_padded_matrix(sample["vector"], dim, np.float64), config.references
    )

    def project_batch(batch: pa.RecordBatch) -> dict:
        vectors = to_padded_matrix(batch["vector"], dim, np.int64)
        norms = np.linalg.norm(vectors, axis=1)
        if norms.max() >= _MAX_INT64_NORM:
            raise OverflowError("scores could pass 64 bits; choose a smaller scale")
        return {name: batch[name] for name in ("id", "label", "anchor")} | {
            "vector": matrix_to_list_array(vectors),
            "norm": norms,
            "angles": matrix_to_list_array(angles_to(references, vectors)),
        }

    row_bytes = F.lit(8 * dim + 4 * len(references) + 64)
    return materialise(
        map_slices(rows, project_batch, _PROJECTED_SCHEMA, by="vector")
    ).withColumn("weight", row_bytes)


def _unpack_vectors(rows: pa.Table) -> Located:
    norms = rows["norm"].to_numpy()
    dtype = np.int32 if norms.max() < _MAX_INT32_NORM else np.int64
    angles = np.ascontiguousarray(list_array_to_matrix(rows["angles"]).T)
    return Located(list_array_to_matrix(rows["vector"]).astype(dtype), norms, angles)


def _search_tile(count: int, anchors: pa.Table, rows: pa.Table) -> dict:
    """Find each anchor's top ``count`` negatives per window, or positives without ``windows``."""
    rows = rows.sort_by("id")
    queries = _unpack_vectors(anchors)
    candidates = _unpack_vectors(rows)
    ids = rows["id"].to_numpy()
    labels = pc.unique(anchors["label"])
    anchor_labels, row_labels = (
        pc.index_in(side["label"], labels).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    hits = [np.empty((0, len(_HIT_COLUMNS)), np.int64)]
    for anchor_idx, anchor_id in enumerate(anchors["id"].to_pylist()):
        lower, upper = candidates.score_bounds(queries, anchor_idx)
        if "windows" in anchors.column_names:
            eligible = row_labels != anchor_labels[anchor_idx]
            windows = [
                tuple(window.values())
                for window in anchors["windows"][anchor_idx].as_py()
            ]
        else:
            # Every top-k positive scores at least the k-th largest lower bound.
            eligible = (row_labels == anchor_labels[anchor_idx]) & (ids != anchor_id)
            windows = [(anchor_id, 0, _nth_largest(lower[eligible], count), np.inf)]
        overlaps = [
            (lower <= max_score) & (upper >= min_score)
            for *_, min_score, max_score in windows
        ]
        scored_indices = np.flatnonzero(eligible & np.any(overlaps, axis=0))
        scores = candidates.scores(scored_indices, queries, anchor_idx)
        for *positive, min_score, max_score in windows:
            top_k = _top_k_indices(
                scores,
                np.flatnonzero((scores >= min_score) & (scores <= max_score)),
                count,
            )
            query_cols = np.tile([anchor_id, *positive], (len(top_k), 1))
            hits.append(
                np.column_stack([query_cols, ids[scored_indices[top_k]], scores[top_k]])
            )
    return dict(zip(_HIT_COLUMNS, np.concatenate(hits).T, strict=True))


def _nth_largest(values: np.ndarray, n: int) -> float:
    return np.partition(values, -n)[-n] if len(values) >= n else -np.inf


def _top_k_indices(scores: np.ndarray, indices: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` highest-scoring ``indices``, breaking ties by input order."""
    top_indices = indices[scores[indices] >= _nth_largest(scores[indices], count)]
    return top_indices[np.argsort(-scores[top_indices], stable=True)[:count]]
