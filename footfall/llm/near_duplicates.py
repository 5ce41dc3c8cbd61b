"""Detect near-duplicate documents using MinHash LSH with sequential Bayesian verification.

1. Documents with the same shingle set collapse to one node, so exact duplicates are never compared.
2. Nodes whose signatures match in a band share a bucket.
3. Two passes generate a few candidate pairs per node from buckets that still span multiple
   components (see ``candidates``). Members of large buckets are then compared in tiles (see
   ``meetings``). Together these steps cover every pair in a bucket that could be linked.
4. Each pair's signatures are compared in batches until the posterior rules it out. The remaining
   pairs are verified on their full shingle sets, and the resulting links merge components.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.llm import candidates, copies
from footfall.llm.batches import to_list_array, map_slices
from footfall.llm.columns import pack_row, doc_key, select_keyed_docs, unpack_row
from footfall.llm.meetings import rank_by_component, find_verified_links
from footfall.llm.minhash import SequentialTest, bands_needed, compute_signatures
from footfall.llm.shingle_sets import ExactSets, hash_shingle_sets, build_set_columns
from footfall.llm.steps import Materialiser, materialise_result, working_tables
from footfall.llm.words import counts_to_offsets
from footfall.operators.joins import (
    SaltedJoin,
    count_rows_by_key,
    lookup_join,
    salted_join,
)

# Signatures store the low 16 bits of each MinHash value. A collision only adds a candidate.
_MINHASH_DTYPE = np.dtype("<u2")
_PAIR_SCHEMA = "left struct<node: long, component: long>, right struct<node: long, component: long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z
    lowercased. A shorter text has a single shingle. Sets with a Jaccard similarity of at least
    ``similarity`` are linked. LSH banding and the Bayesian test each have a false negative rate of
    at most about ``miss_probability`` at the threshold, and a far lower one for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_probability: float = 1e-6
    rows_per_band: int = 5
    batch: int = 32

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "similarity must be in (0, 1] and miss_probability in (0, 1)"
            )
        if min(self.shingle_words, self.rows_per_band, self.batch) < 1:
            raise ValueError("shingle_words, rows_per_band and batch must be positive")

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        return bands_needed(self.similarity, self.rows_per_band, self.miss_probability)

    @property
    def signature_length(self) -> int:
        return self.bands * self.rows_per_band

    def sequential_test(self) -> SequentialTest:
        length = self.signature_length
        return SequentialTest(
            length, self.batch, self.similarity, self.miss_probability
        )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals the row's own id. Texts that are null or have no words have no shingles or links.
    Duplicate rows get identical results, and rows that share only an id are evaluated on their own
    texts. ``component_id`` is null only if the component has no non-null id.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    with working_tables(docs.sparkSession) as materialise:
        rows = _group_duplicates(docs, likeness, materialise)
        component_id = F.coalesce(F.col("winner.doc_id"), F.col("doc_id"))
        is_canonical = component_id.eqNullSafe(F.col("doc_id"))
        return materialise_result(
            rows.select(
                "doc_id",
                "n_shingles",
                *alias_columns(component_id=component_id, kept=is_canonical),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """``docs`` with all its columns and exactly one row, that of the smallest id, per group.

    Null and wordless texts are each a group of their own. Of repeated rows one stays. Long texts
    are read whole, other columns pass whatever their names, and an empty table stays empty.
    """
    with working_tables(docs.sparkSession) as materialise:
        is_canonical = F.col("winner").isNull() | (
            F.col("winner") == copies.doc_identity()
        )
        rows = _group_duplicates(docs, likeness, materialise).select(
            copies.doc_identity(), is_canonical.alias("wins")
        )
        identity_counts = count_rows_by_key(rows, ["identity", "wins"])
        duplicates = materialise_result(
            identity_counts.where(~F.col("wins") | (F.col("n_rows") > 1))
        )
    keyed = pack_row(docs, doc_id=F.col("doc_id").cast("long"), doc_key=doc_key())
    keyed = keyed.select("row", copies.doc_identity())
    unique_docs = unpack_row(
        lookup_join(keyed, duplicates, "identity", how="left_anti")
    )
    repeated_canonical = duplicates.where("wins")
    if repeated_canonical.isEmpty():
        return unique_docs
    deduplicated = lookup_join(
        keyed, repeated_canonical, "identity", how="left_semi"
    ).dropDuplicates(["identity"])
    return unique_docs.union(unpack_row(deduplicated))


def _group_duplicates(
    docs: DataFrame, likeness: SimilarityConfig, materialise: Materialiser
) -> DataFrame:
    """Label each row with ``winner``, the identity of its canonical document (null if isolated)."""
    texts = select_keyed_docs(docs)
    schema = f"{copies.SET_SCHEMA}, signature binary"
    signatures = materialise(
        map_slices(texts, partial(_compute_signature_columns, likeness), schema)
    )
    nodes = copies.deduplicate_sets(signatures, materialise, "signature")
    components = _LinkSearch(texts, nodes, likeness, materialise).components()
    return copies.with_canonical_docs(
        signatures.drop("signature"), nodes, components, materialise
    )


class _LinkSearch:
    """Incrementally builds connected components over the nodes that share an LSH bucket."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        likeness: SimilarityConfig,
        materialise: Materialiser,
    ):
        self.likeness, self.keep = likeness, materialise
        band_bytes = likeness.rows_per_band * _MINHASH_DTYPE.itemsize
        buckets = F.transform(
            F.sequence(F.lit(0), F.lit(likeness.bands - 1)),
            lambda band: F.xxhash64(
                band, F.substring("signature", band * band_bytes + 1, band_bytes)
            ),
        )
        node_buckets = nodes.select("node", F.explode(buckets).alias("bucket"))
        shared_buckets = materialise(
            count_rows_by_key(node_buckets, ["bucket"]).where(F.col("n_rows") > 1)
        )
        self.members = materialise(salted_join(node_buckets, shared_buckets, "bucket"))
        # In a group of edited copies, the original falls in the largest bucket of every band.
        centrality = self.members.groupBy("node").agg(
            F.sum("n_rows").alias("centrality")
        )
        self.nodes = materialise(nodes.join(centrality, "node"))
        self.labels = self.nodes.select(
            "node", "centrality", F.col("node").alias("component")
        )
        self.texts = materialise(copies.get_node_texts(texts, self.nodes))

    def components(self) -> DataFrame:
        self._drop_settled_buckets()
        for generate_pairs in (candidates.best_pivot_pairs, candidates.bucket_pairs):
            pairs = self.keep(generate_pairs(self.members))
            if not pairs.isEmpty() and self._merge(self._verified(pairs)):
                self._drop_settled_buckets()
        large_buckets = self.members.where(candidates.is_large_bucket())
        if not large_buckets.isEmpty():
            self._merge(self._links_within(large_buckets))
        return self.labels

    def _drop_settled_buckets(self) -> None:
        labelled = self.keep(
            self.members.select("bucket", "node").join(self.labels, "node")
        )
        buckets = labelled.groupBy("bucket").agg(
            F.count("*").alias("n_rows"),
            F.max(F.struct("centrality", "node", "component")).alias("pivot"),
            (F.min("component") < F.max("component")).alias("open"),
        )
        unresolved = self.keep(buckets.where("open").drop("open"))
        self.members = self.keep(
            salted_join(labelled.drop("centrality"), unresolved, "bucket")
        )

    def _links_within(self, large_buckets: DataFrame) -> DataFrame:
        """Find linked components in large buckets, tile by tile to avoid shuffling the pairs."""
        likeness, materialise = self.likeness, self.keep
        texts = self.texts.join(large_buckets.select("node"), "node", "left_semi")
        schema = "node long, size long, shingles array<long>"
        shingle_sets = materialise(
            map_slices(texts, partial(_list_shingles, likeness), schema)
        )
        shingles = shingle_sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        max_partner_sizes = candidates.compute_max_partner_sizes(
            shingles, likeness.threshold
        )
        ranks = rank_by_component(self.labels, materialise)
        members = candidates.filter_by_partner_size(
            large_buckets, max_partner_sizes, materialise
        ).join(ranks, "node")
        members = materialise(
            members.select("node", F.col("bucket").alias("list"), "rank")
        )
        nodes = self.texts.join(self.nodes.select("node", "signature"), "node").join(
            ranks.select("node", F.col("component").alias("name")), "node"
        )
        links = find_verified_links(
            members, members, nodes, partial(_make_verifier, likeness), materialise
        )
        return links.select("a", "b").distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify the materialised candidate ``pairs`` and return the component ids of each link."""
        endpoints = pairs.select(
            F.explode(F.array("left.node", "right.node")).alias("node")
        )
        join = SaltedJoin.sized_by(endpoints, "node")
        for table, column, filter_pairs in (
            (self.nodes, "signature", _prune_pairs),
            (self.texts, "text", _verify_pairs),
        ):
            for side in ("left", "right"):
                values = table.select("node", F.col(column).alias(f"{side}_value"))
                pairs = join(pairs.withColumn("node", F.col(f"{side}.node")), values)
            pairs = map_slices(
                pairs,
                partial(filter_pairs, self.likeness),
                _PAIR_SCHEMA,
                by="left_value",
            )
        return pairs.select("left.component", "right.component").toDF("a", "b")

    def _merge(self, links: DataFrame) -> bool:
        """Merge the components connected by ``links``. Return True if there were any links."""
        links = self.keep(links)
        if links.isEmpty():
            return False
        self.labels = copies.merged(self.labels, links, self.keep)
        return True


def _compute_signature_columns(
    likeness: SimilarityConfig, docs: pa.RecordBatch
) -> dict:
    shingle_sets = hash_shingle_sets(docs["text"], likeness.shingle_words)
    columns = build_set_columns(docs, shingle_sets)
    bounds = counts_to_offsets(columns["n_shingles"])
    signatures = compute_signatures(
        np.concatenate(shingle_sets), bounds, likeness.signature_length
    )
    return columns | {
        "signature": [row.tobytes() for row in signatures.astype(_MINHASH_DTYPE)]
    }


def _list_shingles(likeness: SimilarityConfig, nodes: pa.RecordBatch) -> dict:
    shingle_sets = hash_shingle_sets(nodes["text"], likeness.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = to_list_array(
        np.concatenate(shingle_sets).view(np.int64), counts_to_offsets(sizes)
    )
    return {"node": nodes["node"], "size": sizes, "shingles": shingles}


def _decode_signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), _MINHASH_DTYPE).reshape(
        len(column), -1
    )


def _make_verifier(likeness: SimilarityConfig, nodes: pa.Table):
    test = likeness.sequential_test()
    signatures = _decode_signatures(nodes["signature"])
    shingle_sets = ExactSets(nodes["text"], likeness.shingle_words, likeness.threshold)

    def verify(row: int, candidate_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidate_sigs = signatures.take(candidate_rows, axis=0)
        passed_idx = test.survivors(
            np.broadcast_to(signatures[row], candidate_sigs.shape), candidate_sigs
        )
        return shingle_sets.links(row, candidate_rows[passed_idx])

    return verify


def _prune_pairs(likeness: SimilarityConfig, pairs: pa.RecordBatch) -> dict:
    left = _decode_signatures(pairs["left_value"])
    right = _decode_signatures(pairs["right_value"])
    passed_idx = likeness.sequential_test().survivors(left, right)
    return {side: pairs[side].take(passed_idx) for side in ("left", "right")}


def _verify_pairs(likeness: SimilarityConfig, pairs: pa.RecordBatch) -> dict:
    threshold = likeness.threshold

    @lru_cache(maxsize=2)
    def get_shingles(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(likeness.shingle_words, len(words)))))
        )

    def is_near_duplicate(left: str, right: str) -> bool:
        a, b = get_shingles(left), get_shingles(right)
        n_shared = len(a & b)
        return n_shared >= threshold * (len(a) + len(b) - n_shared)

    is_linked = list(
        map(
            is_near_duplicate,
            pairs["left_value"].to_pylist(),
            pairs["right_value"].to_pylist(),
        )
    )
    return {side: pairs[side].filter(is_linked) for side in ("left", "right")}
