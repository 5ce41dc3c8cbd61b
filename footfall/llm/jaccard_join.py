"""Exact document similarity join on the Jaccard index of word n-grams.

Candidates come from the pigeonhole filter in ``segments``, which has no false negatives. Every
candidate pair is verified against the words of both texts.

1. Deduplicate documents with identical shingle sets into one node.
2. Prune nodes with enough unique subsets. Probing a unique subset yields no candidates, so a node
   that can fill its probe allocation with them has no links. This removes most of a corpus with
   one aggregation over the subsets, before any deletion variants are generated.
3. Index the remaining nodes by their subsets and by each subset with one shingle deleted.
4. Allocate each node's probes based on the lengths of the posting lists they would read.
5. Verify each probing node against the members of those lists (see ``meetings``).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.llm import copies
from footfall.llm.batches import SMALL_BATCH_CONF, to_list_array, map_slices
from footfall.llm.columns import select_keyed_docs
from footfall.llm.meetings import rank_by_component, find_verified_links
from footfall.llm.segments import PartitionScheme, select_cheapest_probes
from footfall.llm.shingle_sets import ExactSets, hash_shingle_sets, build_set_columns
from footfall.llm.steps import Materialiser, materialise_result, working_tables
from footfall.llm.words import counts_to_offsets, owners
from footfall.operators.joins import SaltedJoin, salted_join
from footfall.session import overridden

_ENTRY_SCHEMA = "node long, size long, oddness double, band int, segment int, deleted boolean, key long"


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for linking documents whose Jaccard index is at least ``similarity``.

    A shingle set holds the distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A
    shorter text has one shingle. Results are exact at any threshold, but the filter prunes poorly
    below about 0.6.
    """

    shingle_words: int = 5
    similarity: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("shingle_words must be positive and similarity in (0, 1]")

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def partition(self) -> PartitionScheme:
        return PartitionScheme(self.threshold)

    def exact_sets(self, texts: pa.Array | pa.ChunkedArray) -> ExactSets:
        return ExactSets(texts, self.shingle_words, self.threshold)


class JaccardJoinResult(NamedTuple):
    """All links in a corpus. Documents with equal sets form a class, keyed by its smallest id."""

    classes: DataFrame
    """One row per input row: ``doc_id``, ``n_shingles`` and ``class_id``."""
    pairs: DataFrame
    """One row per link: ``class_a``, ``class_b`` (the larger id), ``shared`` and ``jaccard``."""


def jaccard_join(
    docs: DataFrame, overlap: JaccardConfig = JaccardConfig()
) -> JaccardJoinResult:
    """Return all links between distinct sets, with intersection size and exact Jaccard index.

    A group of n near-duplicates has O(n^2) links; ``jaccard_components`` avoids enumerating them.
    See that function for how nulls, long texts, duplicates, extra columns and empty input are handled.
    """
    with overridden(docs.sparkSession, SMALL_BATCH_CONF), working_tables(
        docs.sparkSession
    ) as materialise:
        index = _InvertedIndex(docs, overlap, materialise)
        singletons = index.suspects.select(
            "node", *alias_columns(component="node", rank="node")
        )
        pairs = materialise(index.links(singletons, every_link=True))
        for side in ("a", "b"):
            classes = index.nodes.select(
                "node", F.struct("first.identity.doc_id", "n_shingles")
            )
            pairs = SaltedJoin.sized_by(pairs, side)(
                pairs, classes.toDF(side, f"set_{side}")
            )
        union_size = (
            F.col("set_a.n_shingles") + F.col("set_b.n_shingles") - F.col("shared")
        )
        pairs = pairs.select(
            F.least("set_a", "set_b")["doc_id"].alias("class_a"),
            F.greatest("set_a", "set_b")["doc_id"].alias("class_b"),
            *alias_columns(shared="shared", jaccard=F.col("shared") / union_size),
        )
        return JaccardJoinResult(
            materialise_result(index.documents(singletons, "class_id")),
            materialise_result(pairs),
        )


def jaccard_components(
    docs: DataFrame, overlap: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Pairs
    already known to be connected are not verified, so a group of near-duplicates costs about one
    comparison per document.

    A text that is null or has no words has no shingles and no links. Duplicate rows get identical
    results, and rows that share only an id are compared by their own texts. ``component_id`` is
    null only if every id in the component is null. Long texts are not truncated, extra columns are
    ignored, and empty input returns no rows.
    """
    with overridden(docs.sparkSession, SMALL_BATCH_CONF), working_tables(
        docs.sparkSession
    ) as materialise:
        index = _InvertedIndex(docs, overlap, materialise)
        labels = index.suspects.select("node", F.col("node").alias("component"))
        labels = copies.merged(
            labels, materialise(index.likeliest_links()), materialise
        )
        remaining_links = materialise(
            index.links(rank_by_component(labels, materialise))
            .select("a", "b")
            .distinct()
        )
        return materialise_result(
            index.documents(
                copies.merged(labels, remaining_links, materialise), "component_id"
            )
        )


class _InvertedIndex:
    """Posting lists and allocated probes for the nodes that may have a link.

    Each subset has an even ``key`` that identifies the posting list of nodes with exactly that
    subset. ``key + 1`` identifies the list of nodes whose subset has one extra shingle.
    """

    def __init__(
        self, docs: DataFrame, overlap: JaccardConfig, materialise: Materialiser
    ):
        self.overlap, self.keep = overlap, materialise
        texts = select_keyed_docs(docs)
        schema = f"{copies.SET_SCHEMA}, needs map<int, long>"
        self.rows = materialise(
            map_slices(texts, partial(_compute_set_metadata, overlap), schema)
        )
        self.nodes = copies.deduplicate_sets(
            self.rows, materialise, "n_shingles", "needs"
        )
        candidates = materialise(self._without_free_allocation(texts))
        self.suspects = materialise(
            candidates.select("node", "bands", "oddness").join(
                copies.get_node_texts(texts, candidates), "node"
            )
        )
        self.entries = materialise(self._shared_entries())
        self.probes = materialise(self._allocated_probes())

    def likeliest_links(self) -> DataFrame:
        """Verify each node against the most typical member of its probed lists and return matches."""
        pairs = self.keep(
            self.probes.where(F.col("pivot") != F.col("node"))
            .groupBy(F.col("node").alias("a"))
            .agg(F.min_by("pivot", "oddness").alias("b"))
        )
        texts = self.suspects.select("node", "text")
        with_left_text = pairs.join(texts.toDF("a", "text"), "a")
        with_both_texts = SaltedJoin.sized_by(pairs, "b")(
            with_left_text, texts.toDF("b", "other")
        )
        return map_slices(
            with_both_texts, partial(_verify_pairs, self.overlap), "a long, b long"
        )

    def links(self, labels: DataFrame, every_link: bool = False) -> DataFrame:
        """Run ``find_verified_links`` on nodes of different ``rank``, labelled by ``component``."""
        ranks = labels.select("node", "rank")
        list_id = (F.col("key") + F.col("deleted").cast("long")).alias("list")
        probes = self.keep(self.probes.select("node", "list").join(ranks, "node"))
        members = self.keep(self.entries.select("node", list_id).join(ranks, "node"))
        component_ids = labels.select("node", F.col("component").alias("name"))
        nodes = self.suspects.select("node", "text").join(component_ids, "node")
        make_verifier = partial(_make_verifier, self.overlap)
        return find_verified_links(
            probes, members, nodes, make_verifier, self.keep, every_link
        )

    def documents(self, labels: DataFrame, name: str) -> DataFrame:
        rows = copies.with_canonical_docs(
            self.rows.drop("needs"), self.nodes, labels, self.keep
        )
        canonical_id = F.coalesce("winner.doc_id", "doc_id").alias(name)
        return rows.select("doc_id", "n_shingles", canonical_id)

    def _without_free_allocation(self, texts: DataFrame) -> DataFrame:
        """Return the nodes with too few unique subsets to be pruned, and the affected ``bands``.

        ``oddness`` is the ratio of unique subsets to required probes. Within a group of
        near-duplicates, it is lowest for the original.
        """
        schema = "set_key binary, band int, keys array<long>"
        owner_hash = F.xxhash64("set_key", "band").alias("holder")
        unique_subset_counts = (
            map_slices(texts, partial(_non_empty_subsets, self.overlap), schema)
            .select(owner_hash, "keys")
            .select("holder", F.explode("keys").alias("key"))
            .groupBy("key")
            .agg(*alias_columns(holder=F.min("holder"), last=F.max("holder")))
            .where(F.col("holder") == F.col("last"))
            .groupBy("holder")
            .agg(F.count("*").alias("free"))
        )
        required_probes = self.nodes.select(
            "*", F.explode("needs").alias("band", "needed")
        )
        # If two nodes' owner hashes collide, neither may count the other's subsets as its own.
        is_unique = F.count("*").over(Window.partitionBy("holder")) == 1
        tie_break = F.pmod(F.xxhash64("set_key"), F.lit(10**6)) / 10**12
        return (
            required_probes.select("*", owner_hash)
            .join(unique_subset_counts, "holder", "left")
            .withColumn(
                "share",
                F.zeroifnull(F.when(is_unique, F.col("free"))) / F.col("needed"),
            )
            .where(F.col("share") < 1)
            .groupBy("node", "first", "n_rows")
            .agg(
                *alias_columns(
                    bands=F.collect_list("band"),
                    oddness=F.min(F.col("share") + tie_break),
                )
            )
        )

    def _shared_entries(self) -> DataFrame:
        """Return the index entries that another node can match, with each key's counts and pivot."""
        entries = map_slices(
            self.suspects, partial(_build_index_entries, self.overlap), _ENTRY_SCHEMA
        )
        aggregations = alias_columns(
            n_rows=F.count("*"),
            n_whole=F.count_if(~F.col("deleted")),
            pivot=F.min_by("node", "oddness"),
            oddness=F.min("oddness"),
        )
        key_stats = (
            entries.groupBy("key")
            .agg(*aggregations)
            .where("n_rows > 1 AND n_whole > 0")
        )
        return salted_join(entries.drop("oddness"), self.keep(key_stats), "key")

    def _allocated_probes(self) -> DataFrame:
        entry_struct = F.struct(
            "segment", "deleted", "key", "n_rows", "n_whole", "pivot", "oddness"
        )
        by_node = self.entries.groupBy("node", "size", "band")
        return map_slices(
            by_node.agg(F.collect_list(entry_struct).alias("entries")),
            partial(_allocate_probes, self.overlap.partition),
            "node long, list long, pivot long, oddness double",
            by="entries",
        )


def _compute_set_metadata(overlap: JaccardConfig, docs: pa.RecordBatch) -> dict:
    sets = hash_shingle_sets(docs["text"], overlap.shingle_words)
    partition = overlap.partition
    required_probes = [
        [(band, partition.probes_needed(size, band)) for band in partition.bands(size)]
        for size in map(len, sets)
    ]
    return build_set_columns(docs, sets) | {"needs": required_probes}


def _non_empty_subsets(overlap: JaccardConfig, docs: pa.RecordBatch) -> dict:
    sets = hash_shingle_sets(docs["text"], overlap.shingle_words)
    partition = overlap.partition
    bands_by_doc = [partition.bands(len(shingles)) for shingles in sets]
    rows = owners(list(map(len, bands_by_doc)))
    bands = [band for doc_bands in bands_by_doc for band in doc_bands]
    segmented = partition.cut([sets[row] for row in rows], bands)
    non_empty = segmented.sizes > 0
    counts = np.bincount(segmented.subsets.owner[non_empty], minlength=len(rows))
    set_keys = build_set_columns(docs, sets)["set_key"]
    return {
        "set_key": [set_keys[row] for row in rows],
        "band": bands,
        "keys": to_list_array(
            segmented.subsets.key[non_empty], counts_to_offsets(counts)
        ),
    }


def _build_index_entries(overlap: JaccardConfig, nodes: pa.RecordBatch) -> dict:
    sets = hash_shingle_sets(nodes["text"], overlap.shingle_words)
    rows = owners(pc.list_value_length(nodes["bands"]).to_numpy())
    bands = pc.list_flatten(nodes["bands"]).to_numpy()
    segmented = overlap.partition.cut([sets[row] for row in rows], bands)
    owner, segment, key = np.concatenate(
        [segmented.subsets, segmented.deletions()], axis=1
    )
    return {name: nodes[name].take(rows[owner]) for name in ("node", "oddness")} | {
        "size": np.array(list(map(len, sets)))[rows[owner]],
        "band": bands[owner],
        "segment": segment,
        "deleted": np.arange(len(key)) >= len(segmented.sizes),
        "key": key,
    }


def _allocate_probes(partition: PartitionScheme, nodes: pa.RecordBatch) -> dict:
    """Return the posting lists each node reads under its lowest-cost probe allocation."""
    entries = pc.list_flatten(nodes["entries"])
    segment, deleted, key, n_rows, n_whole = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("segment", "deleted", "key", "n_rows", "n_whole")
    )
    # Every entry looks up the nodes that have its key as a full subset: subsets on the first probe,
    # deletion variants on the second. On the second, subsets also match those with an extra shingle.
    probe_ids = np.column_stack([2 * segment + deleted, 2 * segment + 1])
    n_candidates = np.column_stack([n_whole - ~deleted, (n_rows - n_whole) * ~deleted])
    counts = pc.list_value_length(nodes["entries"]).to_numpy()
    is_probed = n_candidates > 0
    size_band_pairs = zip(
        nodes["size"].to_pylist(), nodes["band"].to_pylist(), strict=True
    )
    for (size, band), (start, end) in zip(
        size_band_pairs, pairwise(counts_to_offsets(counts)), strict=True
    ):
        rows = slice(start, end)
        costs = np.bincount(
            probe_ids[rows].ravel(),
            n_candidates[rows].ravel(),
            2 * partition.segments(band),
        )
        selected = select_cheapest_probes(
            costs.reshape(-1, 2), partition.probes_needed(size, band)
        )
        is_probed[rows] &= selected.take(probe_ids[rows])
    entry_idx, is_deletion_list = np.nonzero(is_probed)
    return {
        "node": nodes["node"].take(owners(counts)[entry_idx]),
        "list": key[entry_idx] + is_deletion_list,
        **{name: entries.field(name).take(entry_idx) for name in ("pivot", "oddness")},
    }


def _verify_pairs(overlap: JaccardConfig, pairs: pa.RecordBatch) -> dict:
    n_pairs = len(pairs)
    sets = overlap.exact_sets(pa.concat_arrays([pairs["text"], pairs["other"]]))
    is_linked = [
        sets.links(row, np.array([n_pairs + row]))[0].size > 0 for row in range(n_pairs)
    ]
    return {side: pairs[side].filter(is_linked) for side in ("a", "b")}


def _make_verifier(overlap: JaccardConfig, nodes: pa.Table):
    return overlap.exact_sets(nodes["text"]).links
