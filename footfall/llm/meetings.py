"""Verify candidate pairs from an inverted index without materialising or shuffling the pairs.

A candidate pair consists of a node that probes a posting list and a member of that list. Templated
pages put a fixed fraction of all their pairs into shared lists, so pairs can far outnumber texts.
To avoid generating them, each member is grouped by its most frequently probed list. A probe node
is replicated only to the groups that contain one of its candidates, which are then found and
verified locally within a tile. ``hosts`` is the build side of this join and ``visitors`` is the
probe side.

Every node has a ``rank``, and a pair is considered only if the probe node ranks below the member.
Each pair is therefore checked once, and pairs within the same component are skipped.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.llm.steps import Materialiser
from footfall.llm.tiles import map_tiles
from footfall.llm.words import counts_to_offsets, owners, ranges
from footfall.operators.joins import SaltedJoin, count_rows_by_key, salted_join

TILE_BYTES = 8 << 20
# Fixed overhead added to each node's weight. Caps the nodes per tile, and hence its output links.
NODE_BYTES = 3 << 10

LINK_SCHEMA = "a long, b long, shared long"

# A factory that takes a tile's nodes and returns a verification function. That function takes a row
# index and its candidates' indices, and returns the linked candidates and shared shingle counts.
Verifier = Callable[
    [pa.Table], Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]
]

_NODE_BITS = 57


def rank_by_component(labels: DataFrame, materialise: Materialiser) -> DataFrame:
    """Assign a ``rank`` per ``component``. Large components rank higher, so they do not probe."""
    with_sizes = salted_join(
        labels, materialise(count_rows_by_key(labels, ["component"])), "component"
    )
    rank = F.shiftleft(F.floor(F.log2("n_rows")), _NODE_BITS) + F.col("component")
    return materialise(with_sizes.select("node", "component", rank.alias("rank")))


def find_verified_links(
    probes: DataFrame,
    members: DataFrame,
    nodes: DataFrame,
    verifier: Verifier,
    materialise: Materialiser,
    every_link: bool = False,
) -> DataFrame:
    """Return each verified link between ``probes`` and ``members`` once, as ``LINK_SCHEMA`` rows.

    Both inputs must be materialised and have ``node``, ``list`` and ``rank`` columns. ``nodes`` has
    one row per ``node`` with its ``text``, any other columns that ``verifier`` reads, and the
    ``name`` that identifies it in the output.

    Unless ``every_link`` is set, a tile skips pairs whose names it has already connected. It then
    returns a spanning forest: fewer links than nodes, with the same connected components.
    """
    probe_stats = materialise(
        probes.groupBy("list").agg(
            *alias_columns(n_rows=F.count("*"), lowest=F.min("rank"))
        )
    )
    probed_members = (
        SaltedJoin.sized_by(members, "list")(members, probe_stats)
        .where(F.col("rank") > F.col("lowest"))
        .groupBy("node", "rank")
        .agg(
            *alias_columns(
                lists=F.collect_list("list"),
                crowd=F.max(F.struct("n_rows", "list"))["list"],
            )
        )
    )
    hosts = materialise(_join_node_content(probed_members, nodes))
    total_bytes = hosts.agg(F.sum("weight")).first()[0]
    if not total_bytes:
        return probes.sparkSession.range(0).select(
            *alias_columns(a="id", b="id", shared="id")
        )

    # Hash small posting lists into shared groups to avoid undersized tiles.
    group = F.pmod(F.xxhash64("crowd"), F.lit(1 + 2 * total_bytes // TILE_BYTES))
    hosts = hosts.withColumn("group", group).drop("crowd")
    list_groups = (
        hosts.select(F.explode("lists").alias("list"), "group", "rank")
        .groupBy("list", "group")
        .agg(F.max("rank").alias("highest"))
    )
    routed_probes = (
        SaltedJoin(probe_stats, "list")(probes, list_groups)
        .where(F.col("rank") < F.col("highest"))
        .groupBy("node", "rank", "group")
        .agg(F.collect_list("list").alias("lists"))
    )
    visitors = materialise(
        _join_node_content(routed_probes, nodes).select(hosts.columns)
    )
    return map_tiles(
        visitors,
        hosts,
        partial(_verify_tile, verifier, every_link),
        LINK_SCHEMA,
        TILE_BYTES,
        materialise,
    )


def _join_node_content(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    weight = F.octet_length("text").cast("long") + 8 * F.size("lists") + NODE_BYTES
    return (
        rows.join(nodes, "node")
        .withColumnRenamed("node", "id")
        .withColumn("weight", weight)
    )


def _verify_tile(
    verifier: Verifier, every_link: bool, visitors: pa.Table, hosts: pa.Table
) -> dict:
    tile_nodes = pa.concat_tables([hosts, visitors], promote_options="default")
    verify = verifier(tile_nodes)
    names = tile_nodes["name"].to_numpy()
    ranks = hosts["rank"].to_numpy()
    (host_keys, lengths), (probe_keys, n_probes) = _flatten_lists(
        hosts
    ), _flatten_lists(visitors)
    order = np.argsort(host_keys)
    host_keys = host_keys[order]
    host_rows = owners(lengths)[order]
    starts = host_keys.searchsorted(probe_keys)
    counts = host_keys.searchsorted(probe_keys, "right") - starts
    bounds = counts_to_offsets(n_probes)

    links, components = [], names.copy()
    for probe_idx, rank in enumerate(visitors["rank"].to_pylist()):
        key_slice = slice(bounds[probe_idx], bounds[probe_idx + 1])
        row = len(hosts) + probe_idx
        is_candidate = np.zeros(len(hosts), bool)
        is_candidate[host_rows[ranges(starts[key_slice], counts[key_slice])]] = True
        is_candidate &= (ranks > rank) & (components[: len(hosts)] != components[row])
        linked, n_shared = verify(row, np.flatnonzero(is_candidate))
        if len(linked) and not every_link:
            linked_components, first_idx = np.unique(
                components[linked], return_index=True
            )
            linked = linked[first_idx]
            n_shared = n_shared[first_idx]
            components[np.isin(components, linked_components)] = components[row]
        links.append([np.full(len(linked), names[row]), names[linked], n_shared])
    return dict(zip(("a", "b", "shared"), np.concatenate(links, axis=1), strict=True))


def _flatten_lists(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = nodes["lists"]
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
