"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so layer ``l`` holds the first ``len(layers[l])``
nodes and is a plain matrix of neighbour ids, padded with -1. Searches and insertions are batched
so that the work stays vectorised in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from footfall.llm.words import counts_to_offsets, ranges

BATCH_SIZE = 256
_NO_NODE = -1

# Each search candidate is packed into one integer that sorts nearest first: the distance bits,
# then the node id plus one, then the expanded flag.
_EXPANDED = 1
_EMPTY_SLOT = int(np.float32(np.inf).view(np.int32)) << 32 | _EXPANDED


@dataclass(frozen=True)
class Graph:
    vectors: np.ndarray
    """Unit vectors, so squared distance decreases as cosine similarity increases. Unlike cosine,
    squared distance stays accurate for near-duplicates even in single precision."""
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int, seed: int) -> "Graph":
        """Build a graph from pre-shuffled vectors. The bottom layer allows twice the ``links``."""
        n_nodes = len(vectors)
        levels = np.random.default_rng(seed).geometric(1 - 1 / links, n_nodes) - 1
        sizes = [np.count_nonzero(levels >= level) for level in range(levels.max() + 1)]
        neighbours = np.full(links * (n_nodes + sum(sizes)), _NO_NODE, np.int32)
        graph = cls.from_flat(vectors, neighbours, sizes)
        n_inserted = 1
        while n_inserted < n_nodes:
            batch = np.arange(
                n_inserted, min(n_inserted + min(n_inserted, BATCH_SIZE), n_nodes)
            )
            graph._insert(batch, links, beam)
            n_inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, sizes: list[int]
    ) -> "Graph":
        links = len(neighbours) // (sizes[0] + sum(sizes))
        parts = np.split(
            neighbours, links * (sizes[0] + np.cumsum(sizes[:-1], dtype=np.int64))
        )
        layers = [
            part.reshape(size, -1) for part, size in zip(parts, sizes, strict=True)
        ]
        return cls(vectors, layers)

    def flat(self) -> tuple[np.ndarray, list[int]]:
        """Return all layers flattened into one array, and the node count of each layer."""
        return np.concatenate(self.layers, axis=None), [
            len(layer) for layer in self.layers
        ]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found for each query, nearest first, padded with -1."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[0], queries, entry_points, beam)[0]

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding every query's nearest unexpanded node at each step."""
        n_queries = len(queries)
        beam = min(beam, len(layer))
        # Each row holds a query's sorted beam, followed by space for one node's neighbours.
        pool = np.full((n_queries, beam + layer.shape[1]), _EMPTY_SLOT)
        pool[:, 0] = _pack_candidates(
            entry_points, _squared_norms(self.vectors[entry_points] - queries)
        )
        active = np.arange(n_queries)
        results = np.empty((n_queries, beam), np.int64)
        # Padding (-1) indexes the extra last column, which is marked as visited.
        visited = np.zeros((n_queries, len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, _NO_NODE] = True
        buffer = np.empty(
            (n_queries, layer.shape[1], queries.shape[1]), self.vectors.dtype
        )
        while len(active):
            best = np.arange(len(active)), (pool[:, :beam] & _EXPANDED).argmin(axis=1)
            if (done := (pool[best] & _EXPANDED) > 0).any():
                results[active[done]] = pool[done, :beam]
                active, pool = active[~done], pool[~done]
                continue
            pool[best] |= _EXPANDED
            neighbours = layer[_unpack_candidates(pool[best])[0]]
            flat_indices = active[:, None] * visited.shape[1] + neighbours
            unvisited = ~visited.take(flat_indices)
            visited.put(flat_indices, True)
            vectors = self.vectors.take(
                neighbours, axis=0, out=buffer[: len(active)], mode="wrap"
            )
            vectors -= queries[active, None]
            candidates = _pack_candidates(neighbours, _squared_norms(vectors))
            # Dropping candidates that cannot enter the beam keeps the rows nearly sorted.
            pool[:, beam:] = np.where(
                unvisited & (candidates < pool[:, [beam - 1]]), candidates, _EMPTY_SLOT
            )
            pool.sort(stable=True)
        return _unpack_candidates(results)

    def _insert(self, batch: np.ndarray, links: int, beam: int) -> None:
        queries = self.vectors[batch]
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            beam_width = beam if len(new_nodes) else 1
            candidates, distances = self._search_layer(
                layer, queries, entry_points, beam_width
            )
            entry_points = candidates[:, 0]
            if n_new := len(new_nodes):
                # Earlier nodes in this batch are not in the graph yet, so add them as candidates.
                is_earlier = np.tri(n_new, k=-1, dtype=bool)
                new_vectors = queries[:n_new].astype(np.float64)
                batch_distances = (
                    np.add.outer(*[_squared_norms(new_vectors)] * 2)
                    - 2 * new_vectors @ new_vectors.T
                )
                candidates = _select_nearest(
                    beam,
                    np.hstack(
                        [
                            distances[:n_new],
                            np.where(is_earlier, batch_distances, np.inf),
                        ]
                    ),
                    np.hstack(
                        [candidates[:n_new], np.where(is_earlier, new_nodes, _NO_NODE)]
                    ),
                )
                neighbours = self._diverse(new_nodes, candidates, links)
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours nearest first, preferring those not closer to one already selected."""
        offsets = self._offsets(nodes, candidates)
        occludes = (
            offsets @ offsets.transpose(0, 2, 1)
            > _squared_norms(offsets)[:, :, None] / 2
        )
        preferred = candidates != _NO_NODE
        for i in range(candidates.shape[1] - 1):
            preferred[:, i + 1 :] &= ~(preferred[:, i, None] & occludes[:, i, i + 1 :])
        return np.take_along_axis(
            candidates, np.argsort(~preferred, stable=True)[:, :count], axis=1
        )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links, pruning the neighbours of nodes that exceed the maximum degree."""
        row, column = np.nonzero(neighbours != _NO_NODE)
        target_order = np.argsort(neighbours[row, column], stable=True)
        targets, counts = np.unique(neighbours[row, column], return_counts=True)
        incoming = sources[row[target_order]]
        offsets = counts_to_offsets(counts)
        max_degree = layer.shape[1]
        # Batch targets with similar numbers of new links to minimise padding.
        for batch in np.array_split(np.argsort(counts), -(-len(targets) // BATCH_SIZE)):
            nodes, n_added = targets[batch], counts[batch]
            new_links = np.full((len(nodes), n_added.max()), _NO_NODE, np.int32)
            new_links[np.arange(n_added.max()) < n_added[:, None]] = incoming[
                ranges(offsets[batch], n_added)
            ]
            candidates = np.hstack([layer[nodes], new_links])
            distances = np.where(
                candidates == _NO_NODE,
                np.inf,
                _squared_norms(self._offsets(nodes, candidates)),
            )
            candidates = _select_nearest(None, distances, candidates)
            needs_pruning = candidates[:, max_degree] != _NO_NODE
            candidates[needs_pruning, :max_degree] = self._diverse(
                nodes[needs_pruning], candidates[needs_pruning], max_degree
            )
            layer[nodes] = candidates[:, :max_degree]

    def _offsets(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        offsets = self.vectors[candidates]
        offsets -= self.vectors[nodes, None]
        return offsets


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.vecdot(vectors, vectors)


def _pack_candidates(nodes: np.ndarray, distances: np.ndarray) -> np.ndarray:
    bits = distances.astype(np.float32, copy=False).view(np.int32)
    return bits.astype(np.int64) << 32 | (nodes + 1) << 1


def _unpack_candidates(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids and distances. Empty slots unpack to -1 and infinity."""
    distances = (candidates >> 32).astype(np.int32).view(np.float32)
    return (candidates.astype(np.int32) >> 1) - 1, distances


def _select_nearest(
    count: int | None, distances: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.take_along_axis(
        nodes, np.argsort(distances, stable=True)[:, :count], axis=1
    )
