"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using HNSW
graphs" (2018). Nodes are numbered in descending order of level, so each layer is a prefix of the
nodes and its edges fit in one flat array. Inserts and queries are batched so that NumPy can
vectorize each step across the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.words import group_start_indices

NO_NODE = -1
_BATCH_SIZE = 256
# Number of nearest unexpanded nodes that each search expands per step.
_STRIDE = 4


@dataclass
class HnswGraph:
    """An HNSW index. `layers[0]` has one adjacency row per node; higher layers have fewer nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def build(vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from `vectors`. Their order determines node levels, so it must be random."""
        shapes = _layer_shapes(len(vectors), degree)
        graph = HnswGraph(
            vectors, [np.full(shape, NO_NODE, np.int32) for shape in shapes]
        )
        start = 1
        while start < len(vectors):
            stop = min(start + min(start, _BATCH_SIZE), len(vectors))
            graph._insert(np.arange(start, stop), beam)
            start = stop
        return graph

    @staticmethod
    def from_flat(
        vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> HnswGraph:
        """Rebuild a graph from the output of `flat_neighbours`."""
        shapes = _layer_shapes(len(vectors), degree)
        parts = np.split(
            neighbours, np.cumsum([n_nodes * width for n_nodes, width in shapes])
        )
        return HnswGraph(
            vectors, [part.reshape(shape) for part, shape in zip(parts, shapes)]
        )

    def flat_neighbours(self) -> np.ndarray:
        """Flatten the adjacency lists of all layers into one array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found per query, nearest first, padded with `NO_NODE`."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points, _ = self._search_layer(
                    layer, batch, entry_points, _STRIDE
                )
            results.append(
                self._search_layer(self.layers[0], batch, entry_points, beam)[0]
            )
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            layer_nodes = nodes[nodes < len(layer)]
            beam_width = beam if len(layer_nodes) else _STRIDE
            nearest, scores = self._search_layer(
                layer, self.vectors[nodes], nearest, beam_width
            )
            if count := len(layer_nodes):
                # Nodes in the same batch are not linked into the graph yet, so compare them directly.
                pairwise_scores = (
                    self.vectors[layer_nodes] @ self.vectors[layer_nodes].T
                )
                np.fill_diagonal(pairwise_scores, -np.inf)
                candidates = np.hstack(
                    [
                        nearest[:count],
                        np.broadcast_to(layer_nodes, pairwise_scores.shape),
                    ]
                )
                candidates, candidate_scores = _select_top_k(
                    candidates, np.hstack([scores[:count], pairwise_scores]), beam
                )
                layer[layer_nodes] = self._diverse(
                    candidates, candidate_scores, layer.shape[1]
                )
                self._link_back(layer, layer_nodes)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        # The extra column is a sentinel, indexed by NO_NODE (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        expanded = visited.copy()
        active = np.arange(len(queries))
        nodes, scores = _select_top_k(
            entry_points, self._visit(queries, active, entry_points, visited), beam
        )
        while True:
            is_expanded = expanded[active[:, None], nodes[active]]
            unfinished = ~is_expanded.all(axis=1)
            if not len(active := active[unfinished]):
                return nodes, scores
            frontier_indices = np.argsort(
                is_expanded[unfinished], axis=1, kind="stable"
            )[:, :_STRIDE]
            candidates = [nodes[active]]
            candidate_scores = [scores[active]]
            for frontier in np.take_along_axis(
                candidates[0], frontier_indices, axis=1
            ).T:
                expanded[active, frontier] = True
                candidates.append(
                    np.where(frontier[:, None] == NO_NODE, NO_NODE, layer[frontier])
                )
                candidate_scores.append(
                    self._visit(queries, active, candidates[-1], visited)
                )
            nodes[active], scores[active] = _select_top_k(
                np.hstack(candidates), np.hstack(candidate_scores), beam
            )

    def _visit(
        self,
        queries: np.ndarray,
        active: np.ndarray,
        nodes: np.ndarray,
        visited: np.ndarray,
    ) -> np.ndarray:
        """Score each active query's unvisited nodes by cosine similarity and mark them visited."""
        rows, columns = np.nonzero(~visited[active[:, None], nodes])
        query_indices = active[rows]
        unvisited_nodes = nodes[rows, columns]
        visited[query_indices, unvisited_nodes] = True
        scores = np.full(nodes.shape, -np.inf, self.vectors.dtype)
        scores[rows, columns] = np.einsum(
            "ij,ij->i",
            queries.take(query_indices, axis=0),
            self.vectors.take(unvisited_nodes, axis=0),
        )
        return scores

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic, backfilling with pruned candidates.

        A candidate is pruned if it is closer to an already selected neighbour than to the base node.
        """
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        selected_indices = np.argsort(is_pruned, axis=1, kind="stable")[:, :max_degree]
        return np.take_along_axis(candidates, selected_indices, axis=1)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, then prune the affected adjacency lists."""
        max_degree = layer.shape[1]
        targets = layer[new_nodes].ravel()
        sources = np.repeat(new_nodes, max_degree)
        is_new_edge = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        targets = targets[is_new_edge]
        sources = sources[is_new_edge]
        scores = np.einsum("ij,ij->i", self.vectors[targets], self.vectors[sources])
        order = np.lexsort((-scores, targets))
        ranks = np.arange(len(order)) - group_start_indices(targets[order])
        order = order[ranks < max_degree]
        ranks = ranks[ranks < max_degree]
        targets, rows, counts = np.unique(
            targets[order], return_inverse=True, return_counts=True
        )
        reverse_edges = np.full((len(targets), max_degree), NO_NODE, np.int32)
        reverse_edges[rows, ranks] = sources[order]
        rows_by_count = np.argsort(counts)
        for start in range(0, len(targets), _BATCH_SIZE):
            rows = rows_by_count[start : start + _BATCH_SIZE]
            candidates = np.hstack(
                [layer[targets[rows]], reverse_edges[rows, : counts[rows].max()]]
            )
            scores = (self.vectors[candidates] @ self.vectors[targets[rows], :, None])[
                :, :, 0
            ]
            scores[candidates == NO_NODE] = -np.inf
            layer[targets[rows]] = self._diverse(
                *_select_top_k(candidates, scores, candidates.shape[1]), max_degree
            )


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `k` nodes and scores, highest first, padded to exactly `k` columns."""
    if (padding := k - nodes.shape[1]) > 0:
        nodes = np.pad(nodes, [(0, 0), (0, padding)])
        scores = np.pad(scores, [(0, 0), (0, padding)], constant_values=-np.inf)
    top_indices = np.argsort(-scores, axis=1)[:, :k]
    scores = np.take_along_axis(scores, top_indices, axis=1)
    return (
        np.where(
            scores > -np.inf, np.take_along_axis(nodes, top_indices, axis=1), NO_NODE
        ),
        scores,
    )
