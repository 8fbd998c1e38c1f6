"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Vectors have unit length, so the dot product equals the cosine similarity. Searches and inserts are
batched so that they can be vectorized with NumPy. A missing node is represented by -1.
"""

from dataclasses import dataclass

import numpy as np

from aislecast.llm import arrays

_INSERTS_PER_BATCH = 256
_PRODUCTS_PER_CHUNK = 1 << 17


@dataclass
class SmallWorld:
    """Layer ``n`` links the first ``len(layers[n])`` vectors, which must be in random order. Each
    layer has ``1 / degree`` of the nodes of the one below, and node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Link each node to ``degree`` earlier nodes, found by beam search of width ``beam``."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(
            vectors, [np.full((size, 2 * degree), -1, np.int32) for size in sizes]
        )
        for start in range(1, len(vectors), _INSERTS_PER_BATCH):
            nodes = np.arange(start, min(start + _INSERTS_PER_BATCH, len(vectors)))
            entry_points = np.zeros(len(nodes), np.int32)
            for layer in reversed(graph.layers):
                n_in_layer = np.count_nonzero(nodes < len(layer))
                width = beam if n_in_layer else 1
                nearest, cosines = graph._walk(
                    layer, vectors[nodes], entry_points, width
                )
                entry_points = nearest[:, 0]
                if n_in_layer:
                    graph._connect(
                        layer,
                        nodes[:n_in_layer],
                        nearest[:n_in_layer],
                        cosines[:n_in_layer],
                    )
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of pairs found with similarity >= ``min_cosine``.

        Each search expands breadth-first from the hits in its beam along all edges that lead to
        further hits, so the beam width does not limit the number of results.
        """
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)[0][:, 0]
        nearest, cosines = self._walk(self.layers[0], queries, entry_points, beam)
        query_ids, ranks = np.nonzero(cosines >= min_cosine)
        n_nodes = len(self.vectors)
        hits = [query_ids * n_nodes + nearest[query_ids, ranks]]
        visited = np.zeros(len(queries) * n_nodes, bool)
        visited[hits[0]] = True
        for frontier in hits:
            for start in range(0, len(frontier), _PRODUCTS_PER_CHUNK // 8):
                query_ids, nodes = np.divmod(
                    frontier[start : start + _PRODUCTS_PER_CHUNK // 8], n_nodes
                )
                neighbors = self.layers[0][nodes]
                pairs = (query_ids[:, None] * n_nodes + neighbors)[neighbors >= 0]
                pairs = np.sort(pairs[~visited[pairs]])
                pairs = pairs[arrays.run_start_mask(pairs)]
                visited[pairs] = True
                is_hit = (
                    paired_dot_products(
                        queries, self.vectors, *np.divmod(pairs, n_nodes)
                    )
                    >= min_cosine
                )
                hits.append(pairs[is_hit])
        return np.divmod(np.concatenate(hits), n_nodes)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer for each query's nearest nodes, best first, and their cosines."""
        nearest = np.full((len(queries), beam), -1, np.int32)
        cosines = np.full(nearest.shape, -np.inf, np.float32)
        active = np.arange(len(queries))
        nearest[:, 0], cosines[:, 0] = entry_points, paired_dot_products(
            queries, self.vectors, active, entry_points
        )
        unexpanded = nearest >= 0
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, -1] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbors = layer[nearest[active, best]]
            is_new = ~visited[active[:, None], neighbors]
            query_ids = active[np.nonzero(is_new)[0]]
            nodes = neighbors[is_new]
            visited[query_ids, nodes] = True
            scores = np.full(neighbors.shape, -np.inf, np.float32)
            scores[is_new] = paired_dot_products(
                queries, self.vectors, query_ids, nodes
            )
            improved = scores.max(axis=1) > cosines[active, -1]
            active = active[improved]
            cosines[active], nearest[active], unexpanded[active] = _top_k(
                beam,
                np.hstack([cosines[active], scores[improved]]),
                np.hstack([nearest[active], np.where(is_new, neighbors, -1)[improved]]),
                np.hstack([unexpanded[active], is_new[improved]]),
            )
        return nearest, cosines

    def _connect(
        self,
        layer: np.ndarray,
        nodes: np.ndarray,
        nearest: np.ndarray,
        cosines: np.ndarray,
    ) -> None:
        """Add bidirectional edges from new nodes to search results and earlier batch members."""
        max_degree = layer.shape[1]
        is_earlier = np.tri(len(nodes), k=-1, dtype=bool)
        batch_cosines = np.where(
            is_earlier, self.vectors[nodes] @ self.vectors[nodes].T, -np.inf
        )
        candidates = np.hstack([nearest, np.where(is_earlier, nodes, -1)])
        candidates = _top_k(
            nearest.shape[1], np.hstack([cosines, batch_cosines]), candidates
        )[1]
        neighbors = self._diverse(nodes, candidates, max_degree // 2)
        layer[nodes, : neighbors.shape[1]] = neighbors

        sources = nodes[np.nonzero(neighbors >= 0)[0]]
        targets = neighbors[neighbors >= 0]
        sources = sources[np.argsort(targets, kind="stable")]
        targets, counts = np.unique(targets, return_counts=True)
        offsets = arrays.offsets_from_lengths(counts)[:-1]
        for count in np.unique(counts):
            group = targets[counts == count]
            incoming = sources[offsets[counts == count, None] + np.arange(count)]
            merged = -np.sort(-np.hstack([layer[group], incoming]))
            overflow = merged[:, max_degree] >= 0
            merged[overflow, :max_degree] = self._diverse(
                group[overflow], merged[overflow], max_degree
            )
            layer[group] = merged[:, :max_degree]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` neighbors per node with the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any closer preferred candidate, which
        preserves edges leading out of a tight cluster. The nearest others fill any remaining slots.
        """
        cosines = np.matmul(self.vectors[candidates], self.vectors[nodes, :, None])[
            :, :, 0
        ]
        cosines[candidates < 0] = -np.inf
        cosines, candidates = _top_k(candidates.shape[1], cosines, candidates)
        points = self.vectors[candidates]
        not_occluded = points @ points.transpose(0, 2, 1) <= cosines[:, None, :]
        preferred = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            preferred[:, i + 1 :] &= (
                not_occluded[:, i, i + 1 :] | ~preferred[:, i, None]
            )
        order = np.argsort(~preferred, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, order, 1)


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each indexed pair of rows, in cache-sized chunks."""
    dots = np.empty(len(left_rows), left.dtype)
    chunk_size = max(1, _PRODUCTS_PER_CHUNK // left.shape[1])
    for start in range(0, len(dots), chunk_size):
        chunk = slice(start, start + chunk_size)
        pairs = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        dots[chunk] = np.einsum("ij,ij->i", *pairs)
    return dots


def _top_k(k: int, cosines: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Return each row's top ``k`` cosines, descending, and the matching entries of ``others``."""
    indices = np.argsort(-cosines, axis=1)[:, :k]
    indices += cosines.shape[1] * np.arange(len(cosines))[:, None]
    return [values.take(indices) for values in (cosines, *others)]
