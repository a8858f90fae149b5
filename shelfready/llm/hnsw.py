"""Hierarchical navigable small world (HNSW) graph for inner-product search within one shard.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2016). Queries are batched so that each search step is
vectorized. Nodes must be in random order: each layer is then a prefix of the nodes, stored as an
adjacency array with one row of neighbours per node, padded with -1.
"""

from typing import NamedTuple

import numpy as np

from shelfready.llm.arrays import positions_in_runs

SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
# A beam entry packs the distance, the node ID and an "expanded" flag (lowest bit) into one integer.
_NO_ENTRY = np.iinfo(np.int64).max


class Graph(NamedTuple):
    """An HNSW graph: float32 vectors and one adjacency array per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query, best first, padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        entry_points = np.zeros((len(queries), 1), np.int64)
        for links in reversed(self.layers[1:]):
            entry_points = _beam_search(self.vectors, links, queries, entry_points, 1)
        return _beam_search(
            self.vectors, self.layers[0], queries, entry_points, beam_width
        )


def scale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by a common factor so products cannot overflow, and cast to float32."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (nodes, neighbours per node) for each layer. Layers shrink by a factor of ``degree``."""
    shapes = [(n_nodes, 2 * degree + 1)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


def build_graph(vectors: np.ndarray, degree: int, beam_width: int) -> Graph:
    """Build the graph, inserting nodes in batches that are small relative to its current size."""
    vectors = scale_vectors(vectors)
    layers = [
        np.full(shape, -1, np.int32) for shape in layer_shapes(len(vectors), degree)
    ]
    # Reserve the bottom layer's last neighbour slot for a ring that keeps every node reachable.
    usable_links = [layers[0][:, :-1], *layers[1:]]
    start = 1
    while start < len(vectors):
        n_insert_layers = sum(start < len(links) for links in layers)
        stop = min(
            start + min(start // 8 + 1, SEARCH_BATCH_SIZE),
            len(layers[n_insert_layers - 1]),
        )
        new_nodes = np.arange(start, stop)
        candidates = np.zeros((len(new_nodes), 1), np.int64)
        for level, links in reversed(list(enumerate(usable_links))):
            layer_beam_width = min(beam_width, start) if level < n_insert_layers else 1
            candidates = _beam_search(
                vectors, links, vectors[new_nodes], candidates, layer_beam_width
            )
            if level < n_insert_layers:
                neighbours = _select_diverse_neighbours(
                    vectors, new_nodes, candidates, degree
                )
                links[new_nodes, : neighbours.shape[1]] = neighbours
                _add_reverse_links(vectors, links, new_nodes, neighbours)
        start = stop
    layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
    return Graph(vectors, layers)


def _beam_search(vectors, links, queries, entry_points, beam_width: int) -> np.ndarray:
    """Keep each query's top ``beam_width`` nodes, expanding best first until all are expanded."""
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, -1] = True
    beams = np.full((len(queries), beam_width), _NO_ENTRY)
    active = np.arange(len(queries))
    frontier = entry_points
    while len(active):
        frontier = np.sort(frontier, axis=1)
        is_new = ~visited[active[:, None], frontier]
        is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
        query_ids = np.repeat(active, is_new.sum(axis=1))
        nodes = frontier[is_new].astype(np.int64)
        visited[query_ids, nodes] = True
        scores = np.einsum(
            "ij,ij->i", vectors.take(nodes, axis=0), queries.take(query_ids, axis=0)
        )
        new_entries = np.full(frontier.shape, _NO_ENTRY)
        new_entries[is_new] = _to_sortable_ints(-scores) << 32 | nodes << 1
        beam = np.sort(np.hstack([beams[active], new_entries]), axis=1)[:, :beam_width]

        is_unexpanded = beam & 1 == 0
        expansion_rank = np.cumsum(is_unexpanded, axis=1)
        rows, cols = np.nonzero(
            is_unexpanded & (expansion_rank <= _EXPANSIONS_PER_STEP)
        )
        frontier = np.full(
            (len(active), min(beam_width, _EXPANSIONS_PER_STEP), links.shape[1]),
            -1,
            np.int32,
        )
        frontier[rows, expansion_rank[rows, cols] - 1] = links[
            _unpack_node_ids(beam[rows, cols])
        ]
        beam[rows, cols] |= 1
        beams[active] = beam
        still_active = expansion_rank[:, -1] > 0
        active, frontier = (
            active[still_active],
            frontier.reshape(len(active), -1)[still_active],
        )
    return np.where(beams == _NO_ENTRY, -1, _unpack_node_ids(beams))


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map float32 values to integers with the same sort order."""
    bits = values.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _select_diverse_neighbours(
    vectors, nodes, candidates, max_neighbours: int
) -> np.ndarray:
    """Select up to ``max_neighbours`` neighbours per node, preferring non-dominated candidates.

    A candidate is dominated if it is closer to an already selected neighbour than to the node.
    Ranking dominated candidates last preserves links between clusters.
    """
    scores = (vectors[candidates] @ vectors[nodes][:, :, None])[:, :, 0]
    order = np.argsort(np.where(candidates < 0, np.inf, -scores), axis=1, kind="stable")
    candidates, scores = (
        np.take_along_axis(values, order, 1) for values in (candidates, scores)
    )
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    is_selected = candidates >= 0
    for i in range(candidates.shape[1] - 1):
        is_selected[:, i + 1 :] &= ~(dominates[:, i, i + 1 :] & is_selected[:, i, None])
    return np.take_along_axis(
        candidates,
        np.argsort(~is_selected, axis=1, kind="stable")[:, :max_neighbours],
        1,
    )


def _add_reverse_links(vectors, links, new_nodes, neighbours) -> None:
    """Add each new node to its neighbours' adjacency lists, pruning any list that overflows."""
    order = np.argsort(neighbours, axis=None, kind="stable")[(neighbours < 0).sum() :]
    targets = neighbours.ravel()[order]
    sources = new_nodes[order // neighbours.shape[1]]
    slots = (links[targets] >= 0).sum(axis=1) + positions_in_runs(targets)
    fits = slots < links.shape[1]
    links[targets[fits], slots[fits]] = sources[fits]

    targets, sources = targets[~fits], sources[~fits]
    pass_ids, slots = np.divmod(positions_in_runs(targets), _EXPANSIONS_PER_STEP)
    for pass_id in np.unique(pass_ids):
        full_nodes, rows = np.unique(targets[pass_ids == pass_id], return_inverse=True)
        overflow = np.full((len(full_nodes), _EXPANSIONS_PER_STEP), -1)
        overflow[rows, slots[pass_ids == pass_id]] = sources[pass_ids == pass_id]
        for batch in np.array_split(
            np.arange(len(full_nodes)), len(full_nodes) // SEARCH_BATCH_SIZE + 1
        ):
            candidates = np.hstack([links[full_nodes[batch]], overflow[batch]])
            links[full_nodes[batch]] = _select_diverse_neighbours(
                vectors, full_nodes[batch], candidates, links.shape[1]
            )
