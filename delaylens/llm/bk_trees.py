"""Vectorised construction and search of multiple BK-trees over 64-bit fingerprints.

Each edge is labelled with the Hamming distance between parent and child (Burkhard and Keller, 1973).
A tree is stored as three arrays: ``nodes`` (distinct fingerprints, root first), ``parent`` (each
node's parent index within the tree) and ``distance`` (its distance to that parent). Multiple trees
are concatenated, with ``offsets`` marking their boundaries.
"""

import numpy as np

from delaylens.llm.arrays import concat_ranges

_EDGES_PER_NODE = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise count of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(
    nodes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``parent`` and ``distance`` arrays that inserting each tree's nodes in order would produce.

    All pending nodes descend one level per iteration.
    """
    root = np.repeat(offsets[:-1], np.diff(offsets))
    parent = root.copy()
    distance = np.zeros(len(nodes), np.int8)
    pending = np.flatnonzero(root != np.arange(len(nodes)))
    while len(pending):
        distance[pending] = hamming_distance(nodes[pending], nodes[parent[pending]])
        edge_keys = parent[pending] * _EDGES_PER_NODE + distance[pending]
        _, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edge_child = pending[first_idx][inverse]
        has_collision = edge_child != pending
        pending = pending[has_collision]
        parent[pending] = edge_child[has_collision]
    return (parent - root).astype(np.int32), distance


def search_trees(
    nodes: np.ndarray,
    parent: np.ndarray,
    distance: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    probe_tree_ids: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays pairing each probe with every fingerprint in its tree within ``radius``.

    At a node with distance ``d``, the triangle inequality limits the search to edges ``d - radius`` to ``d + radius``.
    """
    edge_keys = (
        parent + np.repeat(offsets[:-1], np.diff(offsets))
    ) * _EDGES_PER_NODE + distance
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]
    frontier = offsets[probe_tree_ids]
    matched_probes = [probes[:0]]
    matched_nodes = [nodes[:0]]
    while len(frontier):
        probe_dist = hamming_distance(probes, nodes[frontier])
        matched_probes.append(probes[probe_dist <= radius])
        matched_nodes.append(nodes[frontier[probe_dist <= radius]])
        start = edge_keys.searchsorted(
            frontier * _EDGES_PER_NODE + np.maximum(probe_dist - radius, 1)
        )
        stop = edge_keys.searchsorted(
            frontier * _EDGES_PER_NODE
            + np.minimum(probe_dist + radius + 1, _EDGES_PER_NODE)
        )
        probes = np.repeat(probes, stop - start)
        frontier = children[concat_ranges(start, stop - start)]
    return np.concatenate(matched_probes), np.concatenate(matched_nodes)
