"""Batched construction and search of Burkhard-Keller trees (BK-trees) over 64-bit fingerprints.

A tree is a contiguous segment of distinct fingerprints, root first. Every other node has a slot that encodes
its parent edge: the parent's index in the segment times 65, plus the Hamming distance to that parent.
"""

from collections.abc import Iterator

import numpy as np

from casebook.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65
_MAX_FRONTIER_SIZE = 1 << 16


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build trees of the given sizes together, level by level, and return each node's slot. Roots have slot 0."""
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    slots = roots * _NUM_DISTANCES
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = roots[pending]
    while len(pending):
        slots[pending] = parents * _NUM_DISTANCES + _hamming_distances(
            nodes[pending], nodes[parents]
        )
        _, first_indices, inverse = np.unique(
            slots[pending], return_index=True, return_inverse=True
        )
        parents = pending[first_indices][inverse]
        pending, parents = pending[parents != pending], parents[parents != pending]
    return (slots - roots * _NUM_DISTANCES).astype(np.int32)


def search(
    nodes: np.ndarray,
    slots: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe indices, node indices) for matches within `radius` in each probe's tree.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees whose edge
    distance is between d - radius and d + radius, so only those edges are traversed.
    """
    roots = lengths_to_offsets(sizes)[:-1]
    slots = slots + np.repeat(roots, sizes) * _NUM_DISTANCES
    children = np.argsort(slots)
    edges = slots[children]
    stack = [(np.arange(len(probes)), roots[tree_ids])]
    while stack:
        probe_idx, node_idx = stack.pop()
        if len(probe_idx) > _MAX_FRONTIER_SIZE:
            stack.append(
                (probe_idx[_MAX_FRONTIER_SIZE:], node_idx[_MAX_FRONTIER_SIZE:])
            )
            probe_idx = probe_idx[:_MAX_FRONTIER_SIZE]
            node_idx = node_idx[:_MAX_FRONTIER_SIZE]
        distance = _hamming_distances(probes[probe_idx], nodes[node_idx])
        yield probe_idx[distance <= radius], node_idx[distance <= radius]
        starts = np.searchsorted(
            edges, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 1)
        )
        n_edges = (
            np.searchsorted(
                edges,
                node_idx * _NUM_DISTANCES + np.minimum(distance + radius, 64),
                "right",
            )
            - starts
        )
        if n_edges.any():
            stack.append(
                (
                    np.repeat(probe_idx, n_edges),
                    children[concat_ranges(starts, n_edges)],
                )
            )
