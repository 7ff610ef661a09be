"""BK-trees over 64-bit fingerprints, with construction and search vectorized per tree level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65
_MAX_VISITS = 100_000


class BKForest(NamedTuple):
    """One BK-tree per key, stored in flat arrays of 64-bit integers.

    The subtree at a node's child ``d`` holds all descendants at Hamming distance ``d`` from that node.
    The edge to that child is encoded as ``node * 65 + d`` in the sorted array ``edges``.
    """

    fingerprints: np.ndarray
    keys: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build the forest by inserting each fingerprint into the tree for its key."""
        distinct_keys, roots, tree_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        pending = np.delete(np.arange(len(keys)), roots)
        parent = roots[tree_idx[pending]]
        levels = [np.empty((2, 0), np.int64)]
        while len(pending):
            candidate_edges = parent * _NUM_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[parent]
            )
            edges, first_idx, edge_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            levels.append(np.array([edges, pending[first_idx]]))
            parent = np.delete(pending[first_idx][edge_idx], first_idx)
            pending = np.delete(pending, first_idx)
        edges, children = np.concatenate(levels, axis=1)
        order = np.argsort(edges)
        return cls(fingerprints, distinct_keys, roots, edges[order], children[order])

    def search(
        self, keys: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (probe, node) index pairs within Hamming distance ``radius``, in batches of bounded size.

        Each probe searches only the tree for its key. The triangle inequality prunes the search to
        edges whose distance is within ``radius`` of the probe's distance to the current node.
        """
        valid_probe_idx = np.flatnonzero(np.isin(keys, self.keys))
        stack = [
            (
                valid_probe_idx,
                self.roots[np.searchsorted(self.keys, keys[valid_probe_idx])],
            )
        ]
        while stack:
            probe_idx, node_idx = stack.pop()
            if len(probe_idx) > _MAX_VISITS:
                stack += zip(np.array_split(probe_idx, 2), np.array_split(node_idx, 2))
                continue
            distance = hamming_distance(probes[probe_idx], self.fingerprints[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            start = np.searchsorted(
                self.edges, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            stop = np.searchsorted(
                self.edges,
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            if (counts := stop - start).any():
                edge_idx = np.repeat(stop - np.cumsum(counts), counts) + np.arange(
                    counts.sum()
                )
                stack.append((np.repeat(probe_idx, counts), self.children[edge_idx]))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
